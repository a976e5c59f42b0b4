"""Size-checked broadcasting.

A side is broadcast only after its bytes have been measured against a limit;
above the limit the join stays a shuffle join.  The side is first checkpointed
to the shared checkpoint folder, which both cuts its lineage (the measurement
and the join read the stored rows instead of recomputing them) and keeps it
readable if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.session import shared_root

# Bytes a broadcast side may hold; override with the session setting below.
DEFAULT_BROADCAST_BYTES = 64 << 20
BROADCAST_BYTES_SETTING = "wxlake.broadcast.maxBytes"

# What Spark adds to the values of a row in memory.
_ROW_OVERHEAD = 32


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``df`` stored and marked for broadcast when its rows, written as JSON, take at most ``max_bytes``."""
    shared_root(df.sparkSession)
    stored = df.checkpoint(eager=True)
    if max_bytes is None:
        max_bytes = int(df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))
    size = stored.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD)).first()[0] or 0
    return F.broadcast(stored) if size <= max_bytes else stored
