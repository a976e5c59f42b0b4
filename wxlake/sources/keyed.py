"""Keyed tables merged in place, without a table format: only touched partitions are rewritten.

A merge reads the target rows of the partitions the incoming rows touch,
resolves them together with the incoming rows, stores the result in the
shared checkpoint folder (cutting the read of the target from the lineage)
and then replaces exactly those partitions with a dynamic partition
overwrite.  Re-running a merge with the same input gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators.sizing import broadcast_if_small
from wxlake.session import shared_root


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def merge_partitions(
    incoming: DataFrame,
    path: str,
    schema: str,
    partition: str,
    resolve: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``incoming`` into the table at ``path``, partitioned by ``partition``.

    ``resolve`` takes the union of touched target rows and incoming rows and
    returns the rows to keep; it must be deterministic so replays are harmless.
    """
    spark = incoming.sparkSession
    shared_root(spark)
    cols = [c.split()[0] for c in schema.split(",")]
    incoming = incoming.select(*cols).checkpoint(eager=True)
    if incoming.isEmpty():
        return
    touched = broadcast_if_small(incoming.select(partition).distinct())
    current = read_or_empty(spark, path, schema).join(touched, partition, "left_semi")
    merged = resolve(current.unionByName(incoming)).select(*cols).checkpoint(eager=True)
    (
        merged.repartition(partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def append_new_keys(incoming: DataFrame, path: str, schema: str, key: str) -> int:
    """Append the rows whose key the table does not hold yet; returns how many were added.

    Checking the sink before appending makes a replayed batch add nothing.
    """
    spark = incoming.sparkSession
    cols = [c.split()[0] for c in schema.split(",")]
    incoming = incoming.select(*cols).dropDuplicates([key])
    existing = read_or_empty(spark, path, schema).select(key)
    new = incoming.join(existing, key, "left_anti").checkpoint(eager=True)
    n = new.count()
    if n:
        new.write.mode("append").parquet(path)
    return n


def forecast_date(column: str = "forecast_datetime"):
    return F.to_date(F.col(column))
