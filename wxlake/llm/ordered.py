"""Running totals over a whole table in a given order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.session import shared_root


def running_total(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over all rows before this one in ``order``.

    Rows are range-partitioned and stored, each partition is summed, and the
    sums of earlier partitions (one number each) are added to its own running
    totals.  The columns of ``order`` should tell rows apart.
    """
    shared_root(df.sparkSession)
    dealt = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before, earlier = 0, []
    for part, total in sorted(dealt.groupBy("_part").agg(F.sum(value)).collect()):
        earlier.append((part, before))
        before += total
    offsets = df.sparkSession.createDataFrame(earlier, "_part int, _before long")
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        dealt.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_part", "_before")
    )
