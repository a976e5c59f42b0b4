"""Composite jobs: landed responses to bronze, bronze to silver, silver to gold, and the refresh.

Each job reads what the previous one wrote.  Errors propagate: a failed stage
raises and later layers stay as they were.

Lake layout under a root folder::

    bronze/zip_code=<code>/   newest good document's rows per postal code
    bronze_versions/          which object each code follows; rows are only added
    quarantine/batch=<id>/    rejected objects with their reason
    silver/                   the silver snapshot
    gold/<table>/             weather_prediction, dim_city, dim_time
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators import bronze as bronze_ops
from wxlake.operators import gold as gold_ops
from wxlake.operators import report as report_ops
from wxlake.operators import responses
from wxlake.operators import silver as silver_ops
from wxlake.session import pin_utc
from wxlake.sources import lake


@dataclass(frozen=True)
class LakePaths:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def versions(self) -> str:
        return f"{self.root}/bronze_versions"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


REJECT_COLUMNS = ["object_key", "zip_code", "run_id", "http_status", "fetched_at", "reason"]


def raw_to_bronze(landed: DataFrame, paths: LakePaths, batch_id: str = "full") -> int:
    """Flatten the newest good document of every arriving postal code into bronze.

    Rejects of the batch go to ``quarantine/batch=<id>`` (rewritten whole, so a
    replayed batch leaves the same rows).  A code's partition is replaced only
    when the batch's newest good response is newer (by fetch time, then object
    key) than the one bronze holds, so late-landing older responses and
    reject-only batches leave it alone.  Returns the number of codes replaced.
    """
    spark = landed.sparkSession
    pin_utc(spark)
    index = responses.response_index(landed).checkpoint(eager=True)
    rejects = index.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    rejects.write.mode("overwrite").parquet(f"{paths.quarantine}/batch={batch_id}")

    winners = responses.newest_good_per_zip(index)
    stored = lake.read_versions(spark, paths.versions)
    fresh = lake.newer_than_stored(winners, stored).checkpoint(eager=True)
    n_fresh = fresh.count()
    if n_fresh == 0:
        return 0
    bronze = bronze_ops.to_bronze(responses.chosen_documents(landed, fresh)).checkpoint(eager=True)
    lake.write_bronze(bronze, paths.bronze)

    rows = bronze.groupBy("zip_code").agg(F.count("*").alias("n_rows"))
    followed = fresh.join(rows, "zip_code", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    lake.write_versions(followed, paths.versions)
    return n_fresh


def read_quarantine(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Every quarantined object once (batches may repeat an object)."""
    schema = (
        "object_key string, zip_code string, run_id bigint, http_status int, "
        "fetched_at timestamp, reason string, batch string"
    )
    return spark.read.schema(schema).parquet(paths.quarantine).select(*REJECT_COLUMNS).dropDuplicates(
        ["object_key"]
    )


def bronze_to_silver(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Rebuild the silver snapshot from all of bronze (declared schema, no shuffle)."""
    pin_utc(spark)
    lake.write_silver(silver_ops.to_silver(lake.read_bronze(spark, paths.bronze, paths.versions)), paths.silver)
    return lake.read_silver(spark, paths.silver)


def silver_to_gold(spark: SparkSession, paths: LakePaths) -> dict[str, DataFrame]:
    """Rebuild the fact and both dimensions from silver read with merged file schemas."""
    pin_utc(spark)
    lake.write_gold(gold_ops.star_schema(lake.read_silver(spark, paths.silver)), paths.gold)
    return lake.read_gold(spark, paths.gold)


def report_from_gold(spark: SparkSession, paths: LakePaths) -> DataFrame:
    g = lake.read_gold(spark, paths.gold)
    return report_ops.forecast_report(g["weather_prediction"], g["dim_city"], g["dim_time"])


def rebuild_downstream(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Silver, then gold, then the report over the written gold."""
    bronze_to_silver(spark, paths)
    silver_to_gold(spark, paths)
    return report_from_gold(spark, paths)
