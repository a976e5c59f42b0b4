"""Lake layers as named queries over a folder of input tables.

Each function takes a session and the folder holding ``landed_responses``
(and, where named, ``locations`` and ``fetch_runs``) and returns a DataFrame.
The in-memory chain is: landed responses -> newest good document per postal
code -> bronze -> silver -> fact and dimensions -> report.  Jobs that must
write (bronze, silver, gold) write to a fresh folder under the session's
shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators import bronze as bronze_ops
from wxlake.operators import gold as gold_ops
from wxlake.operators import report as report_ops
from wxlake.operators import responses
from wxlake.operators import silver as silver_ops
from wxlake.plans import jobs
from wxlake.schemas import BRONZE_COLUMNS
from wxlake.session import fresh_dir, pin_utc
from wxlake.sources import lake
from wxlake.sources.tables import landed_responses


def _landed(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return landed_responses(spark, root)


def bronze_frame(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows of the newest good document per postal code.

    Stored once in the shared checkpoint folder, so silver, the fact and both
    dimensions read the stored rows instead of re-reading every landed body.
    """
    docs = responses.latest_documents(_landed(spark, root))
    return bronze_ops.to_bronze(docs).checkpoint(eager=True)


def silver_frame(spark: SparkSession, root: str) -> DataFrame:
    return silver_ops.to_silver(bronze_frame(spark, root))


def gold_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return gold_ops.star_schema(silver_frame(spark, root))


def fact_frame(spark: SparkSession, root: str) -> DataFrame:
    return gold_frames(spark, root)["weather_prediction"]


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every landed object that cannot become forecast rows, once, with its reason."""
    return responses.quarantine_rejects(_landed(spark, root))


def latest_response_per_zip(spark: SparkSession, root: str) -> DataFrame:
    """Per trimmed postal code, its newest good response and its count of good objects."""
    return responses.newest_good_per_zip(responses.response_index(_landed(spark, root)))


def flatten_slots(spark: SparkSession, root: str) -> DataFrame:
    """One row per forecast slot of each code's newest good document."""
    return bronze_ops.slot_rows(_slot_source(spark, root))


def _slot_source(spark: SparkSession, root: str) -> DataFrame:
    docs = responses.latest_documents(_landed(spark, root))
    return docs.select("zip_code", F.col("doc.city.id").alias("city_id"), "doc")


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rebuilt from written bronze and written as a whole snapshot, read back."""
    paths = _written_bronze(spark, root)
    return jobs.bronze_to_silver(spark, paths)


def silver_wide(spark: SparkSession, root: str) -> DataFrame:
    """Sunrise, sunset, day or night and the bearing that silver computes but drops."""
    return silver_ops.silver_wide(bronze_frame(spark, root))


def silver_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """Bronze, silver and gold written in turn; the gold fact read back."""
    paths = _written_bronze(spark, root)
    jobs.bronze_to_silver(spark, paths)
    return jobs.silver_to_gold(spark, paths)["weather_prediction"]


# --- written bronze ----------------------------------------------------------

# Output columns of the bronze read-back queries.
BRONZE_VIEW = ["zip_code", "city_id", "dt", "weather_id", "main_temp", "rain_3h"]

# Split instant of the two-batch bronze and merge checks (UTC).
BATCH_SPLIT = "2026-02-15 00:00:00"


def _written_bronze(spark: SparkSession, root: str) -> jobs.LakePaths:
    paths = jobs.LakePaths(fresh_dir(spark, "lake"))
    jobs.raw_to_bronze(_landed(spark, root), paths)
    return paths


def raw_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Every code's newest good document flattened and written as zip-partitioned bronze, read back."""
    paths = _written_bronze(spark, root)
    return lake.read_bronze(spark, paths.bronze, paths.versions).select(*BRONZE_COLUMNS)


def write_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Two batches split by fetch time written to one bronze folder, the second twice.

    Codes with a good response in the second batch are replaced; the others
    keep their first-batch rows; the repeated write changes nothing.
    """
    landed = _landed(spark, root)
    split = F.lit(BATCH_SPLIT).cast("timestamp")
    paths = jobs.LakePaths(fresh_dir(spark, "lake"))
    jobs.raw_to_bronze(landed.where(F.col("fetched_at") < split), paths, batch_id="1")
    second = landed.where(F.col("fetched_at") >= split)
    jobs.raw_to_bronze(second, paths, batch_id="2")
    jobs.raw_to_bronze(second, paths, batch_id="2")
    return lake.read_bronze(spark, paths.bronze, paths.versions).select(*BRONZE_VIEW)


def bronze_as_of(spark: SparkSession, root: str, as_of: str = "2026-02-15 00:00:00") -> DataFrame:
    """Bronze rebuilt into a separate location from responses fetched at or before ``as_of``."""
    landed = _landed(spark, root)
    past = landed.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp"))
    paths = jobs.LakePaths(fresh_dir(spark, "lake-as-of"))
    jobs.raw_to_bronze(past, paths)
    return lake.read_bronze(spark, paths.bronze, paths.versions).select(*BRONZE_VIEW)


def dim_city(spark: SparkSession, root: str) -> DataFrame:
    return gold_frames(spark, root)["dim_city"]


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return gold_frames(spark, root)["dim_time"]


def join_city(spark: SparkSession, root: str) -> DataFrame:
    g = gold_frames(spark, root)
    return report_ops.join_city(g["weather_prediction"], g["dim_city"])


def join_time(spark: SparkSession, root: str) -> DataFrame:
    g = gold_frames(spark, root)
    return report_ops.join_time(g["weather_prediction"], g["dim_time"])


def forecast_report(spark: SparkSession, root: str) -> DataFrame:
    """The reporting dataset: every fact row with its weekday and city name."""
    g = gold_frames(spark, root)
    return report_ops.forecast_report(g["weather_prediction"], g["dim_city"], g["dim_time"])
