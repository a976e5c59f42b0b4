"""Input tables of the lake, read from a folder of Parquet files.

``landed_responses`` holds every delivered landing object with its metadata
and body, ``later_responses`` the batch that landed after it, ``partner_responses`` those of another collector, ``fetch_requests`` the log of what runs asked for, ``locations`` the postal-code list the collector reads, and
``fetch_runs`` the log of collection runs.  Each is ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlake.schemas import FETCH_RUNS_DDL, LANDED_DDL, LOCATIONS_DDL

_DDL = {
    "landed_responses": LANDED_DDL,
    "later_responses": LANDED_DDL,
    "locations": LOCATIONS_DDL,
    "fetch_runs": FETCH_RUNS_DDL,
    "fetch_requests": "run_id BIGINT, zip_code STRING, country_code STRING, requested_at TIMESTAMP",
    "partner_responses": "object_key STRING, zip_code STRING, country_code STRING, fetched_at TIMESTAMP, landed_at TIMESTAMP, body STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(_DDL[name]).parquet(table_path(root, name))


def landed_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_responses")


def later_responses(spark: SparkSession, root: str) -> DataFrame:
    """The next batch, without objects that the first one already delivered."""
    known = landed_responses(spark, root).select("object_key")
    return read_table(spark, root, "later_responses").join(known, "object_key", "left_anti")


def locations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "locations")


def fetch_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_runs")
