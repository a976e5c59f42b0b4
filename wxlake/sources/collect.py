"""Collecting forecasts: one request per listed location, spread over executors.

The request itself is an injected ``transport(zip_code, country_code) ->
(http_status, body)`` function, importable on executors.  No status check
is made here: error bodies are landed as they are and judged later by the
reject classification.  Concurrency is bounded by the number of partitions
of the location table.  Because Spark may retry a task, responses are landed
once and every later step reads the landed files, never the service.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.session import ship_package
from wxlake.sources.landing import ADHOC_RUN

Transport = Callable[[str, str], tuple]

FETCHED_DDL = (
    "object_key string, run_id bigint, zip_code string, country_code string, "
    "fetched_at timestamp, landed_at timestamp, http_status int, body string"
)


def object_key(run_id, zip_code: str, name: str) -> str:
    """Landing path of one response: ``landing/json/run_id=<run or adhoc>/zip_code=<zip>/<name>.json``."""
    run = ADHOC_RUN if run_id is None else str(run_id)
    return f"landing/json/run_id={run}/zip_code={zip_code}/{name}.json"


def _fetch(transport: Transport, run_id):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for z, c in zip(pdf["zip_code"], pdf["country_code"]):
                try:
                    status, body = transport(z, c)
                except OSError:  # no connection: landed as an empty response, so that the others are not asked again
                    status, body = None, ""
                now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                rows.append((object_key(run_id, z, uuid.uuid4().hex[:16]), run_id, z, c, now, now, status, body))
            answers = pd.DataFrame(rows, columns=[c.split()[0] for c in FETCHED_DDL.split(",")])
            yield answers.astype({"run_id": "Int64", "http_status": "Int32"})

    return fetch


def fetch_forecasts(locations: DataFrame, transport: Transport, run_id=None, parallelism: int | None = None) -> DataFrame:
    """One response row per location, fetched inside executor tasks.

    ``parallelism`` bounds how many requests run at once (one task per partition).
    """
    ship_package(locations.sparkSession)
    n = parallelism or locations.sparkSession.sparkContext.defaultParallelism
    spread = locations.select("zip_code", "country_code").repartition(n)
    fetched = spread.mapInPandas(_fetch(transport, run_id), FETCHED_DDL)
    return fetched.withColumn("run_id", F.col("run_id").cast("bigint"))
