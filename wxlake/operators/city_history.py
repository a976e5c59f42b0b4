"""City attributes over time, each version with its period of validity.

Every good response names its city's attributes.  The narrow observations are
kept, so responses that arrive late can split, extend or add earlier versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions import offset_hours
from wxlake.operators.responses import classify
from wxlake.session import shared_root

OBSERVED_SCHEMA = (
    "object_key string, city_id bigint, fetched_at timestamp, city_name string, city_latitude double, "
    "city_longitude double, country string, timezone_from_utc double"
)
ATTRIBUTES = ["city_name", "city_latitude", "city_longitude", "country", "timezone_from_utc"]


def city_observations(landed: DataFrame) -> DataFrame:
    """The city attributes that each good response gives; responses without a city id are left out."""
    city = F.col("doc.city")
    good = F.col("reason").isNull()
    seen = classify(landed).select(
        "object_key",
        F.when(good, city["id"]).cast("bigint").alias("city_id"),
        "fetched_at",
        city["name"].alias("city_name"),
        city["coord"]["lat"].cast("double").alias("city_latitude"),
        city["coord"]["lon"].cast("double").alias("city_longitude"),
        city["country"].alias("country"),
        offset_hours(city["timezone"]).alias("timezone_from_utc"),
    )
    return seen.dropDuplicates(["object_key"]).where("city_id is not null")


def _runs(rows: DataFrame, keys: list[str], count: Column) -> DataFrame:
    """Neighbouring rows with equal attributes, by ``first`` within ``keys``, as one row each."""
    order = Window.partitionBy(*keys).orderBy("first")
    same = F.lag("attributes").over(order).eqNullSafe(F.col("attributes"))
    return (
        rows.withColumn("run", F.sum((~same).cast("int")).over(order))
        .groupBy(*keys, "run")
        .agg(F.min("first").alias("first"), F.first("attributes").alias("attributes"), F.sum(count).alias("n"))
        .drop("run")
    )


def city_versions(observations: DataFrame) -> DataFrame:
    """One row per unbroken series of responses that give a city the same attributes.

    Responses are ordered by fetch time, then object key.  Each city's hours are
    summed up by themselves first, so that a city with a large share of all
    responses is not gathered in one task.
    """
    rows = observations.select(
        "city_id", F.date_trunc("hour", "fetched_at").alias("hour"), F.struct("fetched_at", "object_key").alias("first"), F.struct(*ATTRIBUTES).alias("attributes")
    )
    by_hour = _runs(rows, ["city_id", "hour"], F.lit(1))
    series = _runs(by_hour.drop("hour"), ["city_id"], F.col("n"))
    order = Window.partitionBy("city_id").orderBy("first")
    return series.select(
        "city_id",
        F.row_number().over(order).cast("int").alias("version"),
        *(F.col(f"attributes.{a}").alias(a) for a in ATTRIBUTES),
        F.col("first.fetched_at").alias("valid_from"),
        F.lead("first.fetched_at").over(order).alias("valid_to"),
        F.col("n").alias("n_responses"),
    )


def match_versions(events: DataFrame, versions: DataFrame, at: str) -> DataFrame:
    """Every event with the version of its city that is valid at the instant ``at``.

    A version is valid from ``valid_from`` on and until just before ``valid_to``, so
    no event has two.  Events before their city's first version, or without a city or
    instant, stay with nulls.  Both sides meet on city and day: a version stands
    under every day that it covers, up to the last day of any event, and a city with
    a large share of all events is spread over its days.
    """
    shared_root(events.sparkSession)
    first_day, last_day = events.agg(F.to_date(F.min(at)), F.to_date(F.max(at))).first()
    start = F.greatest(F.to_date("valid_from"), F.lit(first_day).cast("date"))
    end = F.least(F.to_date(F.coalesce("valid_to", F.lit(last_day).cast("timestamp"))), F.lit(last_day).cast("date"))
    days = versions.where(start <= end).withColumn("_day", F.explode(F.sequence(start, end))).withColumnRenamed("city_id", "_city")
    instant = F.col(at)
    valid = (instant >= F.col("valid_from")) & (F.col("valid_to").isNull() | (instant < F.col("valid_to")))
    return events.join(days, (events.city_id == days["_city"]) & (F.to_date(instant) == days["_day"]) & valid, "left").drop("_city", "_day")


def with_local_time(events: DataFrame, at: str) -> DataFrame:
    """Adds ``local_date`` and ``local_hour``: what a clock at UTC plus ``timezone_from_utc`` hours shows at ``at``."""
    local = F.timestamp_micros(F.unix_micros(at) + F.round(F.col("timezone_from_utc") * 3_600_000_000).cast("bigint"))
    return events.withColumn("local_date", F.to_date(local)).withColumn("local_hour", F.hour(local))
