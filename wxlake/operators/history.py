"""Forecast history across every good response, revisions, and the latest-forecast merge.

Every good response is kept here, not only the newest per postal code.  Each
object is reduced to a compact array of its slots before repeated deliveries
are removed, so the deduplicating shuffle moves a few numbers per slot instead
of whole bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake.functions import city_key, epoch_to_timestamp, kelvin_to_celsius, rain_or_zero, wind_sector
from wxlake.operators.responses import META_COLUMNS, classify

MICROS_PER_HOUR = 3.6e9


def compact_good_objects(landed: DataFrame) -> DataFrame:
    """One row per distinct good object: metadata, trimmed zip, city key and compact slots.

    Each slot keeps its instant, temperature, probability, rain, bearing and
    the distinct condition labels; the whole body is dropped before the
    deduplicating shuffle.
    """
    c = classify(landed)
    good = F.col("reason").isNull()
    city = F.col("doc.city")
    slots = F.transform(
        F.col("doc.list"),
        lambda s: F.struct(
            s["dt"].alias("dt"),
            s["main"]["temp"].alias("temp"),
            s["pop"].alias("pop"),
            s["rain"]["3h"].alias("rain_3h"),
            s["wind"]["deg"].alias("wind_deg"),
            F.when(s["weather"].isNull(), F.lit(0)).otherwise(F.size(s["weather"])).alias("n_conditions"),
            F.transform(s["weather"], lambda w: w["main"]).alias("mains"),
        ),
    )
    # Deduplicate first and filter after: a filter on the reason placed before
    # the aggregation would be pushed below it and parse every body twice.
    return (
        c.select(
            *META_COLUMNS,
            F.col("zip"),
            good.alias("good"),
            F.when(good, city.getField("id")).alias("city_id"),
            F.when(good, city_key(city["coord"]["lat"], city["coord"]["lon"], city["country"])).alias("city_key"),
            F.when(good, slots).alias("slots"),
        )
        .dropDuplicates(["object_key"])
        .where(F.col("good"))
        .drop("good")
    )


def forecast_history(compact: DataFrame, *more: str) -> DataFrame:
    """One row per slot of every good object, with issue time, lead and converted measures.

    ``more`` names further columns of ``compact`` to keep.  Slots without conditions are kept.  Lead is the forecast instant minus the
    fetch time in hours, microseconds included.
    """
    slots = compact.select(
        "object_key", "zip", "run_id", "fetched_at", "city_key", *more, F.explode("slots").alias("s")
    )
    forecast_datetime = epoch_to_timestamp(F.col("s.dt"))
    lead = (F.unix_micros(forecast_datetime) - F.unix_micros("fetched_at")) / F.lit(MICROS_PER_HOUR)
    return slots.select(
        "object_key",
        F.col("zip").alias("zip_code"),
        "run_id",
        F.col("fetched_at").alias("issued_at"),
        "city_key",
        forecast_datetime.alias("forecast_datetime"),
        lead.alias("lead_hours"),
        kelvin_to_celsius(F.col("s.temp")).alias("temperature_celsius"),
        F.col("s.pop").alias("probability_of_precipitation"),
        rain_or_zero(F.col("s.rain_3h")).alias("rain_volume_last_3h_mm"),
        F.col("s.n_conditions").alias("n_conditions"),
        *more,
    )


def _versions(history: DataFrame) -> DataFrame:
    return history.where(F.col("city_key").isNotNull() & F.col("temperature_celsius").isNotNull())


def forecast_revisions(history: DataFrame) -> DataFrame:
    """Per city and instant: versions, first and last issued forecast, revision and range.

    First and last are picked with min and max over (issue time, object key,
    temperature) structs, which aggregate partially, instead of a window that
    would gather a hot city's rows in one task.
    """
    version = F.struct("issued_at", "object_key", "temperature_celsius")
    agg = _versions(history).groupBy("city_key", "forecast_datetime").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(version).alias("first"),
        F.max(version).alias("last"),
        F.min("temperature_celsius").alias("lo"),
        F.max("temperature_celsius").alias("hi"),
    )
    return agg.select(
        "city_key",
        "forecast_datetime",
        "n_versions",
        F.col("first.issued_at").alias("first_issued_at"),
        F.col("last.issued_at").alias("last_issued_at"),
        F.col("first.temperature_celsius").alias("first_temperature"),
        F.col("last.temperature_celsius").alias("last_temperature"),
        (F.col("last.temperature_celsius") - F.col("first.temperature_celsius")).alias("revision"),
        (F.col("hi") - F.col("lo")).alias("temperature_range"),
        F.col("last.object_key").alias("last_object_key"),
    )


def revision_by_lead_time(history: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per lead day: how far non-final forecasts sit from the final one.

    Each history row is joined to its instant's final version on (city,
    instant); the final row itself and single-version instants contribute
    nothing.  Lead day is ``floor(lead_hours / 24)``.
    """
    finals = revisions.where(F.col("n_versions") > 1).select(
        "city_key", "forecast_datetime", "last_issued_at", "last_object_key", "last_temperature"
    )
    rows = _versions(history).join(finals, ["city_key", "forecast_datetime"])
    is_final = (
        (F.col("issued_at") == F.col("last_issued_at"))
        & (F.col("object_key") == F.col("last_object_key"))
        & (F.col("temperature_celsius") == F.col("last_temperature"))
    )
    deviation = F.col("temperature_celsius") - F.col("last_temperature")
    # An instant can list its final version twice; only one of equal rows is the final one.
    place = F.row_number().over(Window.partitionBy("city_key", "forecast_datetime", is_final).orderBy("issued_at"))
    return (
        rows.withColumn("place", place)
        .where(~is_final | (F.col("place") > 1))
        .select(F.floor(F.col("lead_hours") / 24).cast("int").alias("lead_day"), deviation.alias("d"))
        .groupBy("lead_day")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs("d")).alias("mean_abs_deviation"),
            F.avg("d").alias("mean_deviation"),
        )
    )


LATEST_COLUMNS = [
    "city_key", "forecast_datetime", "weather_parameter", "temperature_celsius",
    "probability_of_precipitation", "rain_volume_last_3h_mm", "wind_direction", "issued_at",
]


def issued_condition_rows(compact: DataFrame) -> DataFrame:
    """Fact-level rows of every good object, one per slot and distinct condition label.

    Carries ``issued_at`` (the fetch time) and ``object_key`` so versions can be
    ordered; rows without a city key are skipped.
    """
    slots = compact.where(F.col("city_key").isNotNull()).select(
        "object_key", "fetched_at", "city_key", F.explode("slots").alias("s")
    )
    conds = slots.select(
        "object_key", "fetched_at", "city_key", "s", F.explode(F.array_distinct("s.mains")).alias("weather_parameter")
    )
    return conds.select(
        "city_key",
        epoch_to_timestamp(F.col("s.dt")).alias("forecast_datetime"),
        "weather_parameter",
        kelvin_to_celsius(F.col("s.temp")).alias("temperature_celsius"),
        F.col("s.pop").alias("probability_of_precipitation"),
        rain_or_zero(F.col("s.rain_3h")).alias("rain_volume_last_3h_mm"),
        wind_sector(F.col("s.wind_deg")).alias("wind_direction"),
        F.col("fetched_at").alias("issued_at"),
        "object_key",
    )


def newest_versions(rows: DataFrame) -> DataFrame:
    """Per (city, instant), only the rows of the single newest response covering it.

    The newest response is the greatest (issued_at, object_key); its rows
    replace the instant's whole row set, so conditions it no longer lists
    disappear.  A label listed twice gives one row.  Built from a per-instant
    max (a partial aggregate) and a join back on the instant key.
    """
    key = ["city_key", "forecast_datetime"]
    newest = rows.groupBy(*key).agg(F.max(F.struct("issued_at", "object_key")).alias("v")).select(
        *key, F.col("v.issued_at").alias("w_issued"), F.col("v.object_key").alias("w_key")
    )
    kept = rows.join(newest, key).where(
        (F.col("issued_at") == F.col("w_issued")) & (F.col("object_key") == F.col("w_key"))
    )
    per_label = kept.groupBy(*key, "weather_parameter").agg(
        F.min(F.struct(*[c for c in LATEST_COLUMNS if c not in (*key, "weather_parameter")], "object_key")).alias("r")
    )
    return per_label.select(
        *key,
        "weather_parameter",
        *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS if c not in (*key, "weather_parameter")],
        F.col("r.object_key").alias("object_key"),
    )
