"""Dashboard views over the fact, the report and forecast history.

Every view is an aggregation with map-side partial aggregation, so a city or
day holding a large share of rows is combined before the shuffle; windows only
run over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake.operators.sizing import broadcast_if_small
from wxlake.session import shared_root

PUBLISHED_PARAMETER_LENGTH = 15


def daily_city_summary(fact: DataFrame) -> DataFrame:
    """Per city and UTC forecast date: slots, temperature range, rain and dominant condition.

    Rain is summed over distinct (instant, temperature, rain) tuples, so a slot
    repeated by a second condition or postal code counts once.  The dominant
    condition has the most rows; ties go to the smallest text.
    """
    keyed = fact.where(F.col("city_key").isNotNull()).withColumn(
        "forecast_date", F.to_date("forecast_datetime")
    )
    keys = ["city_key", "forecast_date"]
    base = keyed.groupBy(*keys).agg(
        F.count_distinct("forecast_datetime").alias("n_slots"),
        F.min("temperature_celsius").alias("min_temperature_celsius"),
        F.max("temperature_celsius").alias("max_temperature_celsius"),
    )
    rain = (
        keyed.select(*keys, "forecast_datetime", "temperature_celsius", "rain_volume_last_3h_mm")
        .distinct()
        .groupBy(*keys)
        .agg(F.sum("rain_volume_last_3h_mm").alias("total_rain_mm"))
    )
    dominant = (
        keyed.where(F.col("weather_parameter").isNotNull())
        .groupBy(*keys, "weather_parameter")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys)
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("weather_parameter").alias("p"))).alias("best"))
        .select(*keys, F.col("best.p").alias("dominant_condition"))
    )
    return (
        base.join(rain, keys, "left")
        .join(dominant, keys, "left")
        .select(
            *keys, "n_slots", "min_temperature_celsius", "max_temperature_celsius",
            "total_rain_mm", "dominant_condition",
        )
    )


def hottest_cities_top_k(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the greatest forecast temperature, ranked 1..k, ties by key.

    Per-city maxima first (partial aggregation), then a distributed top-k; the
    final ranking window only ever sees k rows.
    """
    maxima = (
        fact.where(F.col("city_key").isNotNull() & F.col("temperature_celsius").isNotNull())
        .groupBy("city_key")
        .agg(F.max("temperature_celsius").alias("max_temperature_celsius"))
    )
    order = [F.col("max_temperature_celsius").desc(), F.col("city_key").asc()]
    top = maxima.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "city_key",
        "max_temperature_celsius",
    )


def wind_direction_distribution(fact: DataFrame) -> DataFrame:
    """Per city and wind sector: distinct instants in the sector and the city's share."""
    sectors = (
        fact.where(F.col("city_key").isNotNull())
        .select("city_key", "wind_direction", "forecast_datetime")
        .distinct()
        .groupBy("city_key", "wind_direction")
        .agg(F.count(F.lit(1)).alias("n_slots"))
    )
    city_total = F.sum("n_slots").over(Window.partitionBy("city_key"))
    return sectors.select("city_key", "wind_direction", "n_slots", (F.col("n_slots") / city_total).alias("share"))


def condition_frequency(fact: DataFrame) -> DataFrame:
    """Per exact weather parameter: fact rows, distinct cities and whether it exceeds the published length."""
    return fact.groupBy("weather_parameter").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("city_key").alias("n_cities"),
        F.coalesce(
            F.char_length("weather_parameter") > PUBLISHED_PARAMETER_LENGTH, F.lit(False)
        ).alias("longest_over_limit"),
    )


def rain_probability_calibration(fact: DataFrame) -> DataFrame:
    """Per probability band (tenths digit of the probability rounded to hundredths):
    distinct slots, rainy slots, their share and the mean probability."""
    tuples = (
        fact.select("city_key", "forecast_datetime", "probability_of_precipitation", "rain_volume_last_3h_mm")
        .distinct()
        .where(F.col("probability_of_precipitation").isNotNull())
    )
    hundredths = F.round(F.col("probability_of_precipitation") * 100).cast("bigint")
    band = F.least(F.floor(hundredths / 10), F.lit(9)).cast("int")
    return (
        tuples.groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("n_slots"),
            F.count_if(F.col("rain_volume_last_3h_mm") > 0).alias("n_rainy"),
            F.avg("probability_of_precipitation").alias("mean_probability"),
        )
        .select("band", "n_slots", "n_rainy", (F.col("n_rainy") / F.col("n_slots")).alias("rain_share"), "mean_probability")
    )


def report_weekday_profile(report: DataFrame) -> DataFrame:
    """Per exact city name and weekday: report rows, mean temperature and total rain."""
    return report.groupBy("city_name", "day_of_week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("temperature_celsius").alias("mean_temperature_celsius"),
        F.sum("rain_volume_last_3h_mm").alias("total_rain_mm"),
    )


def next_slot_per_city(fact: DataFrame, as_of) -> DataFrame:
    """Per city, the first forecast instant at or after ``as_of`` and its rows' maxima.

    Aggregated per (city, instant) first, then the earliest instant per city is
    picked with a min over a struct, so no fact row is joined back.
    """
    per_instant = (
        fact.where(F.col("city_key").isNotNull() & (F.col("forecast_datetime") >= as_of))
        .groupBy("city_key", "forecast_datetime")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max("temperature_celsius").alias("max_temperature_celsius"),
            F.max("probability_of_precipitation").alias("max_probability_of_precipitation"),
        )
    )
    first = per_instant.groupBy("city_key").agg(
        F.min(
            F.struct(
                "forecast_datetime", "n_rows", "max_temperature_celsius", "max_probability_of_precipitation"
            )
        ).alias("s")
    )
    return first.select(
        "city_key",
        F.col("s.forecast_datetime").alias("next_forecast_datetime"),
        F.col("s.n_rows").alias("n_rows"),
        F.col("s.max_temperature_celsius").alias("max_temperature_celsius"),
        F.col("s.max_probability_of_precipitation").alias("max_probability_of_precipitation"),
    )


def approx_distinct_cities_per_day(cities: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Per UTC fetch date, the number of distinct city ids among good responses.

    A HyperLogLog++ sketch per day keeps the cost flat at scale.  Days whose
    estimate is small are recounted exactly from their distinct (day, city)
    pairs, which are few by construction, so small counts carry no sketch error.
    A day whose responses name no city counts 0.  ``cities``: one row per good object with ``fetched_at`` and ``city_id``.
    """
    shared_root(cities.sparkSession)
    dated = cities.select(F.to_date("fetched_at").alias("fetch_date"), "city_id").checkpoint()  # read three times
    sketch = dated.groupBy("fetch_date").agg(F.approx_count_distinct("city_id", rsd).alias("approx"))
    small_days = sketch.where(F.col("approx") < exact_below).select("fetch_date")
    exact = (
        dated.join(broadcast_if_small(small_days), "fetch_date", "left_semi")
        .distinct()
        .groupBy("fetch_date")
        .agg(F.count("city_id").alias("exact"))
    )
    return sketch.join(exact, "fetch_date", "left").select(
        "fetch_date", F.coalesce(F.col("exact"), F.col("approx")).cast("bigint").alias("approx_cities")
    )


def approx_temperature_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: rows, and approximate median and 95th percentile of temperature.

    ``percentile_approx`` returns actual input values with rank error of about
    n / accuracy, and is a mergeable sketch, so a hot city is combined map-side.
    """
    rows = history.where(F.col("city_key").isNotNull() & F.col("temperature_celsius").isNotNull())
    return rows.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temperature_celsius", 0.5, accuracy).alias("p50"),
        F.percentile_approx("temperature_celsius", 0.95, accuracy).alias("p95"),
    )
