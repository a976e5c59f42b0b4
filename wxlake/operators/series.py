"""Forecasts as a series per city: hour by hour, and as unbroken rainy periods.

Fact rows are first averaged per city and instant, a partial aggregate.  The
windows after it see one row per forecast instant of a city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SLOT_HOURS = 3


def _per_city() -> WindowSpec:
    return Window.partitionBy("city_key").orderBy("forecast_datetime")


def _hours(n: int) -> Column:
    return F.make_dt_interval(hours=F.lit(n))


def city_instants(fact: DataFrame) -> DataFrame:
    """One row per city and forecast instant, with the means of its fact rows.

    A second condition or postal code repeats a slot in the fact; a mean is not
    moved by that.  Rows without a city key or an instant are left out.
    """
    known = fact.where("city_key is not null and forecast_datetime is not null")
    return known.groupBy("city_key", "forecast_datetime").agg(
        F.avg("temperature_celsius").alias("temperature"),
        F.avg("wind_speed_meter_per_sec").alias("wind_speed"),
        F.avg("rain_volume_last_3h_mm").alias("rain"),
        F.max("probability_of_precipitation").alias("probability"),
    )


def hourly_forecast(fact: DataFrame) -> DataFrame:
    """An hourly series per city: forecast instants, and the hours between neighbours three hours apart.

    Temperature and wind speed lie on the line between the two instants.  Rain
    is a third of the volume of the three hours that the hour belongs to.
    """
    following = F.lead(F.struct("forecast_datetime", "temperature", "wind_speed", "rain")).over(_per_city())
    steps = city_instants(fact).withColumn("next", following)
    adjoins = F.col("next.forecast_datetime") == F.col("forecast_datetime") + _hours(SLOT_HOURS)
    offsets = F.when(adjoins, F.sequence(F.lit(0), F.lit(SLOT_HOURS - 1))).otherwise(F.array(F.lit(0)))
    hours = steps.withColumn("offset", F.explode(offsets))
    added = F.col("offset") > 0

    def between(name: str) -> Column:
        here = F.col(name)
        return F.when(added, here + (F.col(f"next.{name}") - here) * F.col("offset") / SLOT_HOURS).otherwise(here)

    return hours.select(
        "city_key",
        (F.col("forecast_datetime") + F.make_dt_interval(hours=F.col("offset"))).alias("hour_datetime"),
        added.alias("interpolated"),
        between("temperature").alias("temperature_celsius"),
        between("wind_speed").alias("wind_speed_meter_per_sec"),
        (F.when(added, F.col("next.rain")).otherwise(F.col("rain")) / SLOT_HOURS).alias("rain_mm"),
    )


def rain_periods(fact: DataFrame) -> DataFrame:
    """Per city, every longest series of wet instants, each three hours after the one before it.

    An instant's rain fell in the three hours before it, so a period starts
    three hours before its first instant.
    """
    before = F.lag(F.struct("forecast_datetime", "rain")).over(_per_city())
    steps = city_instants(fact).withColumn("before", before)
    goes_on = (F.col("before.rain") > 0) & (F.col("before.forecast_datetime") == F.col("forecast_datetime") - _hours(SLOT_HOURS))
    wet = steps.where("rain > 0").withColumn("starts", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    return (
        wet.withColumn("period", F.sum("starts").over(_per_city()))
        .groupBy("city_key", "period")
        .agg(
            (F.min("forecast_datetime") - _hours(SLOT_HOURS)).alias("starts_at"),
            F.max("forecast_datetime").alias("ends_at"),
            F.count("*").alias("n_slots"),
            F.sum("rain").alias("total_rain_mm"),
            F.max("rain").alias("peak_rain_mm"),
            F.max("probability").alias("max_probability"),
        )
        .drop("period")
    )
