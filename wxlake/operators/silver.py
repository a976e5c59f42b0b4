"""Silver: bronze with units in the names, converted units and decoded codes.

One silver row per bronze row.  Everything is one projection, so the job is a
scan followed by a single code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions import (
    day_of_week,
    decode_day_night,
    epoch_to_timestamp,
    kelvin_to_celsius,
    offset_hours,
    percent_to_fraction,
    rain_or_zero,
    to_double,
    wind_sector,
)
from wxlake.schemas import SILVER_COLUMNS


def silver_columns(bronze: DataFrame) -> dict:
    """Every silver and wide-silver expression over bronze, by output name."""
    b = F.col
    forecast_datetime = epoch_to_timestamp(b("dt"))
    return {
        "atmospheric_pressure_hpa": to_double(b("main_pressure")),
        "humidity_percentage": percent_to_fraction(b("main_humidity")),
        "weather_parameter": b("wather_main"),
        "cloudiness_percentage": percent_to_fraction(b("clouds_all")),
        "wind_speed_meter_per_sec": b("wind_speed"),
        "wind_gust_meter_per_sec": b("wind_gust"),
        "average_visibility_meters": b("visibility"),
        "probability_of_precipitation": b("pop"),
        "rain_volume_last_3h_mm": rain_or_zero(b("rain_3h")),
        "city_name": b("city_name"),
        "city_latitude": b("latitude"),
        "city_longitude": b("longitude"),
        "country": b("country"),
        "timezone_from_utc": offset_hours(b("timezone")),
        "forecast_datetime": forecast_datetime,
        "temperature_celsius": kelvin_to_celsius(b("main_temp")),
        "feels_like_temperature_celsius": kelvin_to_celsius(b("main_feels_like")),
        "minimum_temperature_celsius": kelvin_to_celsius(b("main_temp_min")),
        "maximum_temperature_celsius": kelvin_to_celsius(b("main_temp_max")),
        "wind_direction": wind_sector(b("wind_deg")),
        "day_of_week": day_of_week(forecast_datetime),
        # Computed but not published in silver; exposed by ``silver_wide``.
        "sunrise_datetime": epoch_to_timestamp(b("sunrise")),
        "sunset_datetime": epoch_to_timestamp(b("sunset")),
        "day_or_night": decode_day_night(b("sys_pod")),
        "wind_direction_degrees": to_double(b("wind_deg")),
    }


def to_silver(bronze: DataFrame, *more: str) -> DataFrame:
    """The 21 published silver columns, in order, and further bronze columns after them."""
    exprs = silver_columns(bronze)
    return bronze.select(*[exprs[name].alias(name) for name in SILVER_COLUMNS], *more)


def silver_wide(bronze: DataFrame) -> DataFrame:
    """Conversions that silver computes but does not publish, per bronze row."""
    exprs = silver_columns(bronze)
    names = [
        "forecast_datetime", "sunrise_datetime", "sunset_datetime", "day_or_night",
        "wind_direction_degrees",
    ]
    return bronze.select(F.col("zip_code"), *[exprs[n].alias(n) for n in names])
