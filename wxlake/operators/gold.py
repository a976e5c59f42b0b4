"""Gold: the ``weather_prediction`` fact and the city and time dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxlake.functions import city_key
from wxlake.schemas import DIM_CITY_COLUMNS, DIM_TIME_COLUMNS, FACT_COLUMNS


def with_city_key(silver: DataFrame) -> DataFrame:
    """Silver plus ``city_key`` built from latitude, longitude and country."""
    key = city_key(F.col("city_latitude"), F.col("city_longitude"), F.col("country"))
    return silver.withColumn("city_key", key)


def fact_forecast(keyed: DataFrame) -> DataFrame:
    """The fact: ten columns, one row per silver row, no deduplication.

    A slot with two conditions, or a city reached by two postal codes, repeats.
    """
    return keyed.select(*FACT_COLUMNS)


def dim_city(keyed: DataFrame) -> DataFrame:
    """Distinct city tuples.  Distinct on the whole tuple, not the key alone,
    so one key with two spellings of its name or two offsets gives two rows."""
    return keyed.select(*DIM_CITY_COLUMNS).distinct()


def dim_time(silver: DataFrame) -> DataFrame:
    """Distinct observed forecast instants with their weekday; gaps are not filled."""
    return silver.select(*DIM_TIME_COLUMNS).distinct()


def star_schema(silver: DataFrame) -> dict[str, DataFrame]:
    keyed = with_city_key(silver)
    return {
        "weather_prediction": fact_forecast(keyed),
        "dim_city": dim_city(keyed),
        "dim_time": dim_time(silver),
    }
