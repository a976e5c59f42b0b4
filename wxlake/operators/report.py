"""The reporting dataset: fact rows left-joined to both dimensions.

The dimensions are small next to the fact (one row per city tuple and per
forecast instant), so each is broadcast after its row count is checked and the
fact is never shuffled; a dimension over the limit is joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wxlake.operators.sizing import broadcast_if_small
from wxlake.schemas import FACT_COLUMNS, REPORT_COLUMNS

CITY_ATTRIBUTES = ["city_name", "city_latitude", "city_longitude", "country", "timezone_from_utc"]


def join_city(fact: DataFrame, dim_city: DataFrame, checked: bool = True) -> DataFrame:
    """Each fact row with the attributes of every ``dim_city`` row of its key.

    Unmatched facts and null keys keep one row with null attributes; a key held
    by k dimension rows yields k rows.
    """
    dim = broadcast_if_small(dim_city) if checked else dim_city
    joined = fact.join(dim, "city_key", "left")
    return joined.select(*FACT_COLUMNS, *CITY_ATTRIBUTES)


def join_time(fact: DataFrame, dim_time: DataFrame, checked: bool = True) -> DataFrame:
    """Each fact row with the weekday of its exact forecast instant; unmatched gets null."""
    dim = broadcast_if_small(dim_time) if checked else dim_time
    joined = fact.join(dim, "forecast_datetime", "left")
    return joined.select(*FACT_COLUMNS, "day_of_week")


def forecast_report(fact: DataFrame, dim_city: DataFrame, dim_time: DataFrame) -> DataFrame:
    """The ten fact columns, then ``day_of_week``, then ``city_name``.  Unordered."""
    city = broadcast_if_small(dim_city.select("city_key", "city_name"))
    time = broadcast_if_small(dim_time.select("forecast_datetime", "day_of_week"))
    joined = fact.join(city, "city_key", "left").join(time, "forecast_datetime", "left")
    return joined.select(*REPORT_COLUMNS)
