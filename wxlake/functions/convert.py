"""Unit, code and key conversions from raw forecast leaves to silver and gold values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15
SECONDS_PER_HOUR = 3600

# Wind-sector labels in Portuguese, as the published tables carry them:
# north, east, south, west.
NORTH, EAST, SOUTH, WEST = "Norte", "Leste", "Sul", "Oeste"

# Day-or-night codes of a forecast slot and their spelled-out values.
POD_DAY, POD_NIGHT = "d", "n"
DAY, NIGHT = "day", "night"


def epoch_to_timestamp(c: Column) -> Column:
    """Epoch seconds to a timestamp (UTC instant)."""
    return F.timestamp_seconds(c)


def offset_hours(c: Column) -> Column:
    """A UTC offset in seconds as fractional hours: -12600 gives -3.5."""
    return c / F.lit(SECONDS_PER_HOUR)


def kelvin_to_celsius(c: Column) -> Column:
    """Kelvin to degrees Celsius, unrounded."""
    return c - F.lit(KELVIN_OFFSET)


def to_double(c: Column) -> Column:
    return c.cast("double")


def percent_to_fraction(c: Column) -> Column:
    """0-100 to 0-1, not clamped: 150 gives 1.5."""
    return c.cast("double") / F.lit(100.0)


def rain_or_zero(c: Column) -> Column:
    """Missing rain volume means a dry slot: null becomes 0.0."""
    return F.coalesce(c, F.lit(0.0))


def decode_day_night(c: Column) -> Column:
    """'d' to 'day', 'n' to 'night'; any other value, null included, is kept as it is."""
    return F.when(c == POD_DAY, DAY).when(c == POD_NIGHT, NIGHT).otherwise(c)


def wind_sector(c: Column) -> Column:
    """Bearing in degrees to one of four sectors.

    [0, 45) north, [45, 135) east, [135, 225) south, and everything else west:
    north does not wrap around, so bearings from 225 up to 360, negative
    bearings and a missing bearing all fall into the west sector.
    """
    return (
        F.when((c >= 0) & (c < 45), NORTH)
        .when((c >= 45) & (c < 135), EAST)
        .when((c >= 135) & (c < 225), SOUTH)
        .otherwise(WEST)
    )


def day_of_week(c: Column) -> Column:
    """Weekday of a timestamp in the session zone, 1 Sunday to 7 Saturday."""
    return F.dayofweek(c)


def city_key(lat: Column, lon: Column, country: Column) -> Column:
    """Text of latitude, text of longitude and country, with no separator.

    Doubles print as their shortest round-tripping decimal (-22.9, -43.0).
    Any null part gives a null key.  Without a separator two places can share
    a key: (1.1, 12.3) and (1.11, 2.3) both give ``1.112.3``.
    """
    return F.concat(lat.cast("double").cast("string"), lon.cast("double").cast("string"), country)
