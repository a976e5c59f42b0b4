"""Column expressions used across the lake layers.

Every function takes and returns a ``Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from wxlake.functions.convert import (
    city_key,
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
from wxlake.functions.text import is_blank, lower_country, strip_blanks, well_formed_zip

__all__ = [
    "city_key",
    "day_of_week",
    "decode_day_night",
    "epoch_to_timestamp",
    "is_blank",
    "kelvin_to_celsius",
    "lower_country",
    "offset_hours",
    "percent_to_fraction",
    "rain_or_zero",
    "strip_blanks",
    "to_double",
    "well_formed_zip",
    "wind_sector",
]
