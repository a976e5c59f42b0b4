"""Declared schemas of every layer.

The raw forecast schema is declared once instead of being inferred per file:
inference breaks when a field is missing from every slot (``rain`` on a dry
forecast) or prints as a whole number in one file and a fraction in another.
``cod`` and ``message`` are text so that numeric and textual error bodies both
parse.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def _f(name, dtype):
    return T.StructField(name, dtype, True)


_S, _L, _D = T.StringType(), T.LongType(), T.DoubleType()

RAW_SCHEMA = T.StructType([
    _f("cod", _S), _f("message", _S), _f("cnt", _L),
    _f("city", T.StructType([
        _f("id", _L), _f("name", _S),
        _f("coord", T.StructType([_f("lat", _D), _f("lon", _D)])),
        _f("country", _S), _f("timezone", _L), _f("sunrise", _L), _f("sunset", _L),
    ])),
    _f("list", T.ArrayType(T.StructType([
        _f("dt", _L),
        _f("main", T.StructType([
            _f("temp", _D), _f("feels_like", _D), _f("temp_min", _D), _f("temp_max", _D),
            _f("pressure", _L), _f("sea_level", _L), _f("grnd_level", _L),
            _f("humidity", _L), _f("temp_kf", _D),
        ])),
        _f("weather", T.ArrayType(T.StructType([
            _f("id", _L), _f("main", _S), _f("description", _S), _f("icon", _S),
        ]))),
        _f("clouds", T.StructType([_f("all", _L)])),
        _f("wind", T.StructType([_f("speed", _D), _f("deg", _L), _f("gust", _D)])),
        _f("visibility", _L), _f("pop", _D),
        _f("rain", T.StructType([_f("3h", _D)])),
        _f("sys", T.StructType([_f("pod", _S)])),
        _f("dt_txt", _S),
    ]))),
])

LANDED_DDL = (
    "object_key STRING, run_id BIGINT, zip_code STRING, country_code STRING, "
    "fetched_at TIMESTAMP, landed_at TIMESTAMP, http_status INT, body STRING"
)

LOCATIONS_DDL = "zip_code STRING, country_code STRING"

FETCH_RUNS_DDL = (
    "run_id BIGINT, scheduled_for TIMESTAMP, trigger STRING, started_at TIMESTAMP, "
    "finished_at TIMESTAMP, status STRING, note STRING"
)

def _struct(pairs):
    return T.StructType([_f(n, t) for n, t in pairs])


_I, _TS = T.IntegerType(), T.TimestampType()

# Bronze: the 34 flattened leaves in this order, then the partition column.
BRONZE_SCHEMA = _struct([
    ("latitude", _D), ("longitude", _D), ("country", _S), ("city_id", _L), ("city_name", _S),
    ("sunrise", _L), ("sunset", _L), ("timezone", _L), ("cnt", _L), ("cod", _S), ("message", _S),
    ("dt", _L), ("main_temp", _D), ("main_feels_like", _D), ("main_temp_min", _D),
    ("main_temp_max", _D), ("main_pressure", _L), ("main_sea_level", _L), ("main_grnd_level", _L),
    ("main_humidity", _L), ("main_temp_kf", _D), ("weather_description", _S), ("weather_icon", _S),
    ("weather_id", _L), ("wather_main", _S), ("clouds_all", _L), ("wind_speed", _D),
    ("wind_deg", _L), ("wind_gust", _D), ("visibility", _L), ("pop", _D), ("sys_pod", _S),
    ("dt_txt", _S), ("rain_3h", _D), ("zip_code", _S),
])
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Silver: 21 columns; replaced columns keep their place, derived ones follow.
SILVER_SCHEMA = _struct([
    ("atmospheric_pressure_hpa", _D), ("humidity_percentage", _D), ("weather_parameter", _S),
    ("cloudiness_percentage", _D), ("wind_speed_meter_per_sec", _D),
    ("wind_gust_meter_per_sec", _D), ("average_visibility_meters", _L),
    ("probability_of_precipitation", _D), ("rain_volume_last_3h_mm", _D), ("city_name", _S),
    ("city_latitude", _D), ("city_longitude", _D), ("country", _S), ("timezone_from_utc", _D),
    ("forecast_datetime", _TS), ("temperature_celsius", _D),
    ("feels_like_temperature_celsius", _D), ("minimum_temperature_celsius", _D),
    ("maximum_temperature_celsius", _D), ("wind_direction", _S), ("day_of_week", _I),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

FACT_COLUMNS = [
    "forecast_datetime", "city_key", "weather_parameter", "temperature_celsius",
    "humidity_percentage", "wind_speed_meter_per_sec", "cloudiness_percentage",
    "probability_of_precipitation", "rain_volume_last_3h_mm", "wind_direction",
]
DIM_CITY_COLUMNS = [
    "city_key", "city_name", "city_latitude", "city_longitude", "country", "timezone_from_utc",
]
DIM_TIME_COLUMNS = ["forecast_datetime", "day_of_week"]
REPORT_COLUMNS = FACT_COLUMNS + ["day_of_week", "city_name"]

# Published table definitions.  Spark parquet tables accept NOT NULL and
# VARCHAR(n) in DDL; the limits are also checked by a validation job before
# loading, because a parquet table stores nulls despite NOT NULL.
PUBLISHED_TABLES = {
    "weather_prediction": (
        "forecast_datetime TIMESTAMP NOT NULL, city_key VARCHAR(30) NOT NULL, "
        "weather_parameter VARCHAR(15), temperature_celsius DOUBLE, humidity_percentage DOUBLE, "
        "wind_speed_meter_per_sec DOUBLE, cloudiness_percentage DOUBLE, "
        "probability_of_precipitation DOUBLE, rain_volume_last_3h_mm DOUBLE, "
        "wind_direction VARCHAR(10)"
    ),
    "dim_time": "forecast_datetime TIMESTAMP NOT NULL, day_of_week INT",
    "dim_city": (
        "city_key VARCHAR(30) NOT NULL, city_name VARCHAR(60), city_latitude DOUBLE, "
        "city_longitude DOUBLE, country VARCHAR(10), timezone_from_utc DOUBLE"
    ),
}

# Same columns with unbounded text, for loads that must not truncate or refuse rows.
UNBOUNDED_TABLES = {
    "weather_prediction": (
        "forecast_datetime TIMESTAMP, city_key STRING, weather_parameter STRING, "
        "temperature_celsius DOUBLE, humidity_percentage DOUBLE, wind_speed_meter_per_sec DOUBLE, "
        "cloudiness_percentage DOUBLE, probability_of_precipitation DOUBLE, "
        "rain_volume_last_3h_mm DOUBLE, wind_direction STRING"
    ),
    "dim_time": "forecast_datetime TIMESTAMP, day_of_week INT",
    "dim_city": (
        "city_key STRING, city_name STRING, city_latitude DOUBLE, city_longitude DOUBLE, "
        "country STRING, timezone_from_utc DOUBLE"
    ),
}

TABLE_COLUMNS = {
    "weather_prediction": FACT_COLUMNS,
    "dim_time": DIM_TIME_COLUMNS,
    "dim_city": DIM_CITY_COLUMNS,
}

# Load order of the published tables: fact, then time, then city.
LOAD_ORDER = ["weather_prediction", "dim_time", "dim_city"]


def raw_paths(schema: T.DataType = RAW_SCHEMA, prefix: str = "") -> list[str]:
    """Every field path of a schema, with ``[]`` after arrays (``list[].main.temp``)."""
    paths: list[str] = []
    if isinstance(schema, T.StructType):
        for f in schema.fields:
            p = f"{prefix}.{f.name}" if prefix else f.name
            paths.append(p)
            paths.extend(raw_paths(f.dataType, p))
    elif isinstance(schema, T.ArrayType):
        paths.extend(raw_paths(schema.elementType, prefix + "[]"))
    return paths
