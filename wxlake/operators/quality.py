"""Data-quality views: profiles, published-limit checks, key conflicts and raw-schema drift."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.functions import city_key, epoch_to_timestamp
from wxlake.schemas import RAW_SCHEMA
from wxlake.session import ship_package


def _unpivot(wide: DataFrame, names: list[str], fields: list[str]) -> DataFrame:
    """One wide row of ``<name>__<field>`` columns to one row per name."""
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("column_name"), *[F.col(f"{n}__{f}").alias(f) for f in fields])
            for n in names
        ]
    )
    return wide.select(F.inline(rows))


def null_profile(silver: DataFrame) -> DataFrame:
    """Per silver column: the row count and its nulls (NaN and empty text are not null)."""
    names = silver.columns
    aggs = []
    for n in names:
        aggs += [F.count(F.lit(1)).alias(f"{n}__n_rows"), F.count_if(F.col(n).isNull()).alias(f"{n}__n_null")]
    return _unpivot(silver.agg(*aggs), names, ["n_rows", "n_null"])


def numeric_columns(df: DataFrame) -> list[str]:
    numeric = (T.DoubleType, T.LongType, T.IntegerType, T.FloatType, T.ShortType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric)]


def measure_ranges(silver: DataFrame) -> DataFrame:
    """Per numeric silver column: non-null count, minimum, maximum and mean, as doubles."""
    names = numeric_columns(silver)
    aggs = []
    for n in names:
        v = F.col(n).cast("double")
        aggs += [
            F.count(v).alias(f"{n}__n_values"),
            F.min(v).alias(f"{n}__min_value"),
            F.max(v).alias(f"{n}__max_value"),
            F.avg(v).alias(f"{n}__mean_value"),
        ]
    return _unpivot(silver.agg(*aggs), names, ["n_values", "min_value", "max_value", "mean_value"])


# The published limits: (table, column, rule, limit).  Lengths count Unicode
# code points; a null passes a length rule.
PUBLISHED_RULES = [
    ("weather_prediction", "forecast_datetime", "not_null", None),
    ("weather_prediction", "city_key", "not_null", None),
    ("dim_time", "forecast_datetime", "not_null", None),
    ("dim_city", "city_key", "not_null", None),
    ("weather_prediction", "city_key", "max_length", 30),
    ("weather_prediction", "weather_parameter", "max_length", 15),
    ("weather_prediction", "wind_direction", "max_length", 10),
    ("dim_city", "city_key", "max_length", 30),
    ("dim_city", "city_name", "max_length", 60),
    ("dim_city", "country", "max_length", 10),
]


def _violation(rule: str, column: str, limit: int | None) -> Column:
    c = F.col(column)
    if rule == "not_null":
        return F.count_if(c.isNull())
    return F.count_if(F.char_length(c) > limit)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking each published rule, one row per rule, zero counts included.

    One aggregation per table, so each table is scanned once for all its rules.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for table, df in tables.items():
        rules = [r for r in PUBLISHED_RULES if r[0] == table]
        if not rules:
            continue
        counts = df.agg(*[_violation(rule, col, lim).alias(f"r{i}") for i, (_, col, rule, lim) in enumerate(rules)])
        rows = F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.lit(rule).alias("rule"),
                    F.lit(lim).cast("int").alias("limit"),
                    F.col(f"r{i}").cast("bigint").alias("violations"),
                )
                for i, (_, col, rule, lim) in enumerate(rules)
            ]
        )
        parts.append(counts.select(F.inline(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out if parts else spark.createDataFrame([], "table_name string")


def city_key_conflicts(dim_city: DataFrame) -> DataFrame:
    """City keys the dimension holds more than once, with their distinct names and offsets."""
    return (
        dim_city.where(F.col("city_key").isNotNull())
        .groupBy("city_key")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("city_name").alias("n_names"),
            F.count_distinct("timezone_from_utc").alias("n_offsets"),
        )
        .where(F.col("n_rows") > 1)
    )


def city_key_collisions(silver: DataFrame) -> DataFrame:
    """Keys reached from more than one distinct (latitude, longitude, country) triple."""
    key = city_key(F.col("city_latitude"), F.col("city_longitude"), F.col("country"))
    triples = silver.select(key.alias("city_key"), "city_latitude", "city_longitude", "country").where(
        F.col("city_key").isNotNull()
    ).distinct()
    return triples.groupBy("city_key").agg(F.count(F.lit(1)).alias("n_triples")).where(F.col("n_triples") > 1)


def duplicate_fact_slots(bronze: DataFrame) -> DataFrame:
    """(city key, instant) pairs with several bronze rows, with distinct conditions and codes."""
    keyed = bronze.select(
        city_key(F.col("latitude"), F.col("longitude"), F.col("country")).alias("city_key"),
        epoch_to_timestamp(F.col("dt")).alias("forecast_datetime"),
        "wather_main",
        "zip_code",
    ).where(F.col("city_key").isNotNull())
    return (
        keyed.groupBy("city_key", "forecast_datetime")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("wather_main").alias("n_conditions"),
            F.count_distinct("zip_code").alias("n_zips"),
        )
        .where(F.col("n_rows") > 1)
    )


def cnt_mismatch(good: DataFrame) -> DataFrame:
    """Good documents whose declared slot count is null or differs from the slots they carry.

    ``good``: one row per good object with ``object_key``, ``zip``, ``cnt`` and ``n_slots``.
    """
    return good.where(F.col("cnt").isNull() | (F.col("cnt") != F.col("n_slots"))).select(
        "object_key", F.col("zip").alias("zip_code"), "cnt", "n_slots"
    )


def condition_catalog(conditions: DataFrame) -> DataFrame:
    """Distinct (id, main, description) triples with element and city counts.

    ``conditions``: one row per weather element of every good object (objects
    once), with ``weather_id``, ``main``, ``description`` and ``city_id``.  An
    id is ambiguous when it occurs with more than one (main, description) pair.
    """
    triples = conditions.groupBy("weather_id", "main", "description").agg(
        F.count(F.lit(1)).alias("n_elements"), F.count_distinct("city_id").alias("n_cities")
    )
    ambiguous = F.count(F.lit(1)).over(Window.partitionBy("weather_id")) > 1
    return triples.withColumn("ambiguous", ambiguous)


@F.pandas_udf(T.StringType())
def name_form(names: pd.Series) -> pd.Series:
    """A city name reduced to its form: Unicode NFC, surrounding blanks removed, case folded."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().casefold())


def city_name_variants(cities: DataFrame) -> DataFrame:
    """City ids seen with more than one exact name, and how many forms those names reduce to.

    ``cities``: ``city_id`` and ``city_name`` of every good object.  Names are
    made distinct per id before the normalising helper runs, so it sees one
    row per spelling, not one per response.
    """
    ship_package(cities.sparkSession)
    names = cities.where(F.col("city_id").isNotNull() & F.col("city_name").isNotNull()).select("city_id", "city_name").distinct()
    forms = names.select("city_id", name_form(F.col("city_name")).alias("form"))
    counts = forms.groupBy("city_id").agg(F.count(F.lit(1)).alias("n_names"), F.count_distinct("form").alias("n_forms"))
    return counts.where(F.col("n_names") > 1)


def dim_time_gaps(dim_time: DataFrame, step_hours: int = 3) -> DataFrame:
    """Grid instants (least instant plus multiples of the step, up to the greatest) missing from dim_time."""
    instants = dim_time.where(F.col("forecast_datetime").isNotNull()).select("forecast_datetime")
    bounds = instants.agg(F.min("forecast_datetime").alias("lo"), F.max("forecast_datetime").alias("hi"))
    grid = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step_hours} HOURS"))).alias("missing_datetime")
    )
    present = instants.select(F.col("forecast_datetime").alias("missing_datetime")).distinct()
    return grid.join(present, "missing_datetime", "left_anti")


# --- raw-schema drift -------------------------------------------------------

_MAP = "map<string,string>"
_MAP_ARRAY = "array<map<string,string>>"


def _keys(obj: Column) -> Column:
    """Field names of a parsed JSON object; none for a null."""
    return F.coalesce(F.map_keys(obj), F.array().cast("array<string>"))


def _object_keys(text: Column) -> Column:
    return _keys(F.from_json(text, _MAP))


def _known_children(prefix: str) -> list[str]:
    """Field names the declared raw schema has at a node path such as ``list[].main``."""
    node: T.DataType = RAW_SCHEMA
    for part in [p for p in prefix.split(".") if p]:
        node = node[part.removesuffix("[]")].dataType
        while isinstance(node, T.ArrayType):
            node = node.elementType
    return [f.name for f in node.fields]


def _unknown(keys: Column, prefix: str) -> Column:
    known = F.array(*[F.lit(k) for k in _known_children(prefix)])
    label = prefix + "." if prefix else ""
    return F.transform(F.array_except(keys, known), lambda k: F.concat(F.lit(label), k))


_PARTS = ("main", "clouds", "wind", "rain", "sys")


def _unknown_outside_slots(root: Column) -> Column:
    city = root["city"]
    coord = F.get_json_object(city, "$.coord")
    return F.concat(_unknown(_keys(root), ""), _unknown(_object_keys(city), "city"), _unknown(_object_keys(coord), "city.coord"))


def _unknown_in_slots(slots: Column) -> Column:
    """Unknown fields of all slots of a document, read once for their own fields and once for those of their parts."""

    def names(objects: Column) -> Column:
        return F.coalesce(F.array_distinct(F.flatten(F.transform(objects, _keys))), F.array().cast("array<string>"))

    parts = F.from_json(slots, f"array<struct<weather:{_MAP_ARRAY},{','.join(f'{name}:{_MAP}' for name in _PARTS)}>>")
    keys = F.transform(
        F.array(parts),
        lambda p: F.concat(
            _unknown(names(F.flatten(F.filter(p["weather"], lambda w: w.isNotNull()))), "list[].weather[]"),
            *(_unknown(names(p[name]), f"list[].{name}") for name in _PARTS),
        ),
    )
    return F.concat(_unknown(names(F.from_json(slots, _MAP_ARRAY)), "list[]"), F.coalesce(keys[0], F.array().cast("array<string>")))


def schema_drift(landed: DataFrame) -> DataFrame:
    """Field paths that landed JSON objects carry and the declared raw schema lacks.

    Only bodies that are exactly one JSON object count (type errors allowed).
    A body is parsed once, into the texts of its fields; its slots are then read
    as a whole, never one by one.  Paths are counted over distinct objects, so
    repeated deliveries count once.
    """
    trimmed = F.btrim(F.col("body"), F.lit(" \t\n\r"))
    one_object = trimmed.startswith("{") & trimmed.endswith("}")
    # Read as a list, so that a second document or text after the first shows.
    documents = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), _MAP_ARRAY, {"allowSingleQuotes": "false"})
    # The outer explodes keep Spark from adding filters that would parse the texts again.
    parsed = landed.where(one_object).select("object_key", F.explode_outer(F.array(documents)).alias("documents"))
    roots = parsed.where(F.size("documents") == 1).select("object_key", F.col("documents")[0].alias("root"))
    paths = F.concat(_unknown_outside_slots(F.col("root")), _unknown_in_slots(F.col("root")["list"]))
    found = roots.select("object_key", F.explode_outer(F.array_distinct(paths)).alias("path")).where(F.col("path").isNotNull())
    return found.groupBy("path").agg(F.count_distinct("object_key").alias("n_objects"))
