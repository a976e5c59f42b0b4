"""Keeps gold current from new batches without building it anew.

The fact lies in parts by postal code, and so do the codes' contributions to the
dimensions: how many of a code's rows give which dimension row, in parts by dimension
row.  A batch replaces the rows of those codes whose newest document changed, in the
parts where they have or had any; all other parts stay as they are.  A dimension row is
there as long as some code contributes to it, so it comes with its first fact row and
goes with its last.

Which documents gold was built from is noted last.  A run that stops before is made
good by the next one, which replaces the same rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators import gold as gold_ops
from wxlake.operators import silver as silver_ops
from wxlake.operators.sizing import broadcast_if_small
from wxlake.plans.jobs import LakePaths, raw_to_bronze
from wxlake.schemas import DIM_CITY_COLUMNS, DIM_TIME_COLUMNS, FACT_COLUMNS, SILVER_SCHEMA
from wxlake.session import fresh_dir, pin_utc, shared_root
from wxlake.sources import lake
from wxlake.sources.keyed import read_or_empty
from wxlake.sources.tables import landed_responses, later_responses

PARTS = 64
#: Tasks that write one part, so that none has to hold a part as a whole.
WRITERS = 4

DIMENSION_COLUMNS = [*DIM_TIME_COLUMNS, *DIM_CITY_COLUMNS]
_TYPES = {f.name: f.dataType.simpleString() for f in SILVER_SCHEMA.fields} | {"city_key": "string"}


def _ddl(columns: list[str]) -> str:
    return ", ".join(f"{c} {_TYPES[c]}" for c in columns)


FACT_SCHEMA = f"{_ddl(FACT_COLUMNS)}, zip_code string, part int"
CONTRIBUTED_SCHEMA = f"table_name string, {_ddl(DIMENSION_COLUMNS)}, n bigint, zip_code string, part int"


def _replace_codes(rows: DataFrame, codes: DataFrame, path: str, schema: str) -> None:
    """Put ``rows`` in place of all rows of the given codes in a table that lies in parts.

    Every part keeps one row without a code, which readers pass over: a part can only
    be replaced by rows, also when nothing else is left of it.
    """
    stored = read_or_empty(rows.sparkSession, path, schema)
    touched = rows.select("part").union(stored.join(codes, "zip_code", "left_semi").select("part")).distinct().checkpoint()
    kept = stored.where("zip_code is not null").join(F.broadcast(touched), "part", "left_semi").join(codes, "zip_code", "left_anti")
    whole = kept.unionByName(rows).unionByName(touched, allowMissingColumns=True).checkpoint()
    dealt = whole.repartition("part", F.pmod(F.xxhash64("zip_code"), F.lit(WRITERS)))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)


def _part(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int").alias("part")


def bring_gold_up_to_date(spark: SparkSession, paths: LakePaths) -> int:
    """Take into gold what changed in bronze since the last time; returns the number of postal codes."""
    shared_root(spark)
    noted = f"{paths.gold}/built_from"
    changed = lake.newer_than_stored(lake.read_versions(spark, paths.versions), lake.read_versions(spark, noted)).checkpoint()
    n = changed.count()
    if not n:
        return 0
    codes = broadcast_if_small(changed.select("zip_code"))
    bronze = lake.read_bronze(spark, paths.bronze, paths.versions).join(codes, "zip_code", "left_semi")
    keyed = gold_ops.with_city_key(silver_ops.to_silver(bronze, "zip_code")).checkpoint()

    dimensions = None
    for name, columns in (("dim_time", DIM_TIME_COLUMNS), ("dim_city", DIM_CITY_COLUMNS)):
        found = keyed.groupBy("zip_code", *columns).agg(F.count("*").alias("n")).withColumn("table_name", F.lit(name))
        dimensions = found if dimensions is None else dimensions.unionByName(found, allowMissingColumns=True)
    dimensions = dimensions.withColumn("part", _part("table_name", *DIMENSION_COLUMNS))
    _replace_codes(dimensions.checkpoint(), codes, f"{paths.gold}/dimensions", CONTRIBUTED_SCHEMA)
    _replace_codes(keyed.select(*FACT_COLUMNS, "zip_code", _part("zip_code")), codes, f"{paths.gold}/fact", FACT_SCHEMA)
    lake.write_versions(changed, noted)
    return n


def dimension_rows(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Every row of both dimensions with ``n``, the number of fact rows behind it."""
    stored = read_or_empty(spark, f"{paths.gold}/dimensions", CONTRIBUTED_SCHEMA).where("zip_code is not null")
    return stored.groupBy("table_name", *DIMENSION_COLUMNS).agg(F.sum("n").alias("n"))


def read_current_gold(spark: SparkSession, paths: LakePaths) -> dict[str, DataFrame]:
    """The fact and both dimensions as they are now."""
    rows = dimension_rows(spark, paths)
    return {
        "weather_prediction": read_or_empty(spark, f"{paths.gold}/fact", FACT_SCHEMA).where("zip_code is not null").select(*FACT_COLUMNS),
        "dim_time": rows.where("table_name = 'dim_time'").select(*DIM_TIME_COLUMNS),
        "dim_city": rows.where("table_name = 'dim_city'").select(*DIM_CITY_COLUMNS),
    }


def update_gold(spark: SparkSession, root: str) -> DataFrame:
    """The rows of both dimensions before and after the later batch, with the number of fact rows behind them."""
    pin_utc(spark)
    paths = LakePaths(fresh_dir(spark, "lake"))
    states = []
    for batch_id, batch in enumerate((landed_responses(spark, root), later_responses(spark, root)), 1):
        raw_to_bronze(batch, paths, str(batch_id))
        bring_gold_up_to_date(spark, paths)
        states.append(dimension_rows(spark, paths).checkpoint())
    before = states[0].withColumnRenamed("n", "rows_before").withColumn("rows_after", F.lit(0))
    after = states[1].withColumnRenamed("n", "rows_after").withColumn("rows_before", F.lit(0))
    columns = ["table_name", "forecast_datetime", *DIM_CITY_COLUMNS]
    return before.unionByName(after).groupBy(*columns).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"))
