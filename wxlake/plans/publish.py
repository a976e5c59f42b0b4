"""Publishing gold into catalog tables, as named queries over a table folder.

Each query builds gold through the written lake layers, then works in a fresh
database located under the session's shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators import gold as gold_ops
from wxlake.operators import silver as silver_ops
from wxlake.plans import jobs
from wxlake.plans.layers import _written_bronze
from wxlake.schemas import LOAD_ORDER, TABLE_COLUMNS, UNBOUNDED_TABLES
from wxlake.session import fresh_dir, pin_utc
from wxlake.sources import lake, releases, warehouse
from wxlake.sources.tables import landed_responses, later_responses


def _gold(spark: SparkSession, root: str) -> tuple[jobs.LakePaths, dict[str, DataFrame]]:
    paths = _written_bronze(spark, root)
    jobs.bronze_to_silver(spark, paths)
    return paths, jobs.silver_to_gold(spark, paths)


def _database(spark: SparkSession) -> str:
    db = f"wxlake_{uuid.uuid4().hex[:10]}"
    warehouse.create_database(spark, db, fresh_dir(spark, "warehouse"))
    return db


def ensure_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create-if-absent, run twice, next to an already loaded fact table.

    The fact table exists with its gold rows; the two dimensions are absent.
    Both runs leave the fact untouched and create the dimensions empty.
    """
    _, gold = _gold(spark, root)
    db = _database(spark)
    # The fact table takes unbounded text here so that every gold row loads;
    # length limits are the concern of the validation job.
    warehouse.reset_tables(spark, db, UNBOUNDED_TABLES)
    gold["weather_prediction"].select(*TABLE_COLUMNS["weather_prediction"]).write.insertInto(
        f"{db}.weather_prediction"
    )
    warehouse.drop_tables(spark, db, ["dim_time", "dim_city"])
    warehouse.ensure_tables(spark, db)
    warehouse.ensure_tables(spark, db)
    rows = [
        (t, len(spark.table(f"{db}.{t}").columns), spark.table(f"{db}.{t}").count()) for t in LOAD_ORDER
    ]
    return spark.createDataFrame(rows, "table_name string, n_columns int, row_count bigint")


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Append, append again, then overwrite gold into tables with unbounded text; counts after each."""
    _, gold = _gold(spark, root)
    db = _database(spark)
    warehouse.reset_tables(spark, db, UNBOUNDED_TABLES)
    steps = []
    for mode in ("append", "append", "overwrite"):
        warehouse.load_tables(gold, db, mode=mode)
        steps.append(warehouse.table_counts(spark, db))
    rows = [(t, steps[0][t], steps[1][t], steps[2][t]) for t in LOAD_ORDER]
    return spark.createDataFrame(
        rows,
        "table_name string, rows_after_append bigint, rows_after_second_append bigint, "
        "rows_after_overwrite bigint",
    )


def publish_gold(spark: SparkSession, root: str) -> DataFrame:
    """Validate all gold tables, then load them all or none; per table, violations and rows loaded.

    The publish job itself raises when rules are broken; this view reports the
    written violation report and the resulting table row counts either way.
    """
    paths, gold = _gold(spark, root)
    db = _database(spark)
    warehouse.reset_tables(spark, db)
    report_path = f"{paths.root}/publish_report"
    try:
        warehouse.publish_gold(gold, db, report_path)
    except warehouse.ConstraintViolation:
        pass
    per_table = spark.read.parquet(report_path).groupBy("table_name").agg(
        F.sum("violations").cast("bigint").alias("violations")
    )
    loaded = spark.createDataFrame(
        [(t, c) for t, c in warehouse.table_counts(spark, db).items()], "table_name string, loaded_rows bigint"
    )
    return per_table.join(loaded, "table_name", "right").select(
        "table_name", F.coalesce("violations", F.lit(0).cast("bigint")).alias("violations"), "loaded_rows"
    )


def publish_in_one_switch(spark: SparkSession, root: str) -> DataFrame:
    """What readers find after each of five attempts to publish, three of which fail half way.

    The first version of gold is built over the first batch of responses, the second
    over both.  Failing attempts stop once one, two or three tables are loaded.
    """
    pin_utc(spark)
    paths = jobs.LakePaths(fresh_dir(spark, "lake"))
    versions = []
    for batch_id, batch in enumerate((landed_responses(spark, root), later_responses(spark, root)), 1):
        jobs.raw_to_bronze(batch, paths, str(batch_id))
        silver = silver_ops.to_silver(lake.read_bronze(spark, paths.bronze, paths.versions)).checkpoint()
        versions.append(gold_ops.star_schema(silver))
    db = _database(spark)
    releases.create_release_tables(spark, db)

    found = []
    for attempt, version, fails_at in [("first", 1, 0), *((f"fails_after_{n}", 2, n) for n in (1, 2, 3)), ("second", 2, 0)]:

        def stop(table: str, last: str | None = LOAD_ORDER[fails_at - 1] if fails_at else None) -> None:
            if table == last:
                raise InterruptedError(f"stopped after {table}")

        try:
            releases.publish_release(versions[version - 1], db, version, stop)
        except InterruptedError:
            pass
        seen = releases.current_version(spark, db)
        found += [(attempt, table, seen, n) for table, n in warehouse.table_counts(spark, db).items()]
    return spark.createDataFrame(found, "attempt string, table_name string, version int, n_rows bigint")
