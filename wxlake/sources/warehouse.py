"""Published tables in the Spark catalog: create, ensure, load, and validated publishing.

Tables are Parquet tables in a database whose location is given by the caller.
Parquet tables accept ``NOT NULL`` in their DDL but still store nulls, so the
limits are also counted by ``check_constraints`` before a publish loads
anything.  Loads are not atomic across the three tables; ``publish_gold``
therefore validates every table before loading any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlake.operators.quality import check_constraints
from wxlake.schemas import LOAD_ORDER, PUBLISHED_TABLES, TABLE_COLUMNS


class ConstraintViolation(RuntimeError):
    """Raised when gold rows break the published limits; nothing was loaded."""


def create_database(spark: SparkSession, db: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")


def drop_tables(spark: SparkSession, db: str, tables=LOAD_ORDER) -> None:
    """Drop the published tables when they exist."""
    for t in tables:
        spark.sql(f"DROP TABLE IF EXISTS {db}.{t}")


def create_tables(spark: SparkSession, db: str, ddl: dict[str, str] = PUBLISHED_TABLES) -> None:
    """Create the published tables; an existing table is an error (drop first)."""
    for t in LOAD_ORDER:
        spark.sql(f"CREATE TABLE {db}.{t} ({ddl[t]}) USING parquet")


def reset_tables(spark: SparkSession, db: str, ddl: dict[str, str] = PUBLISHED_TABLES) -> None:
    """Drop, then create, all three tables: an empty, typed warehouse."""
    drop_tables(spark, db)
    create_tables(spark, db, ddl)


def ensure_table(spark: SparkSession, db: str, name: str, ddl: dict[str, str] = PUBLISHED_TABLES) -> None:
    """Create one table only when it is absent; an existing table and its rows stay as they are."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name} ({ddl[name]}) USING parquet")


def ensure_tables(spark: SparkSession, db: str, ddl: dict[str, str] = PUBLISHED_TABLES) -> None:
    for t in LOAD_ORDER:
        ensure_table(spark, db, t, ddl)


def load_tables(gold: dict[str, DataFrame], db: str, mode: str = "append") -> None:
    """Bulk-load gold into the tables in order fact, time, city; columns matched by name.

    ``append`` (the default) adds rows, so loading twice doubles every table;
    ``overwrite`` replaces the rows for a repeatable refresh.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown load mode {mode!r}")
    for t in LOAD_ORDER:
        gold[t].select(*TABLE_COLUMNS[t]).write.insertInto(f"{db}.{t}", overwrite=(mode == "overwrite"))


def table_counts(spark: SparkSession, db: str) -> dict[str, int]:
    return {t: spark.table(f"{db}.{t}").count() for t in LOAD_ORDER}


def publish_gold(gold: dict[str, DataFrame], db: str, report_path: str) -> DataFrame:
    """Validate all three tables, write the violation report, then load all or nothing.

    When any rule is broken the report is written and ``ConstraintViolation``
    is raised before any table is touched.
    """
    spark = next(iter(gold.values())).sparkSession
    checks = check_constraints(gold)
    checks.write.mode("overwrite").parquet(report_path)
    report = spark.read.parquet(report_path)
    total = report.agg({"violations": "sum"}).first()[0] or 0
    if total > 0:
        raise ConstraintViolation(f"{total} gold rows break published limits; see {report_path}")
    load_tables(gold, db, mode="overwrite")
    return report
