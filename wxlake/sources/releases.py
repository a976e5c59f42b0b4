"""Publishes all gold tables together: readers change from old to new with a single switch.

Every release is a partition of three stored tables.  Readers use views that show the
release named last in ``releases``; adding one row to that table is the switch, and it
is a single file.  A load that fails before it changes nothing for readers, and what it
leaves behind belongs to a release that nobody names.  Releases are published one after
another.  Old ones stay for readers who are still at work; drop their partitions when
they are done.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.schemas import LOAD_ORDER, TABLE_COLUMNS, UNBOUNDED_TABLES


def create_release_tables(spark: SparkSession, db: str, ddl: dict[str, str] = UNBOUNDED_TABLES) -> None:
    """The stored tables, the list of releases, and a view for every table; what exists already stays as it is."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.releases (n BIGINT, release STRING, version INT, published_at TIMESTAMP) USING parquet")
    for name in LOAD_ORDER:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {db}.{name}_releases ({ddl[name]}, release STRING) USING parquet PARTITIONED BY (release)")
        current = f"SELECT max_by(release, n) FROM {db}.releases"
        spark.sql(f"CREATE VIEW IF NOT EXISTS {db}.{name} AS SELECT {', '.join(TABLE_COLUMNS[name])} FROM {db}.{name}_releases WHERE release = ({current})")


def current_version(spark: SparkSession, db: str) -> int | None:
    """The version that readers find; null before the first release."""
    return spark.table(f"{db}.releases").agg(F.max_by("version", "n")).first()[0]


def publish_release(gold: dict[str, DataFrame], db: str, version: int, loaded: Callable[[str], None] = lambda name: None) -> None:
    """Load all three tables, then switch readers to them.

    ``loaded`` is called after each table; if it raises an error, nothing is published.
    """
    spark = next(iter(gold.values())).sparkSession
    release = uuid.uuid4().hex
    for name in LOAD_ORDER:
        rows = gold[name].select(*TABLE_COLUMNS[name], F.lit(release).alias("release"))
        rows.write.insertInto(f"{db}.{name}_releases")
        loaded(name)
    n = spark.table(f"{db}.releases").agg(F.coalesce(F.max("n"), F.lit(0)) + 1).first()[0]
    row = spark.range(1).select(F.lit(n).cast("bigint").alias("n"), F.lit(release).alias("release"), F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    row.coalesce(1).write.insertInto(f"{db}.releases")
