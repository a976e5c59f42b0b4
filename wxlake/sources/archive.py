"""Moves landed files into an archive of few large files, from which they can be replayed.

The archive holds whole landed responses, columns and bodies, as Parquet files by
the UTC date of their fetch time.  Archiving takes two steps.  First the objects
that the archive doesn't hold yet are added, all at once: a write that stops half
way leaves nothing that readers see.  Then those landed files are removed whose
object is in the archive with the same number of bytes.  A run that stops between
the steps loses nothing, and the next one finishes its work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.operators.sizing import broadcast_if_small
from wxlake.schemas import LANDED_DDL
from wxlake.session import fresh_dir
from wxlake.sources.keyed import read_or_empty
from wxlake.sources.landing import land_all, list_landing, open_folder, read_files

ARCHIVE_DDL = f"{LANDED_DDL}, size_bytes BIGINT, batch INT, fetch_date DATE"
#: Bytes of bodies that an archive file holds at most, before compression (a single longer body apart); a task that writes one sorts them in memory.
FILE_BYTES = 64 << 20


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived object once, with the columns of landed responses, its size, batch and fetch date."""
    return read_or_empty(spark, path, ARCHIVE_DDL)


def _dealt_by_date(objects: DataFrame, file_bytes: int) -> DataFrame:
    """Objects dealt to tasks so that each writes one file of one date, however many objects a date has."""
    days = objects.groupBy("fetch_date").agg(F.ceil(F.sum("size_bytes") / file_bytes).alias("files"), F.count("*").alias("n"))
    files, earlier = F.greatest("files", F.lit(1)), Window.orderBy("fetch_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("fetch_date").alias("day"), files.alias("files"), F.coalesce(F.sum(files).over(earlier), F.lit(0)).alias("first"))
    days = broadcast_if_small(days)
    tasks = days.agg(F.sum("files")).first()[0] or 1
    dealt = objects.join(days, objects.fetch_date.eqNullSafe(days.day))
    lot = (F.col("first") + F.pmod(F.xxhash64("object_key"), "files")).cast("int")
    return dealt.withColumn("lot", lot).repartitionById(int(tasks), "lot").drop("day", "files", "first", "lot")


def store_landed(landing_root: str, log: DataFrame, path: str, batch: int, file_bytes: int = FILE_BYTES) -> int:
    """Add the landed files that the archive at ``path`` lacks; returns how many there were.

    ``log`` tells when and for what each object was fetched.  Bodies come from the
    files and are read only where they are written, so no shuffle moves them.
    Files that the log doesn't know stay in landing.
    """
    spark = log.sparkSession
    about = log.drop("body").dropDuplicates(["object_key"])
    known = read_archive(spark, path).select("object_key")
    files = list_landing(spark, landing_root).join(known, "object_key", "left_anti")
    new = files.join(about, "object_key").withColumn("fetch_date", F.to_date("fetched_at")).checkpoint()
    n = new.count()
    if n:
        read = read_files(landing_root, keep_all=True)
        dealt = _dealt_by_date(new, file_bytes)
        columns = {name: kind for name, kind in dealt.dtypes} | {"body": "string"}
        stored = dealt.mapInPandas(read, ", ".join(f"{name} {kind}" for name, kind in columns.items()))
        names = [c.split()[0] for c in ARCHIVE_DDL.split(", ")]
        stored.withColumn("batch", F.lit(batch)).select(*names).write.mode("append").partitionBy("fetch_date").parquet(path)
    return n


def _remove(root: str):
    def remove(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_folder(root)
        for part in parts:
            for key in part["object_key"]:
                try:
                    filesystem.delete_file(f"{base}/{key}")
                except FileNotFoundError:  # an earlier attempt of this task removed it
                    pass
            yield part[["object_key"]]

    return remove


class LandingFolder:
    """A landing folder made for this run, whose files may therefore be moved away."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = fresh_dir(spark, "landing")

    def land(self, landed: DataFrame) -> int:
        """Write a file for every landed object."""
        return land_all(landed, self.root)

    def clear_archived(self, path: str) -> int:
        """Remove the files whose object the archive holds in full; returns how many there were."""
        stored = read_archive(self.spark, path).select("object_key", "size_bytes")
        safe = list_landing(self.spark, self.root).join(stored, ["object_key", "size_bytes"], "left_semi")
        return safe.mapInPandas(_remove(self.root), "object_key string").count()

    def archive(self, log: DataFrame, path: str, batch: int) -> None:
        """Move all landed files that ``log`` knows into the archive."""
        store_landed(self.root, log, path, batch)
        self.clear_archived(path)
