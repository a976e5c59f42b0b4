"""The landing area: one JSON file per landing object, and manifests of it.

A landing object's key is its relative path,
``landing/json/run_id=<run or adhoc>/zip_code=<zip as typed>/<name>.json``.
Writing a file per object is inherently per-row I/O, so it runs inside
Arrow-batched tasks on the executors through a filesystem
opened from the landing root's URI (local, HDFS or object store).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.session import shared_root, ship_package

# Path fields of an object key: the run folder and the postal-code folder.
RUN_PATTERN = r"run_id=([^/]*)/"
ZIP_PATTERN = r"zip_code=([^/]*)/"
ADHOC_RUN = "adhoc"


def open_folder(root: str):
    """The file system that holds a folder (local, HDFS or an object store), and the folder's path there."""
    from pyarrow import fs

    filesystem, path = fs.FileSystem.from_uri(root if "://" in root else "file://" + os.path.abspath(root))
    return filesystem, path.rstrip("/")


# Bodies that a task holds at once, apart from what Spark hands it, when it writes or reads the landing folder.
READ_BATCH = 64

# Bytes of bodies that Spark hands a task at once when it writes the landing folder. Its usual 64 MB are held twice, for
# the batch at work and the next one, in every task.
WRITE_BATCH_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _write_objects(root: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = open_folder(root)
        for batch in batches:
            for start in range(0, batch.num_rows, READ_BATCH):
                some, written = batch.slice(start, READ_BATCH), []
                for key, body in zip(some["object_key"].to_pylist(), some["body"].cast(pa.binary()).to_pylist(), strict=True):
                    data = body or b""
                    target = f"{base}/{key}"
                    info = filesystem.get_file_info(target)
                    if info.type == pafs.FileType.File:
                        with filesystem.open_input_stream(target) as f:
                            if f.read() != data:
                                raise ValueError(f"landing object {key} already exists with different content")
                        written.append((key, len(data), False))
                        continue
                    filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    staging = f"{target}.{uuid.uuid4().hex}.tmp"
                    with filesystem.open_output_stream(staging) as out:
                        out.write(data)
                    filesystem.move(staging, target)
                    written.append((key, len(data), True))
                columns = zip(zip(*written, strict=True), (pa.string(), pa.int64(), pa.bool_()), strict=True)
                yield pa.record_batch([pa.array(c, t) for c, t in columns], ["object_key", "size_bytes", "created"])

    return write


def land_raw_responses(landed: DataFrame, landing_root: str) -> DataFrame:
    """Write each landing object's body, unchanged, as a file at ``<root>/<object_key>``.

    Repeated deliveries of a key carry the same bytes, so they are written
    without a deduplicating shuffle: an existing identical file is left alone,
    and a different existing file is an error, never overwritten.  A new file
    is written under a temporary name and moved into place.  Returns one row
    per input row with the key, size and whether this run created the file.
    """
    ship_package(landed.sparkSession)
    rows = landed.select("object_key", "body")
    result = rows.mapInArrow(
        _write_objects(landing_root), "object_key string, size_bytes bigint, created boolean"
    )
    return result


def land_all(landed: DataFrame, landing_root: str) -> int:
    """Run ``land_raw_responses`` now, with little memory whatever the number of objects; the number of input rows."""
    conf = landed.sparkSession.conf
    usual = conf.get(BATCH_BYTES_SETTING, None)
    conf.set(BATCH_BYTES_SETTING, str(WRITE_BATCH_BYTES))
    try:
        return land_raw_responses(landed, landing_root).count()
    finally:
        if usual is None:
            conf.unset(BATCH_BYTES_SETTING)
        else:
            conf.set(BATCH_BYTES_SETTING, usual)


def _children(root: str, kind: str):
    """The folders, or the ``.json`` files with their sizes, that lie directly in each given folder."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = open_folder(root)
        for pdf in batches:
            for folder in pdf["path"]:
                found = filesystem.get_file_info(pafs.FileSelector(f"{base}/{folder}", allow_not_found=True))
                if kind == "files":
                    found = [i for i in found if i.type == pafs.FileType.File and i.path.endswith(".json")]
                else:
                    found = [i for i in found if i.type == pafs.FileType.Directory]
                rows = [(i.path[len(base) + 1 :], i.size or 0) for i in found]
                yield pd.DataFrame(rows, columns=["path", "size_bytes"])

    return read


def list_landing(spark: SparkSession, landing_root: str, prefix: str = "landing/json") -> DataFrame:
    """(object_key, size_bytes) of every ``.json`` file of the landing folder, zero-byte files included.

    Run folders and the postal-code folders in them are listed by tasks of
    their own, so a run folder with most of the objects is spread as well.
    """
    ship_package(spark)
    schema = "path string, size_bytes bigint"
    tasks = spark.sparkContext.defaultParallelism * 4
    runs = spark.createDataFrame([(prefix,)], "path string").mapInPandas(_children(landing_root, "folders"), schema)
    codes = runs.repartition(tasks, "path").mapInPandas(_children(landing_root, "folders"), schema)
    files = codes.repartition(tasks, "path").mapInPandas(_children(landing_root, "files"), schema)
    return files.withColumnRenamed("path", "object_key")


def read_files(root: str, *, keep_all: bool = False):
    """Adds the text of each file; other columns than key and size stay if asked for."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_folder(root)
        for pdf in batches:
            for start in range(0, len(pdf), READ_BATCH):
                some = pdf.iloc[start : start + READ_BATCH]
                bodies = []
                for key in some["object_key"]:
                    with filesystem.open_input_stream(f"{base}/{key}") as f:
                        bodies.append(f.read().decode("utf-8"))
                whole = some.assign(body=bodies)
                yield whole if keep_all else whole[["object_key", "body", "size_bytes"]]

    return read


def read_landing(spark: SparkSession, landing_root: str, prefix: str = "landing/json") -> DataFrame:
    """The landing folder read back: one row per ``.json`` file with its relative path and text.

    Objects are dealt to tasks by their keys, not by folder, and read a few at a
    time.  Zero-byte files are included (Spark's file sources skip them).
    """
    tasks = spark.sparkContext.defaultParallelism * 4
    listed = list_landing(spark, landing_root, prefix).repartition(tasks, "object_key")
    return listed.mapInPandas(read_files(landing_root), "object_key string, body string, size_bytes bigint")


def manifest_columns(object_key, size_bytes) -> list:
    run_text = F.regexp_extract(object_key, RUN_PATTERN, 1)
    return [
        object_key.alias("object_key"),
        F.when(run_text == ADHOC_RUN, F.lit(None)).otherwise(run_text.try_cast("bigint")).alias("run_id"),
        F.regexp_extract(object_key, ZIP_PATTERN, 1).alias("zip_code"),
        size_bytes.cast("bigint").alias("size_bytes"),
    ]


def manifest_from_objects(landed: DataFrame) -> DataFrame:
    """Manifest of landing objects: run and code from each key, size in UTF-8 bytes, landing time.

    One row per distinct key ending in ``.json``; ``n_files`` repeats the count
    on every row.
    """
    objects = landed.where(F.col("object_key").endswith(".json")).select(
        *manifest_columns(F.col("object_key"), F.octet_length(F.coalesce(F.col("body"), F.lit("")))),
        "landed_at",
    ).dropDuplicates(["object_key"])
    total = objects.agg(F.count(F.lit(1))).scalar()
    return objects.withColumn("n_files", total)


def manifest_from_files(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Manifest of a landing folder listing, checked against the object log.

    ``files`` is what ``list_landing`` found.  One row per path found in either:
    ``state`` says whether the file has the size of the logged body (``match`` or
    ``size_differs``), or is a ``missing_file`` or ``not_logged``.  ``n_files``
    repeats the number of files on every row.
    """
    shared_root(files.sparkSession)
    files = files.select("object_key", "size_bytes").checkpoint()
    logged_bytes = F.octet_length(F.coalesce(F.col("body"), F.lit(""))).cast("bigint")
    log = landed.select("object_key", logged_bytes.alias("logged_bytes")).dropDuplicates(["object_key"])
    state = (
        F.when(F.col("size_bytes").isNull(), "missing_file")
        .when(F.col("logged_bytes").isNull(), "not_logged")
        .when(F.col("size_bytes") == F.col("logged_bytes"), "match")
        .otherwise("size_differs")
    )
    both = files.join(log, "object_key", "full")
    return both.select(*manifest_columns(F.col("object_key"), F.col("size_bytes")), "logged_bytes", state.alias("state"), F.lit(files.count()).alias("n_files"))
