"""Lake layer storage: bronze partitioned by postal code, the silver snapshot and gold folders."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake.operators.sizing import broadcast_if_small
from wxlake.schemas import BRONZE_SCHEMA, DIM_CITY_COLUMNS, DIM_TIME_COLUMNS, FACT_COLUMNS
from wxlake.session import fresh_dir

GOLD_TABLES = {
    "weather_prediction": FACT_COLUMNS,
    "dim_city": DIM_CITY_COLUMNS,
    "dim_time": DIM_TIME_COLUMNS,
}

# Writer option that stops the output committer from leaving _SUCCESS markers.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def write_bronze(bronze: DataFrame, path: str) -> None:
    """Replace the partitions of the postal codes present in ``bronze``; other codes keep theirs.

    Bronze holds one document per code, so grouping each code's rows into one
    task gives one file per partition without skew.  Rewriting the same rows
    again leaves the same content: the write is idempotent.
    """
    (
        bronze.repartition("zip_code")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("zip_code")
        .parquet(path)
    )


def _read_or_empty(spark: SparkSession, schema, path: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def read_bronze(spark: SparkSession, path: str, versions_path: str) -> DataFrame:
    """Bronze rows of every code's newest document, with the declared schema (codes stay text).

    A code whose newest document holds no forecast has no rows, although the
    partition of an earlier one may still be there.  Empty before the first write.
    """
    empty = read_versions(spark, versions_path).where("n_rows = 0").select("zip_code")
    return _read_or_empty(spark, BRONZE_SCHEMA, path).join(broadcast_if_small(empty), "zip_code", "left_anti")


def _remove_files(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs

    for part in parts:
        for path in part["path"]:
            filesystem, file = fs.FileSystem.from_uri(path)
            folder = unquote(file).rsplit("/", 1)[0]
            if filesystem.get_file_info(folder).type == fs.FileType.Directory:  # else it went with another file
                filesystem.delete_dir(folder)
        yield part


class OwnBronze:
    """A lake folder made for this run, whose empty bronze partitions may therefore be removed."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = fresh_dir(spark, "lake")

    def remove_empty_partitions(self, path: str, versions_path: str) -> int:
        """Remove the folders of codes whose newest document has no rows; returns how many files they held."""
        if not path.startswith(f"{self.root}/"):
            raise ValueError(f"{path} was not made by this run")
        empty = read_versions(self.spark, versions_path).where("n_rows = 0").select("zip_code")
        stored = _read_or_empty(self.spark, BRONZE_SCHEMA, path)
        if not stored.inputFiles():
            return 0
        files = stored.select("zip_code", F.col("_metadata.file_path").alias("path")).join(broadcast_if_small(empty), "zip_code", "left_semi")
        return files.select("path").distinct().mapInPandas(_remove_files, "path string").count()


def write_silver(silver: DataFrame, path: str) -> None:
    """Replace the whole silver snapshot."""
    silver.write.mode("overwrite").parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver with the union of all file schemas; columns a file lacks read as null."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def write_gold(tables: dict[str, DataFrame], path: str) -> None:
    """Overwrite the fact and both dimensions, one folder each, without marker files."""
    for name, cols in GOLD_TABLES.items():
        tables[name].select(*cols).write.mode("overwrite").options(**NO_SUCCESS_MARKER).parquet(f"{path}/{name}")


def read_gold(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{path}/{name}").select(*cols) for name, cols in GOLD_TABLES.items()}


def write_versions(versions: DataFrame, path: str) -> None:
    """Add which landing object each code now follows and how many bronze rows it gave."""
    versions.select("zip_code", "object_key", "fetched_at", "n_rows").write.mode("append").parquet(path)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of every code: versions are only ever added, so none is lost in a crash."""
    stored = _read_or_empty(spark, "zip_code string, object_key string, fetched_at timestamp, n_rows long", path)
    newest = F.max(F.struct("fetched_at", "object_key", "n_rows")).alias("newest")
    return stored.groupBy("zip_code").agg(newest).select("zip_code", "newest.object_key", "newest.fetched_at", "newest.n_rows")


def newer_than_stored(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates (one per code) that are newer than the code's stored version, or new codes."""
    s = stored.select(
        "zip_code", F.col("fetched_at").alias("s_fetched"), F.col("object_key").alias("s_key")
    )
    joined = candidates.join(s, "zip_code", "left")
    newer = F.col("s_fetched").isNull() | (
        F.struct("fetched_at", "object_key") > F.struct(F.col("s_fetched"), F.col("s_key"))
    )
    return joined.where(newer).drop("s_fetched", "s_key")
