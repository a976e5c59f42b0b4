"""The landing folder as a data source, for batch jobs and as a stream that delivers every file once.

``spark.read.format("landing_folder").option("root", ...)`` reads all ``.json``
files as they are now.  With ``readStream`` and the option ``seen``, a folder for
the feed's own notes, each file is delivered once, however late it arrives and
whatever its name or time of change.  Zero-byte files are delivered too.

The stream notes new files in small lists below ``seen`` before it hands them
out, and an offset is the number of the last round of lists.  So a stop at any
point loses no file and repeats none.  Names are compared one run folder at a
time, and tasks read the lists themselves.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from wxlake.session import ship_package
from wxlake.sources.landing import READ_BATCH, manifest_columns, open_folder

PREFIX = "landing/json"
FEED_SCHEMA = "object_key string, size_bytes bigint, body binary"
DELIVERED_SCHEMA = "object_key string, run_id bigint, zip_code string, size_bytes bigint, body_sha256 string, started int"

# Files that one task of the stream reads, and tasks that share one run folder in a batch.
FILES_PER_LIST = 1000
SLICES = 8


@dataclass
class _Slice(InputPartition):
    """Those files of a run folder whose names fall in one of the slices."""

    folder: str
    number: int


@dataclass
class _List(InputPartition):
    """A stored list of new files."""

    path: str


def _folders(root: str) -> list[str]:
    from pyarrow import fs

    filesystem, base = open_folder(root)
    found = filesystem.get_file_info(fs.FileSelector(f"{base}/{PREFIX}", allow_not_found=True))
    return sorted(i.base_name for i in found if i.type == fs.FileType.Directory)


def _keys(root: str, folder: str) -> list[str]:
    from pyarrow import fs

    filesystem, base = open_folder(root)
    found = filesystem.get_file_info(fs.FileSelector(f"{base}/{PREFIX}/{folder}", recursive=True))
    return sorted(i.path[len(base) + 1 :] for i in found if i.type == fs.FileType.File and i.path.endswith(".json"))


def _bodies(root: str, keys: list[str]) -> Iterator[pa.RecordBatch]:
    filesystem, base = open_folder(root)
    for start in range(0, len(keys), READ_BATCH):
        some, bodies = keys[start : start + READ_BATCH], []
        for key in some:
            with filesystem.open_input_stream(f"{base}/{key}") as f:
                bodies.append(f.read())
        sizes = pa.array([len(b) for b in bodies], pa.int64())
        yield pa.record_batch([pa.array(some, pa.string()), sizes, pa.array(bodies, pa.binary())], ["object_key", "size_bytes", "body"])


class _FolderReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[InputPartition]:
        return [_Slice(folder, i) for folder in _folders(self.root) for i in range(SLICES)]

    def read(self, partition: _Slice) -> Iterator[pa.RecordBatch]:
        keys = _keys(self.root, partition.folder)
        yield from _bodies(self.root, [k for k in keys if zlib.crc32(k.encode()) % SLICES == partition.number])


class _FolderStream(DataSourceStreamReader):
    def __init__(self, root: str, seen: str):
        self.root, self.seen = root, seen

    def _lists(self, folder: str) -> list[tuple[int, str]]:
        """(round, path) of the lists stored for a run folder."""
        from pyarrow import fs

        filesystem, base = open_folder(self.seen)
        found = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}", allow_not_found=True))
        return sorted((int(i.base_name.split("-")[0]), f"{folder}/{i.base_name}") for i in found if i.base_name.endswith(".list"))

    def _read_list(self, path: str) -> list[str]:
        filesystem, base = open_folder(self.seen)
        with filesystem.open_input_stream(f"{base}/{path}") as f:
            return f.read().decode().split("\0")

    def _store_list(self, folder: str, name: str, keys: list[str]) -> None:
        filesystem, base = open_folder(self.seen)
        filesystem.create_dir(f"{base}/{folder}", recursive=True)
        staging = f"{base}/{folder}/{uuid.uuid4().hex}.tmp"
        with filesystem.open_output_stream(staging) as out:
            out.write("\0".join(keys).encode())
        filesystem.move(staging, f"{base}/{folder}/{name}.list")

    def initialOffset(self) -> dict:
        return {"round": 0}

    def latestOffset(self) -> dict:
        folders = _folders(self.root)
        last = max((number for folder in folders for number, _ in self._lists(folder)), default=0)
        found = False
        for folder in folders:
            known = {key for _, path in self._lists(folder) for key in self._read_list(path)}
            new = [key for key in _keys(self.root, folder) if key not in known]
            for start in range(0, len(new), FILES_PER_LIST):
                self._store_list(folder, f"{last + 1}-{start}", new[start : start + FILES_PER_LIST])
                found = True
        return {"round": last + found}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        lists = [one for folder in _folders(self.root) for one in self._lists(folder)]
        return [_List(path) for number, path in lists if start["round"] < number <= end["round"]]

    def read(self, partition: _List) -> Iterator[pa.RecordBatch]:
        yield from _bodies(self.root, self._read_list(partition.path))


class LandingFolderSource(DataSource):
    """Options: ``root``, the folder that holds ``landing/json``; for streams also ``seen``."""

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _FolderReader(self.options["root"])

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _FolderStream(self.options["root"], self.options["seen"])


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """object_key, size_bytes and body (bytes) of every landed file, as the folder is now."""
    ship_package(spark)
    spark.dataSource.register(LandingFolderSource)
    return spark.read.format("landing_folder").option("root", root).load()


def follow_folder(spark: SparkSession, root: str, seen: str) -> DataFrame:
    """The same as a stream: every file once, also over restarts from a checkpoint.

    ``seen`` belongs to one stream and is kept as long as its checkpoint.
    """
    ship_package(spark)
    spark.dataSource.register(LandingFolderSource)
    return spark.readStream.format("landing_folder").option("root", root).option("seen", seen).load()


def record_deliveries(spark: SparkSession, root: str, seen: str, table: str, checkpoint: str, started: int) -> None:
    """Append what is new in the folder to ``table``, marked with the number of this start, and stop."""
    columns = manifest_columns(F.col("object_key"), F.col("size_bytes"))
    new = follow_folder(spark, root, seen).select(*columns, F.sha2("body", 256).alias("body_sha256"), F.lit(started).alias("started"))
    new.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table).awaitTermination()
