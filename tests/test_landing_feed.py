"""The landing folder as a data source: every file once, over restarts and stops."""

from __future__ import annotations

from wxlake.sources import landing
from wxlake.sources.landing import land_raw_responses
from wxlake.sources.landing_feed import _FolderStream, follow_folder, read_folder

# Keys and bodies made up for the test: a blank in a path, an empty file, letters of several bytes.
FIRST = {
    "landing/json/run_id=1/zip_code=01001/a.json": '{"a":1}',
    "landing/json/run_id=1/zip_code=01 002/b.json": "",
    "landing/json/run_id=adhoc/zip_code=%41/é.json": "é",
}
LATER = {"landing/json/run_id=1/zip_code=01001/Z.json": "late", "landing/json/run_id=2/zip_code=9/c.json": "c"}


def _land(spark, files: dict[str, str], root: str) -> None:
    land_raw_responses(spark.createDataFrame(list(files.items()), "object_key string, body string"), root).count()


def _rows(df) -> list[tuple[str, int, str]]:
    return sorted((r.object_key, r.size_bytes, bytes(r.body).decode()) for r in df.collect())


def _expected(files: dict[str, str]) -> list[tuple[str, int, str]]:
    return sorted((key, len(body.encode()), body) for key, body in files.items())


def test_every_file_is_delivered_once(spark, scratch):
    root, table = f"{scratch}/in", f"{scratch}/out"

    def start() -> list[tuple[str, int, str]]:
        stream = follow_folder(spark, root, f"{scratch}/seen").writeStream.format("parquet")
        stream.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start(table).awaitTermination()
        return _rows(spark.read.schema("object_key string, size_bytes bigint, body binary").parquet(table))

    _land(spark, FIRST, root)
    assert start() == _expected(FIRST)
    assert start() == _expected(FIRST)
    _land(spark, FIRST | LATER, root)
    assert start() == _expected(FIRST | LATER) == _rows(read_folder(spark, root))


def test_files_noted_before_a_stop_are_handed_out_after_it(spark, scratch):
    _land(spark, FIRST, f"{scratch}/in")
    stopped = _FolderStream(f"{scratch}/in", f"{scratch}/seen")
    assert stopped.latestOffset() == {"round": 1}  # and then the stream stops, before it stores this offset
    _land(spark, LATER, f"{scratch}/in")
    again = _FolderStream(f"{scratch}/in", f"{scratch}/seen")
    assert again.latestOffset() == again.latestOffset() == {"round": 2}
    keys = [key for part in again.partitions({"round": 0}, {"round": 2}) for batch in again.read(part) for key in batch["object_key"].to_pylist()]
    assert sorted(keys) == sorted(FIRST | LATER)


def test_landing_hands_tasks_few_bodies_at_once(spark, scratch, monkeypatch):
    batches, write = spark.sparkContext.accumulator(0), landing._write_objects

    def counted(root):
        def each(given):
            for batch in given:
                batches.add(1)
                yield batch

        return lambda given: write(root)(each(given))

    monkeypatch.setattr(landing, "_write_objects", counted)
    usual = spark.conf.get(landing.BATCH_BYTES_SETTING)
    # 20 MB of bodies made up for the test.
    objects = spark.range(200, numPartitions=1).selectExpr("concat('landing/json/run_id=1/zip_code=1/', id, '.json') object_key", "repeat('x', 100000) body")
    assert landing.land_all(objects, scratch) == 200
    assert batches.value >= 5 and spark.conf.get(landing.BATCH_BYTES_SETTING) == usual
