"""Small responses, made up for these tests, at the edges of what counts as a forecast."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake.operators import analytics, quality
from wxlake.operators.responses import quarantine_rejects
from wxlake.plans import jobs
from wxlake.schemas import RAW_SCHEMA
from wxlake.sources import archive, lake, landing
from wxlake.streaming import landing_stream

COLUMNS = "object_key string, run_id long, zip_code string, country_code string, fetched_at timestamp, landed_at timestamp, http_status int, body string"
SLOT = {"dt": 1770000000, "main": {"temp": 300.0, "humidity": 70}, "weather": [{"id": 800, "main": "Clear", "description": "clear", "icon": "01d"}], "dt_txt": "x"}


def _body(slots=1, name="Lugar"):
    city = {"id": 1, "name": name, "coord": {"lat": 1.5, "lon": 2.5}, "country": "BR", "timezone": 0}
    return json.dumps({"cod": "200", "message": 0, "cnt": slots, "list": [SLOT] * slots, "city": city})


def _landed(spark, *rows):
    """Rows of (key, zip code, day fetched, body)."""
    days = {n: dt.datetime(2026, 2, n) for n in range(1, 29)}
    return spark.createDataFrame([(k, 7, z, "br", days[d], days[d], 200, b) for k, z, d, b in rows], COLUMNS)


@pytest.mark.parametrize(
    "body",
    [
        _body() + _body(),
        _body() + "," + _body(),
        _body() + " junk}",
        _body().replace('"', "'"),
        _body()[:-20] + "}",
        _body().replace('"humidity": 70', '"humidity": 70.5'),
        _body(name={"pt": "Lugar"}),
    ],
)
def test_anything_but_one_document_is_unreadable(spark, body):
    rejects = quarantine_rejects(_landed(spark, ("a", "1", 1, body), ("b", "2", 1, _body()))).collect()
    assert [(r.object_key, r.reason) for r in rejects] == [("a", "unreadable")]


def _texts(kind, path=()):
    """The place of every text of a schema; lists are entered at their first element."""
    if isinstance(kind, T.StructType):
        return [p for f in kind.fields for p in _texts(f.dataType, (*path, f.name))]
    if isinstance(kind, T.ArrayType):
        return _texts(kind.elementType, (*path, 0))
    return [path] if isinstance(kind, T.StringType) else []


def test_an_object_or_list_in_place_of_any_text_is_unreadable(spark):
    places, rows = _texts(RAW_SCHEMA), []
    assert len(places) == 9
    for place in places:
        for value in ({"a": 1}, ["a"], "{a}", "[a]", 5):
            body = json.loads(_body(slots=2))
            body["list"][0]["sys"] = {"pod": "d"}
            inner = body
            for step in place[:-1]:
                inner = inner[step]
            inner[place[-1]] = value
            rows.append((f"{place} {value!r}", "1", 1, json.dumps(body)))
    wrong = {k for k, *_ in rows if k.endswith(("}", "]"))}
    assert {r.object_key for r in quarantine_rejects(_landed(spark, *rows)).collect()} == wrong and len(wrong) == 18


def test_bronze_follows_the_newest_document_even_without_slots(spark, scratch):
    paths = jobs.LakePaths(scratch)

    def zips():
        rows = lake.read_bronze(spark, paths.bronze, paths.versions)
        return sorted(r.zip_code for r in rows.collect())

    assert zips() == []
    jobs.raw_to_bronze(_landed(spark, ("r", "1", 1, "")), paths, "0")
    assert zips() == []
    jobs.raw_to_bronze(_landed(spark, ("a", "1", 2, _body()), ("b", "2", 2, _body())), paths, "1")
    assert zips() == ["1", "2"]
    newer = _landed(spark, ("c", "1", 3, _body(slots=0)))
    for batch in ("2", "2"):
        jobs.raw_to_bronze(newer, paths, batch)
        assert zips() == ["2"]
    jobs.raw_to_bronze(_landed(spark, ("d", "1", 1, _body())), paths, "3")  # older, landed late
    assert zips() == ["2"]
    jobs.raw_to_bronze(_landed(spark, ("e", "1", 4, _body())), paths, "4")
    assert zips() == ["1", "2"]


def test_late_objects_count_in_run_progress(spark, scratch):
    log = f"{scratch}/log"
    runs = spark.createDataFrame([(7, dt.datetime(2026, 2, 1))], "run_id long, scheduled_for timestamp")
    for rows in ([("new", "1", 20, _body())], [("old", "2", 1, _body()), ("new", "1", 20, _body())]):
        _landed(spark, *rows).write.mode("append").parquet(log)
        landing_stream.stream_run_progress(spark, log, runs, f"{scratch}/t", f"{scratch}/c")
    [row] = landing_stream.read_run_progress(spark, f"{scratch}/t", runs).collect()
    assert (row.n_objects, row.n_good, row.n_zips) == (2, 2, 2)


def test_days_without_known_cities_count_zero(spark):
    cities = spark.createDataFrame([(dt.datetime(2026, 2, 1), None), (dt.datetime(2026, 2, 2), 5)], "fetched_at timestamp, city_id long")
    found = analytics.approx_distinct_cities_per_day(cities).orderBy("fetch_date").select(F.col("approx_cities")).collect()
    assert [r[0] for r in found] == [0, 1]


def test_unknown_fields_are_found_at_every_level_of_whole_documents(spark):
    slots = [{"snow": {"3h": 1}, "main": 5, "wind": {"t": 1}}, None, {"main": {"q": 1}, "weather": [None, {"id": 1, "y": 2}]}, {"snow": 1}]
    bodies = [
        json.dumps({"x": 1, "list": slots, "city": {"pop": 1, "coord": {"alt": 1}}}),
        '{"x": 1} {"no": 1}',
        '{"x": 1}, {"no": 1}',
        '{"x": 1} no}',
        "{'no': 1}",
        '{"x": 2, "list": 5, "city": null}',
        "{}",
        "",
        None,
    ]
    rows = [(str(i), "1", 1, b) for i, b in enumerate(bodies)]
    found = {r.path: r.n_objects for r in quality.schema_drift(_landed(spark, *rows, rows[0])).collect()}
    once = ["city.pop", "city.coord.alt", "list[].snow", "list[].wind.t", "list[].main.q", "list[].weather[].y"]
    assert found == {"x": 2, **dict.fromkeys(once, 1)}


def test_conditions_with_several_labels_are_ambiguous(spark):
    rows = [(1, "Rain", "light", 5), (1, "Rain", "light", 6), (1, "Rain", "heavy", 5), (2, "Clear", None, None), (None, "Fog", "fog", 5)]
    conditions = spark.createDataFrame(rows, "weather_id long, main string, description string, city_id long")
    found = {tuple(r) for r in quality.condition_catalog(conditions).collect()}
    assert found == {(1, "Rain", "light", 2, 2, True), (1, "Rain", "heavy", 1, 1, True), (2, "Clear", None, 1, 0, False), (None, "Fog", "fog", 1, 1, False)}


def test_city_names_are_compared_as_written_and_by_form(spark):
    rows = [(1, "São"), (1, "Sa\u0303o "), (1, "SÃO"), (2, "A"), (2, "B"), (2, "b"), (3, "C"), (3, "C"), (3, None), (None, "D"), (None, "E")]
    cities = spark.createDataFrame(rows, "city_id long, city_name string")
    assert sorted(map(tuple, quality.city_name_variants(cities).collect())) == [(1, 3, 1), (2, 3, 2)]


def test_landing_files_are_written_a_few_bodies_at_a_time(tmp_path):
    keys = [f"landing/json/run_id=1/zip_code={i % 3}/{i}.json" for i in range(150)]
    batch = pa.record_batch([pa.array(keys), pa.array([None, *(f"é{i}" for i in range(1, 150))])], ["object_key", "body"])
    parts = list(landing._write_objects(str(tmp_path))(iter([batch])))
    assert max(part.num_rows for part in parts) <= landing.READ_BATCH
    assert [row["object_key"] for part in parts for row in part.to_pylist()] == keys
    assert [(tmp_path / key).read_text("utf-8") for key in keys] == ["", *(f"é{i}" for i in range(1, 150))]


def test_an_archiving_task_writes_one_file(spark):
    days = [dt.date(2024, 1, 1 + i % 12) for i in range(1200)]  # 100 objects of 10 bytes a day
    objects = spark.createDataFrame([(f"{i}", 10, day) for i, day in enumerate(days)], "object_key string, size_bytes bigint, fetch_date date")
    dealt = archive._dealt_by_date(objects, 500).groupBy(F.spark_partition_id().alias("task")).agg(F.countDistinct("fetch_date").alias("days"), F.sum("size_bytes").alias("size")).collect()
    assert len(dealt) == 24
    assert {row.days for row in dealt} == {1}
    assert max(row["size"] for row in dealt) < 750
