"""Named queries over a lake of a few responses, made up for these tests, with results worked out by hand.

Postal code 10000-000 has two responses (the newer one delivered twice), two
codes lead to cities whose keys collide, and two responses are rejects.  The
later batch holds an empty forecast and a response that lands late.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from wxlake.operators import city_history
from wxlake.operators.report import forecast_report
from wxlake.plans import gold_update, layers, publish, refresh, views
from wxlake.schemas import FETCH_RUNS_DDL, LANDED_DDL, LOCATIONS_DDL
from wxlake.sources import archive, releases, warehouse
from wxlake.sources.lake import OwnBronze
from wxlake.sources.landing import list_landing

FIRST = dt.datetime(2026, 2, 10)
SECOND, THIRD = FIRST + dt.timedelta(hours=3), FIRST + dt.timedelta(hours=6)
A, BC = "-1.5-2.5BR", "1.112.3BR"
LONG_NAME = "C" * 61


def _day(day: int, hour: int = 0, minute: int = 0, month: int = 2) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, minute)


def _slot(at, kelvin, pop, deg, *conditions, rain=None, **more):
    ids = {"Clear": 800, "Rain": 500, "Clouds": 801}
    weather = [{"id": ids[c], "main": c, "description": d, "icon": "01d"} for c, d in conditions]
    slot = {"dt": int(at.replace(tzinfo=dt.timezone.utc).timestamp()), "main": {"temp": kelvin, "humidity": 50}, "weather": weather, "pop": pop, "wind": {"speed": 2.0, "deg": deg}, **more}
    return slot | ({"rain": {"3h": rain}} if rain else {})


def _body(city, name, lat, lon, *slots, cnt=None):
    place = {"id": city, "name": name, "coord": {"lat": lat, "lon": lon}, "country": "BR", "timezone": -10800}
    return json.dumps({"cod": "200", "message": 0, "cnt": len(slots) if cnt is None else cnt, "list": list(slots), "city": place})


CLEAR, RAIN, CLOUDS = ("Clear", "clear"), ("Rain", "rain"), ("Clouds", "clouds")
NEWEST_A = _body(
    1, "IPÊ", -1.5, -2.5,
    _slot(FIRST, 301, 0.55, 50, RAIN, CLOUDS, rain=1.5), _slot(SECOND, 303, 0.1, 230, RAIN, rain=3.0), _slot(THIRD, 299, 0, 10, CLEAR),
    cnt=5,
)


def _response(name, run, zip_code, fetched, status, body, delay=5):
    key = f"landing/json/run_id={run or 'adhoc'}/zip_code={zip_code}/{name}.json"
    return key, run, zip_code, "br", fetched, fetched + dt.timedelta(seconds=delay), status, body


def _key(name, run, zip_code):
    return _response(name, run, zip_code, FIRST, 200, "")[0]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lake"))
    a2 = _response("a2", 2, " 10000-000", _day(9, 12), 200, NEWEST_A, delay=7200)
    landed = [
        _response("a1", 1, "10000-000", _day(9, 10), 200, _body(1, "Ipê", -1.5, -2.5, _slot(FIRST, 300, 0.2, 10, CLEAR))),
        a2,
        _response("b1", None, "20000-000", _day(9, 13), 200, _body(2, "Outra", 1.1, 12.3, _slot(FIRST, 280, 0.2, 10, CLEAR, snow={"3h": 1}))),
        _response("c1", 1, "30000-000", _day(8), 200, _body(3, LONG_NAME, 1.11, 2.3, _slot(FIRST, 281, 0.2, 10, ("Clear", "sky")))),
        _response("x1", 2, "40000-000", _day(9, 14), 404, '{"cod":"404","message":"not found"}'),
        _response("x2", 99, "50000-000", _day(9, 15), None, ""),
        a2,
    ]
    later = [
        _response("b2", None, "20000-000", _day(7, month=3), 200, _body(2, "Outra", 1.1, 12.3)),
        _response("a0", 1, "10000-000", _day(9, 11), 200, _body(1, "IPÊ", -1.5, -2.5, _slot(FIRST, 290, 0, 0, CLEAR)), delay=9_000_000),
    ]
    runs = [(i, _day(9, i), "scheduled", _day(9, i), _day(9, i), "success", None) for i in (1, 2, 3)]
    places = [(f"{i}0000-000", "br") for i in (1, 2, 3, 4)]
    for name, rows, schema in (
        ("landed_responses", landed, LANDED_DDL),
        ("later_responses", later, LANDED_DDL),
        ("fetch_runs", runs, FETCH_RUNS_DDL),
        ("locations", places, LOCATIONS_DDL),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    views.run_health: [
        (1, _day(9, 1), "success", 2, 2, 0, 0, 2, _day(8), _day(9, 10)),
        (2, _day(9, 2), "success", 2, 1, 1, 1, 1, _day(9, 12), _day(9, 14)),
        (3, _day(9, 3), "success", 0, 0, 0, 0, 0, None, None),
    ],
    views.zip_activity: [
        ("10000-000", 2, 2, 2, 0, 1 / 3),
        ("20000-000", 1, 1, 0, 1, 1 / 6),
        ("30000-000", 1, 1, 1, 0, 1 / 6),
        ("40000-000", 1, 0, 1, 0, 1 / 6),
        ("50000-000", 1, 0, 1, 0, 1 / 6),
    ],
    views.reject_summary: [("no_forecast", 404, 1, 1, _day(9, 14), _day(9, 14)), ("empty", None, 1, 1, _day(9, 15), _day(9, 15))],
    views.stale_locations: [
        ("10000-000", "br", _day(9, 12), 3.0, False, 0),
        ("20000-000", "br", _day(9, 13), 2.0, False, 0),
        ("30000-000", "br", _day(8), 39.0, True, 0),
        ("40000-000", "br", None, None, True, 1),
    ],
    views.zip_city_map: [("10000-000", 1, "IPÊ", A, 1), ("20000-000", 2, "Outra", BC, 2), ("30000-000", 3, LONG_NAME, BC, 2)],
    views.cnt_mismatch: [(_key("a2", 2, " 10000-000"), "10000-000", 5, 3)],
    views.condition_catalog: [
        (800, "Clear", "clear", 3, 2, True),
        (800, "Clear", "sky", 1, 1, True),
        (500, "Rain", "rain", 2, 1, False),
        (801, "Clouds", "clouds", 1, 1, False),
    ],
    views.city_name_variants: [(1, 2, 1)],
    views.schema_drift: [("list[].snow", 1)],
    views.city_key_collisions: [(BC, 2)],
    views.duplicate_fact_slots: [(A, FIRST, 2, 2, 1), (BC, FIRST, 2, 1, 2)],
    views.wind_direction_distribution: [(A, "Leste", 1, 1 / 3), (A, "Oeste", 1, 1 / 3), (A, "Norte", 1, 1 / 3), (BC, "Norte", 1, 1.0)],
    views.condition_frequency: [("Rain", 2, 1, False), ("Clouds", 1, 1, False), ("Clear", 3, 2, False)],
    views.rain_probability_calibration: [(5, 1, 1, 1.0, 0.55), (1, 1, 1, 1.0, 0.1), (0, 1, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.2)],
    views.next_slot_per_city: [(A, FIRST, 2, 27.85, 0.55), (BC, FIRST, 2, 7.85, 0.2)],
    views.report_weekday_profile: [("IPÊ", 3, 4, 27.85, 6.0), ("Outra", 3, 2, 7.35, 0.0), (LONG_NAME, 3, 2, 7.35, 0.0)],
    views.forecast_revisions: [
        (A, FIRST, 2, _day(9, 10), _day(9, 12), 26.85, 27.85, 1.0, 1.0),
        (A, SECOND, 1, _day(9, 12), _day(9, 12), 29.85, 29.85, 0.0, 0.0),
        (A, THIRD, 1, _day(9, 12), _day(9, 12), 25.85, 25.85, 0.0, 0.0),
        (BC, FIRST, 2, _day(8), _day(9, 13), 7.85, 6.85, -1.0, 1.0),
    ],
    views.revision_by_lead_time: [(0, 1, 1.0, -1.0), (2, 1, 1.0, 1.0)],
    views.approx_temperature_quantiles: [(A, 4, 26.85, 29.85), (BC, 2, 6.85, 7.85)],
    views.approx_distinct_cities_per_day: [(dt.date(2026, 2, 8), 1), (dt.date(2026, 2, 9), 2)],
    views.rain_periods: [(A, FIRST - dt.timedelta(hours=3), SECOND, 2, 4.5, 3.0, 0.55)],
    views.hourly_forecast: [
        (A, FIRST, False, 27.85, 2.0, 0.5),
        (A, FIRST + dt.timedelta(hours=1), True, 27.85 + 2 / 3, 2.0, 1.0),
        (A, FIRST + dt.timedelta(hours=2), True, 27.85 + 4 / 3, 2.0, 1.0),
        (A, SECOND, False, 29.85, 2.0, 1.0),
        (A, SECOND + dt.timedelta(hours=1), True, 29.85 - 4 / 3, 2.0, 0.0),
        (A, SECOND + dt.timedelta(hours=2), True, 29.85 - 8 / 3, 2.0, 0.0),
        (A, THIRD, False, 25.85, 2.0, 0.0),
        (BC, FIRST, False, 7.35, 2.0, 0.0),
    ],
    publish.ensure_tables: [("weather_prediction", 10, 6), ("dim_time", 2, 0), ("dim_city", 6, 0)],
    publish.load_warehouse: [("weather_prediction", 6, 12, 6), ("dim_time", 3, 6, 3), ("dim_city", 3, 6, 3)],
    publish.publish_gold: [("weather_prediction", 0, 0), ("dim_time", 0, 0), ("dim_city", 1, 0)],
    gold_update.update_gold: [
        ("dim_city", None, A, "IPÊ", -1.5, -2.5, "BR", -3.0, 4, 4),
        ("dim_city", None, BC, "Outra", 1.1, 12.3, "BR", -3.0, 1, 0),
        ("dim_city", None, BC, LONG_NAME, 1.11, 2.3, "BR", -3.0, 1, 1),
        ("dim_time", FIRST, *[None] * 6, 4, 3),
        ("dim_time", SECOND, *[None] * 6, 1, 1),
        ("dim_time", THIRD, *[None] * 6, 1, 1),
    ],
    publish.publish_in_one_switch: [
        (attempt, table, version, n)
        for attempt, version, sizes in (
            *((a, 1, (6, 3, 3)) for a in ("first", "fails_after_1", "fails_after_2", "fails_after_3")),
            ("second", 2, (5, 3, 2)),
        )
        for table, n in zip(("weather_prediction", "dim_time", "dim_city"), sizes)
    ],
    refresh.bronze_after_later_batch: [
        ("10000-000", _key("a2", 2, " 10000-000"), 3, 4, 4, False),
        ("20000-000", _key("b2", None, "20000-000"), 0, 1, 0, True),
        ("30000-000", _key("c1", 1, "30000-000"), 1, 1, 1, False),
    ],
    refresh.forecast_with_city_version: [
        # Forecasts from before a city's first version have none; the others follow the newest, whatever they say themselves.
        *((_key(name, run, zip_code), issued, at, celsius, city, version, label, -3.0, at.date() - dt.timedelta(days=at.hour < 3), (at.hour - 3) % 24)
          for name, run, zip_code, issued, city, version, label, slots in (
              ("a1", 1, "10000-000", _day(9, 10), 1, 2, "IPÊ", [(FIRST, 26.85)]),
              ("a2", 2, " 10000-000", _day(9, 12), 1, 2, "IPÊ", [(FIRST, 27.85), (SECOND, 29.85), (THIRD, 25.85)]),
              ("a0", 1, "10000-000", _day(9, 11), 1, 2, "IPÊ", [(FIRST, 16.85)]),
              ("b1", None, "20000-000", _day(9, 13), 2, 1, "Outra", [(FIRST, 6.85)]),
              ("c1", 1, "30000-000", _day(8), 3, 1, LONG_NAME, [(FIRST, 7.85)]),
          )
          for at, celsius in slots),
    ],
    refresh.publish_changes: [(BC, FIRST, "changed", 2, 1)],
    refresh.dim_city_history: [
        (1, 1, "Ipê", -1.5, -2.5, "BR", -3.0, _day(9, 10), _day(9, 11), 1),
        (1, 2, "IPÊ", -1.5, -2.5, "BR", -3.0, _day(9, 11), None, 2),
        (2, 1, "Outra", 1.1, 12.3, "BR", -3.0, _day(9, 13), None, 2),
        (3, 1, LONG_NAME, 1.11, 2.3, "BR", -3.0, _day(8), None, 1),
    ],
}


def _plain(rows):
    return sorted([tuple(round(v, 6) + 0.0 if isinstance(v, float) else v for v in row) for row in rows], key=str)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda q: q.__name__)
def test_query(spark, lake, query):
    assert _plain(query(spark, lake).collect()) == _plain(EXPECTED[query])


def test_profiles_cover_every_silver_column(spark, lake):
    nulls = {r.column_name: (r.n_rows, r.n_null) for r in views.null_profile(spark, lake).collect()}
    assert len(nulls) == 21 and nulls["wind_gust_meter_per_sec"] == (6, 6) and nulls["rain_volume_last_3h_mm"] == (6, 0)
    ranges = {r.column_name: tuple(r)[1:] for r in views.measure_ranges(spark, lake).collect()}
    assert len(ranges) == 16 and ranges["wind_gust_meter_per_sec"] == (0, None, None, None)
    assert ranges["probability_of_precipitation"] == pytest.approx((6, 0.0, 0.55, 0.8 / 3))


def test_only_the_broken_rule_counts(spark, lake):
    broken = [tuple(r) for r in views.check_constraints(spark, lake).collect() if r.violations]
    assert broken == [("dim_city", "city_name", "max_length", 60, 1)]


def test_joins_keep_every_fact_row_once_per_city_spelling(spark, lake):
    assert layers.join_city(spark, lake).count() == 8
    assert layers.join_time(spark, lake).where("day_of_week = 3").count() == 6
    assert layers.silver_wide(spark, lake).where("wind_direction_degrees = 10").count() == 3
    assert layers.write_bronze(spark, lake).count() == layers.bronze_as_of(spark, lake).count() == 6
    assert layers.bronze_as_of(spark, lake, "2026-02-09 11:00:00").count() == 2


def test_landed_files_match_the_log(spark, lake):
    landed = {r.object_key: r.body for r in views.land_raw_responses(spark, lake).collect()}
    assert len(landed) == 6 and landed[_key("a2", 2, " 10000-000")] == NEWEST_A and landed[_key("x2", 99, "50000-000")] == ""
    checked = refresh.landing_manifest_files(spark, lake).collect()
    assert {(r.state, r.n_files) for r in checked} == {("match", 6)}
    assert sorted((r.run_id or 0, r.zip_code) for r in checked)[0] == (0, "20000-000")


def test_a_manifest_names_what_differs(spark):
    files = spark.createDataFrame([("a.json", 1), ("b.json", 2), ("c.json", 0)], "object_key string, size_bytes long")
    log = spark.createDataFrame([("a.json", "é"), ("b.json", "é"), ("d.json", None)], "object_key string, body string")
    found = {r.object_key: r.state for r in refresh.manifest_from_files(files, log).collect()}
    assert found == {"a.json": "size_differs", "b.json": "match", "c.json": "not_logged", "d.json": "missing_file"}


def test_a_refresh_without_news_writes_nothing(spark, lake, scratch):
    landed = spark.read.parquet(f"{lake}/landed_responses.parquet")
    landed.write.parquet(f"{scratch}/log")

    def run():
        report = refresh.refresh_lake(spark, f"{scratch}/log", f"{scratch}/lake", f"{scratch}/checkpoint")
        return _plain(report.collect()), sorted(map(str, refresh.layer_files(spark, f"{scratch}/lake").collect()))

    first = run()
    assert first == run()
    assert first[0] == _plain(layers.forecast_report(spark, lake).collect())
    spark.read.parquet(f"{lake}/later_responses.parquet").write.mode("append").parquet(f"{scratch}/log")
    assert len(run()[0]) < len(first[0])


def test_publishing_a_batch_again_reports_no_change(spark, lake, scratch):
    paths = refresh.jobs.LakePaths(scratch)
    landed = spark.read.parquet(f"{lake}/landed_responses.parquet")
    assert {r.change for r in refresh.publish_batch(landed, paths, "1").collect()} == {"added"}
    assert refresh.publish_batch(landed, paths, "1").count() == 0


def _archived(spark, path):
    return sorted(map(tuple, archive.read_archive(spark, path).select("object_key", "batch", "body", "fetched_at", "zip_code").collect()))


def test_a_stop_while_archiving_loses_nothing(spark, lake, scratch):
    landed, later = (spark.read.parquet(f"{lake}/{name}_responses.parquet") for name in ("landed", "later"))
    folder, path = archive.LandingFolder(spark), f"{scratch}/archive"
    bodies = {r.object_key: r.body for r in landed.collect()}
    folder.land(landed)
    archive.store_landed(folder.root, landed, path, 1)  # and here the first run stops
    assert list_landing(spark, folder.root).count() == 6
    first = _archived(spark, path)
    assert {r[0]: r[2] for r in first} == bodies and len(first) == 6 and {r[1] for r in first} == {1}

    folder.archive(landed, path, 2)  # the next run finds all of it stored, and clears landing
    assert _archived(spark, path) == first and list_landing(spark, folder.root).count() == 0
    folder.land(landed.unionByName(later))  # old objects delivered again
    folder.archive(landed.unionByName(later), path, 3)
    assert [r for r in _archived(spark, path) if r[1] == 1] == first and len(_archived(spark, path)) == 8
    assert list_landing(spark, folder.root).count() == 0


def test_only_what_is_stored_in_full_leaves_landing(spark, lake, scratch):
    landed = spark.read.parquet(f"{lake}/landed_responses.parquet")
    folder, path = archive.LandingFolder(spark), f"{scratch}/archive"
    folder.land(landed)
    archive.store_landed(folder.root, landed.where("run_id = 1"), path, 1)
    spark.read.parquet(path).where("false").write.mode("append").parquet(path)
    folder.land(landed.where("run_id is null").select("object_key", "body"))
    assert folder.clear_archived(path) == 2 and list_landing(spark, folder.root).count() == 4


def test_many_objects_share_an_archive_file(spark, lake, scratch):
    landed = spark.read.parquet(f"{lake}/landed_responses.parquet")
    folder = archive.LandingFolder(spark)
    folder.land(landed)
    archive.store_landed(folder.root, landed, f"{scratch}/few", 1)
    assert archive.read_archive(spark, f"{scratch}/few").select("_metadata.file_path").distinct().count() == 2  # two dates
    archive.store_landed(folder.root, landed, f"{scratch}/many", 1, file_bytes=200)
    assert archive.read_archive(spark, f"{scratch}/many").select("_metadata.file_path").distinct().count() > 2
    assert _archived(spark, f"{scratch}/many") == _archived(spark, f"{scratch}/few")


def test_a_boundary_instant_belongs_to_the_version_that_starts(spark):
    versions = spark.createDataFrame([(1, 1, _day(1, 12), _day(3, 6)), (1, 2, _day(3, 6), None)], "city_id long, version int, valid_from timestamp, valid_to timestamp")
    instants = [_day(1, 11), _day(1, 12), _day(3, 5), _day(3, 6), _day(20), None]
    events = spark.createDataFrame([(1, t) for t in instants] + [(None, _day(2)), (7, _day(2))], "city_id long, at timestamp")
    found = city_history.match_versions(events, versions, "at").select("city_id", "at", "version").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, t, v) for t, v in zip(instants, [None, 1, 1, 2, 2, None])] + [(None, _day(2), None), (7, _day(2), None)], key=str)
    assert city_history.match_versions(events.where("at is null"), versions, "at").count() == 1


def test_a_failed_release_changes_nothing_for_readers(spark, lake, scratch):
    gold = layers.gold_frames(spark, lake)
    warehouse.create_database(spark, "switched", scratch)
    releases.create_release_tables(spark, "switched")

    def seen():
        fact, city, time = (spark.table(f"switched.{name}") for name in ("weather_prediction", "dim_city", "dim_time"))
        return _plain(forecast_report(fact, city, time).collect())

    assert seen() == [] and releases.current_version(spark, "switched") is None
    releases.publish_release(gold, "switched", 1)
    first = seen()
    assert first == _plain(layers.forecast_report(spark, lake).collect())
    broken = gold["dim_city"].withColumn("city_name", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        releases.publish_release({"weather_prediction": gold["weather_prediction"].limit(1), "dim_time": gold["dim_time"], "dim_city": broken}, "switched", 2)
    assert seen() == first
    releases.create_release_tables(spark, "switched")
    releases.publish_release({name: rows.limit(1) for name, rows in gold.items()}, "switched", 2)
    assert len(seen()) == 1 and releases.current_version(spark, "switched") == 2


def test_no_partition_is_left_for_a_code_without_rows(spark, lake):
    own = OwnBronze(spark)
    paths = refresh.jobs.LakePaths(own.root)

    def partitions():
        return {r[0] for r in spark.read.parquet(paths.bronze).selectExpr("regexp_extract(_metadata.file_path, 'zip_code=([^/]*)', 1)").collect()}

    codes = {"10000-000", "20000-000", "30000-000"}
    refresh.jobs.raw_to_bronze(spark.read.parquet(f"{lake}/landed_responses.parquet"), paths, "1")
    assert own.remove_empty_partitions(paths.bronze, paths.versions) == 0 and partitions() == codes
    refresh.jobs.raw_to_bronze(spark.read.parquet(f"{lake}/later_responses.parquet"), paths, "2")
    assert partitions() == codes
    assert own.remove_empty_partitions(paths.bronze, paths.versions) == 1 and partitions() == codes - {"20000-000"}
    assert own.remove_empty_partitions(paths.bronze, paths.versions) == 0
    with pytest.raises(ValueError, match="not made by this run"):
        own.remove_empty_partitions("/elsewhere/bronze", paths.versions)


def test_updated_gold_equals_a_rebuild_after_every_batch(spark, data_dir, scratch):
    """Real responses in batches by code and time, the newest first, so that late ones must change nothing."""
    landed = spark.read.parquet(f"{data_dir}/sf0.001/landed_responses.parquet", f"{data_dir}/sf0.001/later_responses.parquet").cache()
    paths, rebuilt = refresh.jobs.LakePaths(f"{scratch}/kept"), refresh.jobs.LakePaths(f"{scratch}/built")

    def files():
        return {r.path: r.modificationTime for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths.gold).select("path", "modificationTime").collect()}

    days = ["2026-02-20", "2026-02-10", "2026-03-01", "2026-01-01"]
    known = {}
    for batch_id, (start, end) in enumerate(zip(days, ["2026-03-01", "2026-02-20", "2027-01-01", "2026-02-10"])):
        batch = landed.where(F.col("fetched_at").between(start, end))
        refresh.jobs.raw_to_bronze(batch, paths, str(batch_id))
        refresh.jobs.raw_to_bronze(batch, rebuilt, str(batch_id))
        gold_update.bring_gold_up_to_date(spark, paths)
        refresh.jobs.bronze_to_silver(spark, rebuilt)
        full, kept = refresh.jobs.silver_to_gold(spark, rebuilt), gold_update.read_current_gold(spark, paths)
        for name, rows in full.items():
            assert _plain(kept[name].collect()) == _plain(rows.collect()), (batch_id, name)
        before, known = known, files()
        assert gold_update.bring_gold_up_to_date(spark, paths) == 0 and files() == known
    assert set(before) & set(known)  # the last batch left some parts alone
