"""The lake layers against brute-force Python over the real tables, and a hand-worked document."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from wxlake.operators import bronze, gold, report, responses, silver
from wxlake.plans import layers

FOLDERS = ["sf0.01", "odd"]


def _landed_rows(data_dir: str, folder: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{folder}/landed_responses.parquet").to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_reasons_match_brute_force(spark, data_dir, folder):
    rows = _landed_rows(data_dir, folder)
    expected = {r["object_key"]: bf.reason(r["body"]) for r in bf.distinct_objects(rows)}
    expected = {k: v for k, v in expected.items() if v is not None}
    got = {r.object_key: r.reason for r in layers.quarantine_rejects(spark, f"{data_dir}/{folder}").collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_newest_good_response_per_zip(spark, data_dir, folder):
    rows = _landed_rows(data_dir, folder)
    best = bf.newest_good_per_zip(rows)
    got = {r.zip_code: r.object_key for r in layers.latest_response_per_zip(spark, f"{data_dir}/{folder}").collect()}
    assert got == {z: r["object_key"] for z, r in best.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_matches_brute_force(spark, data_dir, folder):
    rows = _landed_rows(data_dir, folder)
    expected = bf.fact_rows(rows)
    got = [tuple(r) for r in layers.silver_to_gold(spark, f"{data_dir}/{folder}").collect()]
    assert bf.rows_equal(got, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_report_invariants(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    g = layers.gold_frames(spark, root)
    fact = g["weather_prediction"]
    rep = layers.forecast_report(spark, root)
    dim_city_keys = g["dim_city"].groupBy("city_key").count()
    if dim_city_keys.where("count > 1").count() == 0:
        assert rep.count() == fact.count()
    # every non-null fact key is in its dimension
    assert fact.where(F.col("city_key").isNotNull()).join(g["dim_city"], "city_key", "left_anti").count() == 0
    assert fact.join(g["dim_time"], "forecast_datetime", "left_anti").count() == 0
    assert rep.columns[-2:] == ["day_of_week", "city_name"]


# Hand-written forecast document with invented values; its expected report
# rows were worked out by hand from the layer rules.
GOLDEN = {
    "cod": "200", "message": 0, "cnt": 3,
    "city": {"id": 1, "name": "São Teste", "coord": {"lat": -22.9, "lon": -43.2}, "country": "BR",
             "timezone": -10800, "sunrise": 1704528000, "sunset": 1704577200},
    "list": [
        {"dt": 1704574800, "dt_txt": "2024-01-06 21:00:00",
         "main": {"temp": 300.0, "feels_like": 301.0, "temp_min": 299.0, "temp_max": 302.0, "pressure": 1012,
                  "sea_level": 1012, "grnd_level": 1008, "humidity": 70, "temp_kf": 0},
         "weather": [{"id": 800, "main": "Clear", "description": "clear", "icon": "01d"}],
         "clouds": {"all": 5}, "wind": {"speed": 3.5, "deg": 45, "gust": 5.0},
         "visibility": 10000, "pop": 0, "sys": {"pod": "d"}},
        {"dt": 1704585600, "dt_txt": "2024-01-07 00:00:00",
         "main": {"temp": 295.5, "feels_like": 296.0, "temp_min": 295.0, "temp_max": 297.0, "pressure": 1010,
                  "sea_level": 1010, "grnd_level": 1006, "humidity": 90, "temp_kf": 0.4},
         "weather": [{"id": 500, "main": "Rain", "description": "rain", "icon": "10n"},
                     {"id": 701, "main": "Mist", "description": "mist", "icon": "50n"}],
         "clouds": {"all": 100}, "wind": {"speed": 1.25, "deg": 350},
         "visibility": 4000, "pop": 0.8, "rain": {"3h": 2.5}, "sys": {"pod": "n"}},
        {"dt": 1704596400, "dt_txt": "2024-01-07 03:00:00", "main": {"temp": 290.0}, "weather": []},
    ],
}


def _landed_df(spark, bodies: list[tuple[str, str, str]]):
    """(object_key, zip_code, body) rows with fixed metadata, as a landed-responses frame."""
    t = dt.datetime(2024, 1, 6, 12, 0)
    rows = [(k, 1, z, "br", t + dt.timedelta(minutes=i), t + dt.timedelta(minutes=i), 200, b)
            for i, (k, z, b) in enumerate(bodies)]
    return spark.createDataFrame(
        rows,
        "object_key string, run_id bigint, zip_code string, country_code string, fetched_at timestamp, "
        "landed_at timestamp, http_status int, body string",
    )


def test_golden_document_report(spark):
    landed = _landed_df(spark, [("landing/json/run_id=1/zip_code=01001-000/a.json", "01001-000", json.dumps(GOLDEN))])
    docs = responses.latest_documents(landed)
    sil = silver.to_silver(bronze.to_bronze(docs))
    g = gold.star_schema(sil)
    rep = report.forecast_report(g["weather_prediction"], g["dim_city"], g["dim_time"])
    got = sorted(tuple(r) for r in rep.collect())
    expected = sorted([
        (dt.datetime(2024, 1, 6, 21), "-22.9-43.2BR", "Clear", 26.850000000000023, 0.7, 3.5, 0.05, 0.0, 0.0,
         "Leste", 7, "São Teste"),
        (dt.datetime(2024, 1, 7, 0), "-22.9-43.2BR", "Rain", 22.350000000000023, 0.9, 1.25, 1.0, 0.8, 2.5,
         "Oeste", 1, "São Teste"),
        (dt.datetime(2024, 1, 7, 0), "-22.9-43.2BR", "Mist", 22.350000000000023, 0.9, 1.25, 1.0, 0.8, 2.5,
         "Oeste", 1, "São Teste"),
    ])
    assert bf.rows_equal(got, expected)
    assert g["dim_city"].collect()[0]["timezone_from_utc"] == -3.0
    assert g["dim_time"].count() == 2


def test_rejects_and_newest_wins(spark):
    good_old = json.dumps(GOLDEN)
    newer = dict(GOLDEN, cnt=1, list=[GOLDEN["list"][0]])
    bad_type = json.loads(good_old)
    bad_type["list"][0]["main"]["humidity"] = 70.5  # made-up corrupted leaf for the test
    landed = _landed_df(spark, [
        ("k/zip_code=A/1.json", "A", good_old),
        ("k/zip_code=A/2.json", " A", json.dumps(newer)),
        ("k/zip_code=A/3.json", "A", json.dumps(bad_type)),
        ("k/zip_code=A/4.json", "A", '{"cod":401,"message":"invalid key"}'),
        ("k/zip_code=A/5.json", "A", ""),
        ("k/zip_code=A/6.json", "A", good_old[:200]),
        ("k/zip_code=B/7.json", "B", "<html>502</html>"),
    ])
    rejects = {r.object_key: r.reason for r in responses.quarantine_rejects(landed).collect()}
    assert rejects == {
        "k/zip_code=A/3.json": "unreadable",
        "k/zip_code=A/4.json": "no_forecast",
        "k/zip_code=A/5.json": "empty",
        "k/zip_code=A/6.json": "unreadable",
        "k/zip_code=B/7.json": "unreadable",
    }
    winners = responses.newest_good_per_zip(responses.response_index(landed)).collect()
    assert [(w.zip_code, w.object_key, w.n_good) for w in winners] == [("A", "k/zip_code=A/2.json", 2)]
    rows = bronze.to_bronze(responses.latest_documents(landed)).collect()
    assert len(rows) == 1 and rows[0].zip_code == "A"


def test_empty_weather_and_list_give_no_rows(spark):
    doc = dict(GOLDEN, list=[{"dt": 1, "weather": None}, {"dt": 2, "weather": []}])
    empty_list = dict(GOLDEN, list=[])
    landed = _landed_df(spark, [("a.json", "A", json.dumps(doc)), ("b.json", "B", json.dumps(empty_list))])
    docs = responses.latest_documents(landed)
    assert bronze.to_bronze(docs).count() == 0
    slots = bronze.slot_rows(docs.select("zip_code", F.col("doc.city.id").alias("city_id"), "doc")).collect()
    assert sorted((s.dt, s.n_conditions) for s in slots) == [(1, 0), (2, 0)]
