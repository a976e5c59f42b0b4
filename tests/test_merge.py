"""Latest-forecast merge: newest response per instant wins whatever the arrival order."""

from __future__ import annotations

import datetime as dt
import json

from wxlake.streaming.landing_stream import merge_latest_forecast, read_latest_forecast

LANDED_DDL = (
    "object_key string, run_id bigint, zip_code string, country_code string, fetched_at timestamp, "
    "landed_at timestamp, http_status int, body string"
)


def _doc(temp_k: float, mains: list[str]) -> str:
    """A one-slot forecast document with invented values."""
    return json.dumps({
        "cod": "200", "message": 0, "cnt": 1,
        "city": {"id": 7, "name": "Test", "coord": {"lat": -10.5, "lon": -40.25}, "country": "BR"},
        "list": [{"dt": 1771200000, "main": {"temp": temp_k},
                  "weather": [{"id": 800 + i, "main": m} for i, m in enumerate(mains)],
                  "wind": {"deg": 90}, "pop": 0.5}],
    })


def _landed(spark, rows):
    return spark.createDataFrame(
        [(k, 1, "01001-000", "br", t, t, 200, b) for k, t, b in rows], LANDED_DDL
    )


def test_newer_response_replaces_row_set_and_older_never_wins(spark, scratch):
    table = f"{scratch}/latest"
    t_old, t_new = dt.datetime(2026, 2, 14, 12), dt.datetime(2026, 2, 15, 12)
    newer = _landed(spark, [("b.json", t_new, _doc(300.0, ["Clear"]))])
    older = _landed(spark, [("a.json", t_old, _doc(290.0, ["Rain", "Mist", "Rain"]))])

    merge_latest_forecast(newer, table)
    merge_latest_forecast(older, table)
    merge_latest_forecast(older, table)
    rows = read_latest_forecast(spark, table).collect()
    assert [(r.weather_parameter, round(r.temperature_celsius, 2), r.issued_at) for r in rows] == [
        ("Clear", 26.85, t_new)
    ]

    fresh = f"{scratch}/latest2"
    merge_latest_forecast(older, fresh)
    first = sorted(r.weather_parameter for r in read_latest_forecast(spark, fresh).collect())
    assert first == ["Mist", "Rain"]
    merge_latest_forecast(newer, fresh)
    assert [r.weather_parameter for r in read_latest_forecast(spark, fresh).collect()] == ["Clear"]
