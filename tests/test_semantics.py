"""Edge cases of the column functions, the dimensions and the report joins, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wxlake.functions import (
    city_key,
    decode_day_night,
    offset_hours,
    percent_to_fraction,
    strip_blanks,
    well_formed_zip,
    wind_sector,
)
from wxlake.operators import analytics, gold, operations, quality, report


def _one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_wind_sector_boundaries_and_no_wraparound(spark):
    df = _one_col(spark, [0, 44, 45, 134, 135, 224, 225, 315, 360, -1, None], "bigint")
    got = [r[0] for r in df.select(wind_sector(F.col("v"))).collect()]
    assert got == ["Norte", "Norte", "Leste", "Leste", "Sul", "Sul", "Oeste", "Oeste", "Oeste", "Oeste", "Oeste"]


def test_day_night_offsets_and_fractions(spark):
    pods = _one_col(spark, ["d", "n", "D", None], "string")
    assert [r[0] for r in pods.select(decode_day_night(F.col("v"))).collect()] == ["day", "night", "D", None]
    offs = _one_col(spark, [-10800, 19800, -12600], "bigint")
    assert [r[0] for r in offs.select(offset_hours(F.col("v"))).collect()] == [-3.0, 5.5, -3.5]
    pct = _one_col(spark, [0, 100, 150, None], "bigint")
    assert [r[0] for r in pct.select(percent_to_fraction(F.col("v"))).collect()] == [0.0, 1.0, 1.5, None]


def test_city_key_collides_without_separator_and_nulls(spark):
    df = spark.createDataFrame(
        [(1.1, 12.3, "X"), (1.11, 2.3, "X"), (-15.0, -47.9, "BR"), (1.0, 2.0, None)],
        "lat double, lon double, c string",
    )
    got = [r[0] for r in df.select(city_key(F.col("lat"), F.col("lon"), F.col("c"))).collect()]
    assert got == ["1.112.3X", "1.112.3X", "-15.0-47.9BR", None]


def test_zip_cleaning_keeps_leading_zeros_and_inner_text(spark):
    df = _one_col(spark, [" 01310-000", "01310-000 ", "1310-000", "72271000", "0131 0-000"], "string")
    got = [tuple(r) for r in df.select(strip_blanks(F.col("v")), well_formed_zip(strip_blanks(F.col("v")))).collect()]
    assert got == [
        ("01310-000", True), ("01310-000", True), ("1310-000", False), ("72271000", False), ("0131 0-000", False)
    ]


def test_clean_locations_collapses_blank_and_case_variants(spark):
    locs = spark.createDataFrame(
        [("01310-000", "br"), ("01310-000 ", "BR"), (" 01310-000", " br"), ("1310-000", "br"), ("01310-000", "br")],
        "zip_code string, country_code string",
    )
    got = sorted(tuple(r) for r in operations.clean_locations(locs).collect())
    assert got == [("01310-000", "br", True), ("1310-000", "br", False)]


FACT_DDL = (
    "forecast_datetime timestamp, city_key string, weather_parameter string, temperature_celsius double, "
    "humidity_percentage double, wind_speed_meter_per_sec double, cloudiness_percentage double, "
    "probability_of_precipitation double, rain_volume_last_3h_mm double, wind_direction string"
)
T0 = dt.datetime(2026, 2, 1, 0, 0)
T1 = dt.datetime(2026, 2, 1, 3, 0)


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT_DDL)


def test_report_keeps_unmatched_and_multiplies_conflicting_keys(spark):
    fact = _fact(spark, [
        (T0, "K1", "Rain", 20.0, 0.5, 1.0, 0.5, 0.4, 1.0, "Sul"),
        (T1, "K2", "Clear", 25.0, 0.5, 1.0, 0.5, 0.0, 0.0, "Norte"),
        (T1, None, "Clear", 25.0, 0.5, 1.0, 0.5, 0.0, 0.0, "Norte"),
    ])
    dim_city = spark.createDataFrame(
        [("K1", "Name", 1.0, 2.0, "BR", -3.0), ("K1", "NAME", 1.0, 2.0, "BR", -3.0)],
        "city_key string, city_name string, city_latitude double, city_longitude double, country string, "
        "timezone_from_utc double",
    )
    dim_time = spark.createDataFrame([(T0, 1)], "forecast_datetime timestamp, day_of_week int")
    rep = report.forecast_report(fact, dim_city, dim_time).collect()
    assert len(rep) == 4
    k2 = [r for r in rep if r.city_key == "K2"][0]
    assert k2.city_name is None and k2.day_of_week is None
    assert sorted(r.city_name for r in rep if r.city_key == "K1") == ["NAME", "Name"]
    conflicts = quality.city_key_conflicts(dim_city).collect()
    assert [(c.city_key, c.n_rows, c.n_names, c.n_offsets) for c in conflicts] == [("K1", 2, 2, 1)]


def test_dim_city_is_distinct_on_the_whole_tuple(spark):
    silver = spark.createDataFrame(
        [(1.5, 2.5, "BR", "A", -3.0), (1.5, 2.5, "BR", "A", -3.0), (1.5, 2.5, "BR", "A ", -3.0)],
        "city_latitude double, city_longitude double, country string, city_name string, timezone_from_utc double",
    )
    dims = gold.dim_city(gold.with_city_key(silver)).collect()
    assert sorted(d.city_name for d in dims) == ["A", "A "]


def test_daily_summary_counts_repeated_slots_once_for_rain(spark):
    fact = _fact(spark, [
        (T0, "K", "Rain", 20.0, 0.5, 1.0, 0.5, 0.4, 2.0, "Sul"),
        (T0, "K", "Mist", 20.0, 0.5, 1.0, 0.5, 0.4, 2.0, "Sul"),
        (T1, "K", "Rain", 22.0, 0.5, 1.0, 0.5, 0.4, 1.0, "Sul"),
        (T1, "K", "Clear", 22.0, 0.5, 1.0, 0.5, 0.4, 1.0, "Sul"),
    ])
    row = analytics.daily_city_summary(fact).collect()[0]
    assert (row.n_slots, row.total_rain_mm, row.dominant_condition) == (2, 3.0, "Rain")
    assert (row.min_temperature_celsius, row.max_temperature_celsius) == (20.0, 22.0)


def test_top_k_breaks_ties_by_key(spark):
    fact = _fact(spark, [
        (T0, k, "Clear", t, 0.5, 1.0, 0.5, 0.0, 0.0, "Sul") for k, t in [("B", 30.0), ("A", 30.0), ("C", 10.0)]
    ])
    got = [tuple(r) for r in analytics.hottest_cities_top_k(fact, k=2).collect()]
    assert got == [(1, "A", 30.0), (2, "B", 30.0)]


def test_dim_time_gaps_on_a_three_hour_grid(spark):
    times = spark.createDataFrame(
        [(T0,), (dt.datetime(2026, 2, 1, 9, 0),), (None,)], "forecast_datetime timestamp"
    ).withColumn("day_of_week", F.lit(1))
    got = sorted(r[0] for r in quality.dim_time_gaps(times).collect())
    assert got == [dt.datetime(2026, 2, 1, 3, 0), dt.datetime(2026, 2, 1, 6, 0)]
