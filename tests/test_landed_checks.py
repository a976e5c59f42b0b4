"""Request gaps, field types, near places and units against plain versions of them."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wxlake.operators import field_types, places, units
from wxlake.operators.responses import response_index
from wxlake.operators.operations import unanswered_requests
from wxlake.plans import views
from wxlake.streaming import landing_stream

BODY = "object_key string, zip_code string, body string"


def _walk(value, path, found):
    if isinstance(value, dict):
        inner = [(f"{path}.{k}" if path else k, v) for k, v in value.items()]
    else:
        inner = [(f"{path}[]", v) for v in value]
    for place, v in inner:
        names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
        found[place, names.get(type(v)) or ("integer" if v == int(v) else "decimal")] += 1
        if isinstance(v, (dict, list)):
            _walk(v, place, found)


def test_field_types_equal_a_plain_walk(spark, data_dir):
    landed = spark.read.parquet(f"{data_dir}/odd/landed_responses.parquet").select("object_key", "body")
    # Bodies made up for the test, with numbers written in several ways and text after the document.
    odd = ['{"a":1.0,"b":1.50,"c":[],"d":[[1,null],{"a":"1"}],"e":{}}', ' {"a":1e3,"A":2.5e-3,"b":true,"x.y":-0.0} ', '{"a":12345678901234567890123456789,"b":1e40} ', '{"a":1} {"b":2}', '{"a":1},{"b":2}', "[1]", "5", "", '{"a":', "<html>"]
    landed = landed.union(spark.createDataFrame([(f"odd{i}", b) for i, b in enumerate(odd)], "object_key string, body string"))
    values, objects, seen = Counter(), Counter(), set()
    for key, body in landed.collect():
        try:
            document = json.loads(body, parse_float=Decimal)
        except ValueError:
            continue
        if isinstance(document, dict) and key not in seen:
            seen.add(key)
            found = Counter()
            _walk(document, "", found)
            values.update(found)
            objects.update(found.keys())
    got = {(r.path, r.json_type): (r.n_values, r.n_objects) for r in field_types.body_field_types(landed.repartition(3)).collect()}
    assert got == {k: (values[k], objects[k]) for k in values}


def test_field_types_take_one_pass_at_any_depth(spark):
    def jobs(depth: int) -> int:
        # A body made up for the test: lists in lists around a number too small for a double.
        body = '{"a":' + "[" * depth + "1e-400" + "]" * depth + "}"
        spark.sparkContext.setJobGroup(f"depth {depth}", "")
        found = {(r.path, r.json_type) for r in field_types.body_field_types(spark.createDataFrame([("k", body)], "object_key string, body string")).collect()}
        assert found == {("a" + "[]" * i, "array" if i < depth else "decimal") for i in range(depth + 1)}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}"))

    assert jobs(1) == jobs(6)


def _km(a, b):
    (p, q), (r, s) = (map(math.radians, x[:2]) for x in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_near_places_equal_a_double_loop(spark):
    rng = random.Random(2)
    centres = [(0, 179.999), (0, -179.999), (89.999, 10), (89.999, -170), (-23.5, -46.6), (45, 0)]
    rows = {(c[0] + rng.uniform(-0.03, 0.03) * (abs(c[0]) < 80), c[1] + rng.uniform(-0.03, 0.03), rng.choice(["BR", "AR"])) for c in centres for _ in range(40)}
    rows |= {(45.0, 0.0, "BR"), (45.0, 0.0, "AR"), (10.0, 10.0, "BR")}
    found = {(r.latitude, r.longitude, r.country): r for r in places.near_places(spark.createDataFrame(sorted(rows), "latitude double, longitude double, country string")).collect()}
    for place in rows:
        near = sorted(d for other in rows if other != place and (d := _km(place, other)) <= 2)
        assert (place in found) == bool(near)
        if near:
            assert found[place].n_near == len(near) and found[place].distance_km == pytest.approx(near[0], abs=1e-6)
    assert found[45.0, 0.0, "BR"].near_city_key == "45.00.0AR"


def test_places_are_read_from_each_body_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(body: str) -> str:
        read.add(1)
        return body

    bodies = [json.dumps({"list": [], "city": {"coord": {"lat": lat, "lon": 1.5}, "country": "BR"}}) for lat in (1.5, 2.5, None, 1.5)]
    landed = spark.createDataFrame([(str(i), "1", b) for i, b in enumerate(bodies)], BODY).withColumn("body", F.udf(count, "string")("body"))
    assert sorted(map(tuple, places.seen_places(landed).collect())) == [(1.5, 1.5, "BR"), (2.5, 1.5, "BR")]
    assert read.value == len(bodies)


def _response(key, city, *temperatures):
    slots = [{"dt": 1770000000, "main": {} if t is None else {"temp": t}} for t in temperatures]
    return key, "1", json.dumps({"cod": "200", "message": 0, "cnt": 1, "list": slots, "city": {"id": city, "name": "x"}})


def test_responses_in_another_unit_are_found(spark):
    rng = random.Random(1)
    known = [_response(f"k{i}", 1, *(rng.gauss(295, 3) for _ in range(9))) for i in range(40)] + [_response(f"c{i}", 1, 20.0) for i in range(5)]
    known += [known[0], _response("z", None, 280.0)]
    offered = [_response("kelvin", 1, 290.0, None, 300.0, 296.0), _response("celsius", 1, 21, 22, 23, 24), _response("fahrenheit", 1, 70.0), _response("odd", 1, 900), _response("elsewhere", 2, 290), _response("no city", None, 290), _response("no level", 1, None), ("broken", "1", "{")]
    usual = units.usual_levels(units.response_levels(spark.createDataFrame(known, BODY)))
    found = {r.object_key: r for r in units.judge_units(units.response_levels(spark.createDataFrame(offered * 2, BODY)), usual).collect()}
    assert {k: r.unit for k, r in found.items()} == {"kelvin": "kelvin", "celsius": "celsius", "fahrenheit": "fahrenheit", "odd": "unknown", "elsewhere": "unknown", "no city": "unknown"}
    assert (found["kelvin"].level, found["celsius"].level, found["elsewhere"].usual_level) == (296.0, 22.5, None)
    assert found["kelvin"].spread >= 1 and 293 < found["kelvin"].usual_level < 297


def test_units_of_the_given_responses(spark, data_dir):
    rows = views.wrong_unit_responses(spark, f"{data_dir}/sf0.01").collect()
    assert rows and all((r.unit == "kelvin") == (r.level > 200) for r in rows)


def test_gaps_equal_a_plain_search(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    landed = spark.read.parquet(f"{folder}/landed_responses.parquet", f"{folder}/later_responses.parquet")
    requests = spark.read.parquet(f"{folder}/fetch_requests.parquet")
    index = response_index(landed).cache()

    def clean(r):
        return r.zip_code.strip(" "), r.country_code.strip(" ").lower()

    asked, landed_for, good = defaultdict(set), defaultdict(set), defaultdict(list)
    for r in requests.collect():
        asked[r.run_id, *clean(r)].add(r.requested_at)
    for r in index.collect():
        landed_for[r.run_id, *clean(r)].add(r.good)
        if r.good:
            good[clean(r)].append(r.fetched_at)
    expected = set()
    for key, times in asked.items():
        if True not in landed_for[key]:
            later = [t for t in good[key[1:]] if t > max(times)]
            expected.add((*key, len(times), max(times), "rejected" if landed_for[key] else "nothing_landed", min(later, default=None)))
    assert set(map(tuple, unanswered_requests(requests, index).collect())) == expected and len(expected) > 20


def test_a_gap_can_close_in_a_later_month(spark):
    day = dt.datetime
    index = spark.createDataFrame([(None, "1", "BR ", day(2026, 4, 2), True), (7, "1", "br", day(2026, 1, 5), False), (None, "1", "br", day(2026, 1, 5), True)], "run_id long, zip_code string, country_code string, fetched_at timestamp, good boolean")
    requests = spark.createDataFrame([(7, " 1", "br", day(2026, 1, 5))] * 2 + [(8, "2", "br", day(2026, 1, 5))], "run_id long, zip_code string, country_code string, requested_at timestamp")
    assert sorted(map(tuple, unanswered_requests(requests, index).collect())) == [(7, "1", "br", 1, day(2026, 1, 5), "rejected", day(2026, 4, 2)), (8, "2", "br", 1, day(2026, 1, 5), "nothing_landed", None)]


@pytest.mark.parametrize("hours", [1, 24])
def test_silences_are_the_same_for_any_batches(spark, data_dir, scratch, hours):
    """The newest half lands first, then all of it again, so late responses split and end what was reported."""
    landed = spark.read.parquet(f"{data_dir}/sf0.01/landed_responses.parquet")
    table, log = f"{scratch}/table", f"{scratch}/log"
    for part in (landed.where("fetched_at > '2026-02-14'"), landed):
        landing_stream.append_to_log(part, log)
        landing_stream.stream_silent_codes(spark, log, table, f"{scratch}/checkpoint")
        index = response_index(part).collect()
        now, good = max(r.fetched_at for r in index), defaultdict(set)
        for r in index:
            if r.good:
                good[r.zip].add(r.fetched_at)
        expected = set()
        for code, times in good.items():
            times = sorted(times)
            for a, b in zip(times, [*times[1:], None]):
                if (b or now) - a > dt.timedelta(hours=hours):
                    expected.add((code, a, b, b and round((b - a) / dt.timedelta(hours=1), 6)))
        found = [(r.zip_code, r.silent_from, r.silent_until, r.hours and round(r.hours, 6)) for r in landing_stream.read_silent_codes(spark, table, hours).collect()]
        assert len(found) == len(expected) > 3 and set(found) == expected
