"""Plain-Python brute-force versions of the core lake semantics, for comparison in tests.

They follow the stated rules directly on Python values (``json.loads`` plus a
type check against the declared raw schema), with no Spark involved.
"""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import types as T

from wxlake.schemas import RAW_SCHEMA

UTC = dt.timezone.utc


def _type_ok(value, dtype) -> bool:
    if value is None:
        return True
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return False
        return all(_type_ok(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return isinstance(value, list) and all(_type_ok(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.LongType):
        return isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63
    if isinstance(dtype, T.DoubleType):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if isinstance(dtype, T.StringType):
        return True
    raise TypeError(dtype)


def reason(body: str):
    """Reject reason of a body, or None when it is good."""
    if body is None or body.strip() == "":
        return "empty"
    try:
        doc = json.loads(body)
    except ValueError:
        return "unreadable"
    if not isinstance(doc, dict) or not _type_ok(doc, RAW_SCHEMA):
        return "unreadable"
    if doc.get("city") is None or doc.get("list") is None:
        return "no_forecast"
    return None


def distinct_objects(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault(r["object_key"], r)
    return list(seen.values())


def newest_good_per_zip(rows: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in distinct_objects(rows):
        if reason(r["body"]) is not None:
            continue
        z = r["zip_code"].strip()
        if z not in best or (r["fetched_at"], r["object_key"]) > (best[z]["fetched_at"], best[z]["object_key"]):
            best[z] = r
    return best


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def bronze_rows(rows: list[dict]) -> list[dict]:
    out = []
    for z, r in newest_good_per_zip(rows).items():
        doc = json.loads(r["body"])
        for s in doc.get("list") or []:
            s = s or {}
            for w in s.get("weather") or []:
                w = w or {}
                out.append(
                    {
                        "zip_code": z,
                        "latitude": _get(doc, "city", "coord", "lat"),
                        "longitude": _get(doc, "city", "coord", "lon"),
                        "country": _get(doc, "city", "country"),
                        "city_id": _get(doc, "city", "id"),
                        "city_name": _get(doc, "city", "name"),
                        "timezone": _get(doc, "city", "timezone"),
                        "dt": s.get("dt"),
                        "main_temp": _get(s, "main", "temp"),
                        "main_humidity": _get(s, "main", "humidity"),
                        "main_pressure": _get(s, "main", "pressure"),
                        "clouds_all": _get(s, "clouds", "all"),
                        "wind_speed": _get(s, "wind", "speed"),
                        "wind_deg": _get(s, "wind", "deg"),
                        "pop": s.get("pop"),
                        "rain_3h": _get(s, "rain", "3h"),
                        "weather_id": w.get("id"),
                        "wather_main": w.get("main"),
                    }
                )
    return out


def _num_text(x) -> str | None:
    if x is None:
        return None
    return repr(float(x))


def city_key(lat, lon, country):
    parts = [_num_text(lat), _num_text(lon), country]
    return None if any(p is None for p in parts) else "".join(parts)


def wind_sector(deg):
    if deg is not None and 0 <= deg < 45:
        return "Norte"
    if deg is not None and 45 <= deg < 135:
        return "Leste"
    if deg is not None and 135 <= deg < 225:
        return "Sul"
    return "Oeste"


def fact_rows(rows: list[dict]) -> list[tuple]:
    out = []
    for b in bronze_rows(rows):
        ts = None if b["dt"] is None else dt.datetime.fromtimestamp(b["dt"], UTC).replace(tzinfo=None)
        out.append(
            (
                ts,
                city_key(b["latitude"], b["longitude"], b["country"]),
                b["wather_main"],
                None if b["main_temp"] is None else b["main_temp"] - 273.15,
                None if b["main_humidity"] is None else float(b["main_humidity"]) / 100.0,
                None if b["wind_speed"] is None else float(b["wind_speed"]),
                None if b["clouds_all"] is None else float(b["clouds_all"]) / 100.0,
                None if b["pop"] is None else float(b["pop"]),
                0.0 if b["rain_3h"] is None else float(b["rain_3h"]),
                wind_sector(b["wind_deg"]),
            )
        )
    return out


def weekday(ts: dt.datetime) -> int:
    """1 Sunday .. 7 Saturday."""
    return (ts.isoweekday() % 7) + 1


def same(a, b) -> bool:
    """Value equality with float tolerance, for comparing sorted result rows."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b


def rows_equal(left: list[tuple], right: list[tuple]) -> bool:
    def norm(rows):
        return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))

    left, right = norm(left), norm(right)
    return len(left) == len(right) and all(
        len(x) == len(y) and all(same(p, q) for p, q in zip(x, y)) for x, y in zip(left, right)
    )
