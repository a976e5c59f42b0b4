"""Queries compared with their DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb
import pytest

import brute_force as bf
from wxlake.plans import views

SQL_DIR = Path(views.__file__).resolve().parent / "sql"
TABLES = ["landed_responses", "locations", "fetch_runs"]
QUERIES = {
    "clean_locations": views.clean_locations,
    "duplicate_deliveries": views.duplicate_deliveries,
    "orphan_responses": views.orphan_responses,
    "landing_manifest": views.landing_manifest,
    "landing_delay_profile": views.landing_delay_profile,
}


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _duck(folder: str, name: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    sql = (SQL_DIR / f"{name}.sql").read_text()
    return [tuple(_plain(v) for v in row) for row in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = [tuple(r) for r in QUERIES[name](spark, root).collect()]
    assert bf.rows_equal(got, _duck(root, name))
