"""Approximate queries held to their error bounds against exact answers computed by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from parvis.plans import bikes, sketches, silver


def _view(data_dir, table):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_dir, table)}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_profile_within_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = _view(data_dir, "show_records")
    cols = [r[0] for r in con.execute("DESCRIBE show_records").fetchall()]
    got = {r.column: (r.approx_distinct, r.nulls) for r in sketches.approx_distinct_profile(spark, data_dir).collect()}
    assert set(got) == set(cols)
    within = 0
    for c in cols:
        exact, nulls = con.execute(f'SELECT count(DISTINCT "{c}"), count(*) - count("{c}") FROM show_records').fetchone()
        assert got[c][1] == nulls
        err = abs(got[c][0] - exact) / max(exact, 1)
        if exact <= 1000:
            assert err <= 0.02, c
        within += err <= 0.05
    assert within >= math.ceil(0.95 * len(cols))


def _rank_ok(values, value, q, tol_share, at_least_one=True):
    n = len(values)
    target = math.ceil(q * n)
    tol = max(tol_share * n, 1 if at_least_one else 0)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == value]
    return bool(ranks) and any(abs(r - target) <= tol for r in ranks)


def test_station_quantiles_within_bounds(spark, sf001):
    con = _view(sf001, "bike_station_readings")
    values = {}
    for n, b in con.execute("SELECT number, available_bikes FROM bike_station_readings "
                            "WHERE number IS NOT NULL AND available_bikes IS NOT NULL").fetchall():
        values.setdefault(n, []).append(b)
    for r in bikes.approx_station_availability_quantiles(spark, sf001).collect():
        v = values[r.number]
        assert r.readings == len(v) and r.min_bikes == min(v) and r.max_bikes == max(v)
        assert _rank_ok(v, r.p50_bikes, 0.5, 0.01) and _rank_ok(v, r.p90_bikes, 0.9, 0.01)


def test_price_quartiles_within_bounds(spark, sf001):
    shows = silver.shows_clean(spark, sf001).collect()
    groups = {}
    for s in shows:
        groups.setdefault(s.category, []).append(s.price_max)
    for r in sketches.approx_price_quantiles(spark, sf001).collect():
        v = groups[r.category]
        assert r.shows == len(v)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(v, got, q, 0.01), (r.category, q)


def test_heavy_hitters_within_bounds(spark, sf001):
    con = _view(sf001, "show_records")
    n = con.execute("SELECT count(*) FROM show_records").fetchone()[0]
    exact = dict(con.execute("SELECT venue_id, count(*) FROM show_records GROUP BY venue_id").fetchall())
    got = {r.venue_id: r.est_rows for r in sketches.approx_venue_heavy_hitters(spark, sf001).collect()}
    for key, c in exact.items():
        if c >= (0.01 + 0.001) * n:
            assert key in got
        if c < (0.01 - 0.001) * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n
