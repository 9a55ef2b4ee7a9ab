"""The cell radius join equals the all-pairs comparison, and plans as an equi-join."""

from __future__ import annotations

import math
import random

import pytest

from parvis.functions.geo import EARTH_RADIUS_M
from parvis.operators import proximity


def _haversine(a, b):
    p1, l1, p2, l2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    h = min(max(h, 0.0), 1.0)
    return 2 * EARTH_RADIUS_M * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def _brute(left, right, radius):
    out = set()
    for lid, la, lo in left:
        for rid, ra, ro in right:
            if None in (la, lo, ra, ro):
                continue
            if _haversine((la, lo), (ra, ro)) <= radius:
                out.add((lid, rid))
    return out


def _points(prefix, n, seed):
    rnd = random.Random(seed)
    pts = [(f"{prefix}{i}", 43.92 + rnd.random() * 0.04, 4.79 + rnd.random() * 0.04) for i in range(n)]
    # Odd points: poles, the antimeridian, a point on another's spot, NULL coordinates.
    pts += [(f"{prefix}np", 90.0, 0.0), (f"{prefix}np2", 89.9999, 120.0), (f"{prefix}am", 10.0, 179.9999),
            (f"{prefix}am2", 10.0, -179.9999), (f"{prefix}nul", None, 4.8), (f"{prefix}dup", 43.94, 4.81)]
    return pts


@pytest.mark.parametrize("radius", [0.0, 5.0, 500.0, 3000.0, 25_000.0, 21_000_000.0])
def test_radius_join_matches_all_pairs(spark, radius):
    left = _points("v", 60, 1)
    right = _points("p", 40, 2)
    lf = spark.createDataFrame(left, "id string, lat double, lon double")
    rf = spark.createDataFrame(right, "id string, lat double, lon double")
    got = proximity.radius_pairs(lf, rf, radius).collect()
    pairs = {(r.left_id, r.right_id) for r in got}
    assert len(pairs) == len(got), "each pair must appear once"
    want = _brute(left, right, radius)
    # Pairs within 1e-6 m of the radius may go either way.
    edge = {(a, b) for a, la, lo in left for b, ra, ro in right
            if None not in (la, lo, ra, ro) and abs(_haversine((la, lo), (ra, ro)) - radius) <= 1e-6}
    assert pairs - edge == want - edge


def test_radius_join_distance_laws(spark):
    pts = _points("x", 30, 3)
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    got = {(r.left_id, r.right_id): r.distance_m for r in proximity.radius_pairs(df, df, 800.0).collect()}
    for (a, b), d in got.items():
        if a == b:
            assert d == pytest.approx(0.0, abs=1e-6)
        assert got[(b, a)] == pytest.approx(d, abs=1e-6)
    bigger = {(r.left_id, r.right_id) for r in proximity.radius_pairs(df, df, 1600.0).collect()}
    assert set(got) <= bigger


def test_radius_join_plan_has_no_nested_loop(spark):
    df = spark.createDataFrame(_points("y", 10, 4), "id string, lat double, lon double")
    plan = proximity.radius_pairs(df, df, 500.0)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_proximity_lists_are_sorted_and_empty_not_null(spark):
    venues = spark.createDataFrame([("v1", 43.94, 4.81), ("v2", 43.925, 4.795)], "id string, lat double, lon double")
    pois = spark.createDataFrame(
        [("parking", "f:p2", 43.9401, 4.8101), ("parking", "f:p1", 43.9402, 4.8102), ("bus_stop", "b1", 43.9403, 4.81)],
        "poi_kind string, poi_id string, lat double, lon double")
    pairs = proximity.venue_poi_pairs(venues, pois, 500.0)
    rows = {r.venue_id: r for r in proximity.proximity_lists(venues, pairs).collect()}
    assert rows["v1"].nearby_parkings == ["f:p1", "f:p2"]
    assert rows["v1"].nearby_bus_stops == ["b1"]
    assert rows["v2"].nearby_parkings == [] and rows["v2"].nearby_bike_stations == []


def test_nearest_points_matches_brute_force(spark):
    venues = _points("v", 12, 5)[:12]
    pois = [("parking" if i % 2 else "bus_stop", f"p{i}", la, lo) for i, (_, la, lo) in enumerate(_points("q", 9, 6)[:9])]
    pois.append(("bike_station", "far", 48.85, 2.35))
    vf = spark.createDataFrame(venues, "id string, lat double, lon double")
    pf = spark.createDataFrame(pois, "poi_kind string, poi_id string, lat double, lon double")
    got = {(r.venue_id, r.poi_kind): (r.poi_id, r.distance_m) for r in proximity.nearest_points(vf, pf).collect()}
    for vid, la, lo in venues:
        for kind in ("parking", "bus_stop", "bike_station"):
            cands = sorted((_haversine((la, lo), (pa, po)), pid) for k, pid, pa, po in pois if k == kind)
            assert got[(vid, kind)][0] == cands[0][1]
            assert got[(vid, kind)][1] == pytest.approx(cands[0][0], abs=1e-6)
