"""Walks between shows equal trying every performance of the day."""

from __future__ import annotations

import heapq
import math
import os
from collections import defaultdict

import pytest

from parvis.functions.geo import EARTH_RADIUS_M
from parvis.plans import visits


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def _expected(shows, at):
    distance = {(a, b): metres(at[a], at[b]) for a in at for b in at}
    days = defaultdict(list)
    for s in shows:
        days[s.day].append((s.start, s.id, s.venue_id))
    for day in days.values():
        day.sort()
    for s in shows:
        best = []
        for start, i, v in days[s.day]:
            if best and start > best[0][0]:
                break
            if start >= s.end + distance[s.venue_id, v] / 80:
                best.append((start, distance[s.venue_id, v], i, v))
        least = min((d for _, d, _, _ in best), default=0)
        pick = min(((i, v, start, d) for start, d, i, v in best if d <= least + 1e-6), default=None)
        yield (s.day, s.id), pick and (pick[0], pick[1], f"{pick[2] // 60:02d}:{pick[2] % 60:02d}", round(pick[3], 5))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_next_show_equals_trying_all(spark, data_root, folder):
    shows, venues = visits.located_performances(spark, os.path.join(data_root, folder))
    at = {v.id: (v.lat, v.lon) for v in venues.collect()}
    got = {(r.day, r.show_id): r.next_id and (r.next_id, r.next_venue_id, r.next_start, round(r.distance_m, 5))
           for r in visits.next_shows(shows, venues).collect()}
    want = dict(_expected(shows.collect(), at))
    assert got == want and any(want.values())


def test_far_and_late_shows(spark):
    venues = spark.createDataFrame([("a", 43.94, 4.80), ("b", 43.94, 4.80), ("c", 44.3, 4.80), ("d", 43.941, 4.80)], "id string, lat double, lon double")
    row = lambda i, venue, start, end: (venue, "2026-07-05", i, "x", start, end)
    shows = spark.createDataFrame([
        row("1", "a", 600, 660), row("3", "b", 660, 700), row("2", "a", 660, 900), row("4", "d", 902, 950), row("5", "d", 901, 1500),
        row("6", "c", 1410, 1420)], "venue_id string, day string, id string, category string, start long, end long")
    got = {r.show_id: (r.next_id, r.next_start) for r in visits.next_shows(shows, venues).collect()}
    # A walk of 111 m takes over a minute, and one of 40 km over eight hours.
    assert got == {"1": ("2", "11:00"), "3": ("5", "15:01"), "2": ("4", "15:02"), "4": (None, None), "5": (None, None), "6": (None, None)}


def test_long_waits_need_no_long_walks(spark, monkeypatch):
    """Where all shows of a day start together, the neighbours are enough, however long the wait."""
    radii, pairs = [], visits.proximity.radius_pairs
    monkeypatch.setattr(visits.proximity, "radius_pairs", lambda left, right, radius_m: radii.append(radius_m) or pairs(left, right, radius_m))
    venues = spark.createDataFrame([(f"v{i}", 43.94 + i * 1e-4, 4.80) for i in range(20)], "id string, lat double, lon double")
    shows = spark.createDataFrame([(f"v{i}", "2026-07-05", f"{start}-{i:02d}", "x", start, start + 60) for i in range(20) for start in (600, 700)],
                                  "venue_id string, day string, id string, category string, start long, end long")
    got = {r.show_id: (r.next_id, r.distance_m) for r in visits.next_shows(shows, venues).collect()}
    assert got == {f"{start}-{i:02d}": (f"700-{i:02d}", 0.0) if start == 600 else (None, None) for i in range(20) for start in (600, 700)}
    assert max(radii) < 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_walk_routes_equal_dijkstra(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    _, venues = visits.located_performances(spark, data)
    at = {v.id: (v.lat, v.lon) for v in venues.collect()}
    start = visits.busiest_venue(spark, data, venues)
    done, queue = {}, [(0.0, start)]
    while queue:
        far, v = heapq.heappop(queue)
        if v not in done:
            done[v] = far
            for u in at:
                if u != v and metres(at[v], at[u]) <= 500:
                    heapq.heappush(queue, (far + metres(at[v], at[u]), u))
    got = {r.venue_id: r for r in visits.venue_walk_routes(spark, data).collect()}
    assert got.keys() == at.keys() and got[start].previous_id is None
    for v, r in got.items():
        assert r.distance_m == (pytest.approx(done[v]) if v in done else None)
        if v in done and v != start:
            assert r.distance_m == pytest.approx(got[r.previous_id].distance_m + metres(at[v], at[r.previous_id]))
