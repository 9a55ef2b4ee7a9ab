"""Range joins, sequences and clusters compared with plain-Python brute force on sf0.001."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import os

import pytest

from parvis.plans import bikes, layers, programme

FOLDERS = ["sf0.001", "odd"]

CLOCK = re.compile(r"^([01][0-9]|2[0-3]):[0-5][0-9]$")


def _days(show):
    end = show.date_end or show.date_start
    d = show.date_start
    while d <= end:
        yield d
        d += dt.timedelta(days=1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_schedule_overlaps_match_all_pairs(spark, data_root, folder):
    sf0001 = os.path.join(data_root, folder)
    shows = layers.silver_shows(spark, sf0001).collect()
    perf = defaultdict(list)
    for s in shows:
        if s.venue_id and s.time_start and CLOCK.match(s.time_start) and (s.duration_minutes or 0) > 0:
            start = int(s.time_start[:2]) * 60 + int(s.time_start[3:])
            for d in _days(s):
                perf[(s.venue_id, d)].append((s.id, start, start + s.duration_minutes))
    want = {}
    for (venue, day), items in perf.items():
        for a in items:
            for b in items:
                if a[0] < b[0]:
                    shared = min(a[2], b[2]) - max(a[1], b[1])
                    if shared > 0:
                        want[(venue, day, a[0], b[0])] = shared
    got = {(r.venue_id, r.day, r.show_a, r.show_b): r.overlap_minutes
           for r in programme.venue_schedule_overlaps(spark, sf0001).collect()}
    assert got == want


def _haversine(a, b):
    p1, l1, p2, l2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6_371_000.0 * math.atan2(math.sqrt(min(max(h, 0), 1)), math.sqrt(1 - min(max(h, 0), 1)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_rebalancing_flows_and_station_history_match_brute_force(spark, data_root, folder):
    sf0001 = os.path.join(data_root, folder)
    readings = layers.bike_readings(spark, sf0001).collect()
    kept = {}
    for r in readings:
        if r.number is None or r.last_update is None or r.available_bikes is None:
            continue
        key = (r.number, r.last_update)
        cand = (r.fetched_at, -r.available_bikes)
        if key not in kept or cand > kept[key][0]:
            kept[key] = (cand, r.available_bikes)
    series = defaultdict(list)
    for (n, t), (_, b) in kept.items():
        series[n].append((t, b))
    want = defaultdict(lambda: [0, 0, 0])
    for n, pts in series.items():
        pts.sort()
        for i, (t, b) in enumerate(pts):
            hour = t.replace(minute=0, second=0, microsecond=0)
            cell = want[(n, hour)]
            cell[0] += 1
            if i:
                delta = b - pts[i - 1][1]
                cell[1] += max(delta, 0)
                cell[2] += max(-delta, 0)
    got = {(r.number, r.hour): [r.readings, r.returned, r.taken]
           for r in bikes.station_rebalancing_flows(spark, sf0001).collect()}
    assert got == dict(want)

    attrs = {}
    for r in readings:
        if r.number is None or r.last_update is None:
            continue
        lat = r.position.lat if r.position else None
        lng = r.position.lng if r.position else None
        # Remaining ties (same time, name and address) are left open by the rule;
        # like the job, take the least position and stands, NULLs first.
        rank = (-r.fetched_at.timestamp(), r.name is not None, r.name or "", r.address is not None, r.address or "",
                lat is not None, lat or 0.0, lng is not None, lng or 0.0,
                r.bike_stands is not None, r.bike_stands or 0)
        key = (r.number, r.last_update)
        if key not in attrs or rank < attrs[key][0]:
            attrs[key] = (rank, (r.name, r.address, lat, lng, r.bike_stands))
    hist = defaultdict(list)
    for (n, t), (_, a) in attrs.items():
        hist[n].append((t, a))
    want_versions = set()
    for n, pts in hist.items():
        pts.sort(key=lambda p: p[0])
        starts = [i for i, (t, a) in enumerate(pts) if i == 0 or a != pts[i - 1][1]]
        for k, i in enumerate(starts):
            valid_to = pts[starts[k + 1]][0] if k + 1 < len(starts) else None
            want_versions.add((n, pts[i][0], valid_to, *pts[i][1]))
    got_versions = {tuple(r) for r in bikes.bike_station_dim_history(spark, sf0001).collect()}
    assert got_versions == want_versions


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_clusters_match_union_find(spark, data_root, folder):
    sf0001 = os.path.join(data_root, folder)
    from parvis.operators import cleaning
    rows = cleaning.valid_shows(layers.latest_show_records(spark, sf0001)).collect()
    parent = {r.id: r.id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = defaultdict(list)
    for r in rows:
        if r.external_id is not None and r.external_id.strip(" ") != "":
            groups[("ref", r.external_id)].append(r.id)
        if r.venue_id:
            title = re.sub(r"\s+", " ", r.title).strip(" ").lower()
            groups[("show", r.venue_id, r.date_start, title)].append(r.id)
    for ids in groups.values():
        for other in ids[1:]:
            union(ids[0], other)
    members = defaultdict(set)
    for i in parent:
        members[find(i)].add(i)
    want = {i: (min(members[find(i)]), len(members[find(i)])) for i in parent}
    got = {r.id: (r.cluster_id, r.cluster_size) for r in programme.show_duplicate_clusters(spark, sf0001).collect()}
    assert got == want
