"""Transport jobs equal making each choice, or asking each station, one by one."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from parvis.operators import cleaning, greedy
from parvis.plans import layers, transport, visits
from parvis.sources import bikes, geojson, tables
from test_visits import metres

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _transfers(places):
    balance = {p[0]: p[3] for p in places}
    at = {p[0]: p[1:3] for p in places}
    pairs = sorted((round(metres(at[f], at[t]), 6), f, t) for f in at for t in at if balance[f] > 0 > balance[t])
    out = {}
    for d, f, t in pairs:
        if n := min(max(balance[f], 0), max(-balance[t], 0)):
            out[f, t] = n
            balance[f] -= n
            balance[t] += n
    return out


@pytest.mark.parametrize("seed,spread", [(1, 0.02), (3, 60)])
def test_transfers_equal_one_by_one(spark, seed, spread):
    r = random.Random(seed)
    places = [(f"s{i:02d}", 43.9 + r.random() * spread, 4.8 + r.random() * spread, r.randint(-9, 9)) for i in range(24)]
    places += [(f"t{i}", *places[i][1:3], r.choice([-5, 5])) for i in range(6)]  # several at one place
    df = spark.createDataFrame(places + [("lost", None, 4.8, 50)], "id string, lat double, lon double, balance int")
    got = {(m.from_id, m.to_id): m.amount for m in greedy.nearest_transfers(df).collect()}
    assert got == _transfers(places)


def test_nothing_to_transfer(spark):
    schema = "id string, lat double, lon double, balance int"
    assert greedy.nearest_transfers(spark.createDataFrame([], schema)).count() == 0
    assert greedy.nearest_transfers(spark.createDataFrame([("a", 1.0, 1.0, 3), ("b", 1.0, 1.0, 0)], schema)).count() == 0


def test_rebalancing_plan_on_all_stations(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    stations = [(s.id, s.lat, s.lon, s.available_bikes - s.capacity // 2) for s in layers.silver_bike_stations(spark, folder).collect()]
    got = transport.bike_rebalancing_plan(spark, folder).collect()
    assert got and {(m.from_id, m.to_id): m.bikes for m in got} == _transfers(stations)


def _cover(links):
    items, weight, out, served = defaultdict(set), {}, [], 0
    for choice, item, w in links:
        items[choice].add(item)
        weight[item] = w
    while True:
        gain, choice = min(((-sum(weight[i] for i in own), c) for c, own in items.items()), default=(0, None))
        if not gain:
            return out
        served -= gain
        out.append((len(out) + 1, choice, -gain, served))
        done = set(items[choice])
        for own in items.values():
            own -= done


@pytest.mark.parametrize("seed", [1])
def test_cover_equals_one_by_one(spark, seed):
    r = random.Random(seed)
    weight = {f"v{i}": r.randint(0, 4) for i in range(40)}
    links = sorted({(f"b{r.randrange(25)}", i) for i in weight for _ in range(r.randint(1, 5))})
    rows = [(c, i, weight[i]) for c, i in links]
    got = greedy.greatest_cover(spark.createDataFrame(rows, "choice string, item string, weight int")).collect()
    assert sorted(map(tuple, got)) == _cover(rows)


def test_shuttles_serve_every_show_near_a_stop(spark, sf001):
    got = transport.shuttle_stop_plan(spark, sf001).orderBy("rank").collect()
    stops = layers.silver_bus_stops(spark, sf001).collect()
    at = {v.id: (v.lat, v.lon) for v in layers.silver_venues(spark, sf001).collect()}
    near = {v for v, p in at.items() if any(metres(p, (s.lat, s.lon)) <= 500 for s in stops)}
    assert got[-1].served_shows == sum(s.venue_id in near for s in layers.silver_shows(spark, sf001).collect()) > 0
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("folder", FOLDERS)
def test_bikes_after_show_equal_asking_each_station(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    shows, venues = visits.located_performances(spark, path)
    readings = layers.bike_readings(spark, path)
    stations = cleaning.clean_bike_stations(bikes.normalize_bike_stations(bikes.latest_readings(readings), ("number",)), ["number"]).collect()
    near = {v.id: [s.number for s in stations if metres((v.lat, v.lon), (s.lat, s.lon)) <= 500] for v in venues.collect()}
    states = defaultdict(list)
    for r in readings.collect():
        if None not in (r.number, r.last_update, r.available_bikes):
            states[r.number].append((r.last_update, r.fetched_at, -r.available_bikes))
    want, known = {}, {}
    for s in shows.collect():
        end = dt.datetime.combine(s.day, dt.time()) + dt.timedelta(minutes=s.end)
        if (s.venue_id, end) not in known:
            last = [max(seen) for n in near[s.venue_id] if (seen := [x for x in states[n] if x[0] <= end])]
            known[s.venue_id, end] = (end, len(last), sum(x[2] == 0 for x in last), -sum(x[2] for x in last), min((x[0] for x in last), default=None))
        want[s.day, s.id] = (s.venue_id, *known[s.venue_id, end])
    got = transport.bikes_after_show(spark, path).collect()
    assert len(got) == len(want) and {(r.day, r.show_id): tuple(r)[2:] for r in got} == want


@pytest.mark.parametrize("folder", [*FOLDERS, "sf0.1"])
def test_lasting_parkings_equal_comparing_all(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    records = [r for r in geojson.normalize_parkings(tables.read_table(spark, path, tables.PARKING_FEATURES), ("snapshot_date",)).collect()
               if r.name.strip() and None not in (r.lat, r.lon)]
    name = lambda r: " ".join(r.name.split()).lower()
    group = list(range(len(records)))
    for i, a in enumerate(records):
        for j, b in enumerate(records[:i]):
            if name(a) == name(b) and metres((a.lat, a.lon), (b.lat, b.lon)) <= 50:
                group = [group[j] if g == group[i] else g for g in group]
    want = {}
    for r, g in zip(records, group):
        own = [x for x, h in zip(records, group) if h == g]
        first, last = min(x.snapshot_date for x in own), max(x.snapshot_date for x in own)
        want[r.source_file, r.id] = (min(f"{x.source_file}:{x.id}" for x in own if x.snapshot_date == first), first, last)
    got = transport.parking_lasting_ids(spark, path).collect()
    assert want and {(r.source_file, r.id): tuple(r)[2:] for r in got} == want


def test_car_parks_join_through_steps_and_keep_apart_by_name(spark):
    day, step = dt.date(2026, 7, 1), 0.0004  # about 44 metres
    rows = [("b", "1", day, " Gare  Sud ", 43.9, 4.8), ("a", "1", day + dt.timedelta(1), "gare sud", 43.9 + step, 4.8),
            ("a", "2", day, "GARE SUD", 43.9 + 2 * step, 4.8), ("a", "3", day, "Gare Nord", 43.9, 4.8), ("a", "4", day, "Gare Sud", 43.95, 4.8),
            ("a", "5", day, " ", 43.9, 4.8), ("a", "6", day, "Gare Sud", None, 4.8)]
    df = spark.createDataFrame(rows, "source_file string, id string, snapshot_date date, name string, lat double, lon double")
    got = {(r.source_file, r.id): r.parking_id for r in transport.lasting_parkings(df).collect()}
    assert got == {("b", "1"): "a:2", ("a", "1"): "a:2", ("a", "2"): "a:2", ("a", "3"): "a:3", ("a", "4"): "a:4"}
