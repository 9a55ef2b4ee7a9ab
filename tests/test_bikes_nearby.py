"""In a dense city the bikes near each venue are added up without a row for every end and station nearby."""

from __future__ import annotations

import datetime as dt
import random

from parvis.plans import transport
from test_visits import metres


def test_many_stations_near_many_venues(spark, monkeypatch):
    r = random.Random(5)
    place = lambda: (43.94 + r.uniform(-0.004, 0.004), 4.81 + r.uniform(-0.004, 0.004))
    venues = [(f"v{i}", *place()) for i in range(40)]
    stations = [(i, *place()) for i in range(50)]
    first = dt.date(2026, 7, 3)
    shows = [(first + dt.timedelta(r.randrange(20)), f"s{i}", f"v{i % 40}", r.randrange(600, 1600)) for i in range(800)]
    midnight = dt.datetime.combine(first, dt.time())
    # Some stations fall silent weeks before the last shows, others start late.
    readings = [(n, midnight + dt.timedelta(minutes=r.randrange(n * 300, n * 300 + 9000)), r.randrange(3)) for n in range(50) for _ in range(12)]
    written, cut = [], transport.cut_lineage
    monkeypatch.setattr(transport, "cut_lineage", lambda df: written.append(df.count()) or cut(df))
    got = transport.bikes_at_ends(
        spark.createDataFrame(shows, "day date, id string, venue_id string, end int"), spark.createDataFrame(venues, "id string, lat double, lon double"),
        spark.createDataFrame(stations, "number long, lat double, lon double"),
        spark.createDataFrame([(n, t, t, b) for n, t, b in readings], "number long, last_update timestamp_ntz, fetched_at timestamp_ntz, available_bikes long"))
    want = {}
    for day, show, venue, end in shows:
        at, here = dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=end), venues[int(venue[1:])][1:]
        near = [s[0] for s in stations if metres(here, s[1:]) <= 500]
        last = [max(seen) for n in near if (seen := [(t, -b) for m, t, b in readings if m == n and t <= at])]
        want[show] = (at, len(last), sum(b == 0 for _, b in last), -sum(b for _, b in last), min((t for t, _ in last), default=None))
    assert {x.show_id: tuple(x)[3:] for x in got.collect()} == want
    assert max(written) <= len(shows) + len(readings)
