"""Only sound listings reach visitors."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from parvis.operators import cleaning
from parvis.plans import layers, publish, quality
from parvis.sources import storage


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_shows_are_the_last_sound_versions(spark, data_root, folder, scratch):
    path = os.path.join(data_root, folder)
    rules = quality.silver_rules()["shows"]
    keeps = [rule.alias(f"_{name}") for name, rule in rules.items()]
    venues = {v.id for v in layers.silver_venues(spark, path).collect()}
    records = layers.show_records(spark, path)
    newest = max(r[0] for r in records.select("snapshot_date").distinct().collect())
    versions = defaultdict(lambda: defaultdict(list))
    for r in cleaning.valid_shows(records, ["snapshot_date"]).select("*", *keeps).collect():
        row = r.asDict()
        sound = all(row.pop(f"_{name}") for name in rules) and r.venue_id in venues
        versions[r.id][row.pop("snapshot_date")].append((row, sound))
    want = {}
    for i, days in versions.items():
        good = [d for d, rows in days.items() if all(s and row == rows[0][0] for row, s in rows)]
        if newest in days and good:
            want[i] = {"version_date": max(good), "is_current": max(good) == newest} | days[max(good)][0][0]
    got = publish.programme_publish(spark, path)
    assert want and {r.id: r.asDict() for r in got.collect()} == want

    for _ in range(2):  # publishing again changes nothing
        publish.run_publish(spark, path, scratch)
        assert {r.id: r.asDict() for r in storage.read_published(spark, f"{scratch}/programme").collect()} == want
    held = {r.id: r for r in storage.read_published(spark, f"{scratch}/held_back").collect()}
    assert set(held) == {i for i, days in versions.items() if newest in days and not want.get(i, {}).get("is_current")}
    assert all(r.failures for r in held.values())


def test_reasons_of_a_faulty_listing(spark):
    day = dt.date(2026, 7, 8)
    row = {"id": "a", "title": "Nuit", "category": "Danse", "venue_id": "v", "date_start": "2026-07-10", "date_end": "2026-07-11",
           "time_start": "20:00", "duration_minutes": "60", "price_min": "5", "price_max": "9", "remaining_seats": "3", "snapshot_date": day}
    rows = [row, row | {"id": "b"}, row | {"id": "b", "remaining_seats": "4"}, row | {"id": "c", "venue_id": "x", "duration_minutes": "0"}]
    schema = layers.BRONZE_SCHEMAS[layers.SHOWS_SOURCE] + ", snapshot_date date"
    names = [part.split()[0] for part in schema.split(", ")]
    records = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)
    got = {r.id: r.failures for r in publish.show_versions(records, spark.createDataFrame([("v",)], "id string")).collect()}
    assert got == {"a": [], "b": ["rows_disagree"], "c": ["duration_positive", "venue_unknown"]}
