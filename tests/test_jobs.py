"""Job-level guarantees: incremental rebuilds, idempotent merges, round trips, stream resume."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from parvis.operators import history as history_ops
from parvis.plans import history, layers, pipeline


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silver_history_rebuilds_only_changed_snapshots(spark, data_root, folder, scratch):
    sf0001 = os.path.join(data_root, folder)
    root = os.path.join(scratch, "history")
    first = history.run_silver_history(spark, sf0001, root)
    assert len(first) == layers.show_records(spark, sf0001).select("snapshot_date").distinct().count()
    assert history.run_silver_history(spark, sf0001, root) == []
    written = spark.read.parquet(os.path.join(root, "shows"))
    assert _rows(written.select(*history.silver_history_build(spark, sf0001).columns)) == \
        _rows(history.silver_history_build(spark, sf0001))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_step_by_step_equals_closed_form(spark, data_root, folder, scratch):
    sf0001 = os.path.join(data_root, folder)
    final = history.run_replay_upsert(spark, sf0001, os.path.join(scratch, "replay"))
    stepwise = spark.read.parquet(final)
    closed = history.replay_snapshots_upsert(spark, sf0001)
    assert _rows(stepwise.select(*closed.columns)) == _rows(closed)


def test_versioned_venues_apply_extract_is_idempotent(spark):
    schema = "id string, name string, capacity int"
    hist = spark.createDataFrame([], "id string, valid_from date, valid_to date, is_current boolean, "
                                     "name string, capacity int")
    d1, d2, d3 = dt.date(2026, 6, 26), dt.date(2026, 7, 5), dt.date(2026, 7, 17)
    e1 = spark.createDataFrame([("a", "A", 1), ("b", "B", 2)], schema)
    e2 = spark.createDataFrame([("a", "A", 1), ("b", "B2", 2), ("c", "C", 3)], schema)
    e3 = spark.createDataFrame([("a", "A", 1), ("c", "C", 3)], schema)
    h = history_ops.apply_extract(hist, e1, "id", d1)
    h = history_ops.apply_extract(h, e2, "id", d2)
    h = history_ops.apply_extract(h, e3, "id", d3)
    again = history_ops.apply_extract(h, e3, "id", d3)
    assert _rows(h) == _rows(again)
    got = {(r.id, r.valid_from): (r.valid_to, r.is_current, r.name) for r in h.collect()}
    assert got == {("a", d1): (None, True, "A"), ("b", d1): (d2, False, "B"), ("b", d2): (d3, False, "B2"),
                   ("c", d2): (None, True, "C")}
    # The batch form over all three extracts gives the same versions.
    stacked = (e1.withColumn("snapshot_date", F.lit(d1)).unionByName(e2.withColumn("snapshot_date", F.lit(d2)))
               .unionByName(e3.withColumn("snapshot_date", F.lit(d3))))
    runs = history_ops.version_runs(stacked, "id")
    assert {(r.id, r.valid_from): (r.valid_to, r.is_current, r.name) for r in runs.collect()} == got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exports_read_back_as_silver(spark, data_root, folder, scratch):
    sf0001 = os.path.join(data_root, folder)
    root = os.path.join(scratch, "export")
    counts = {(r.table, r.format): r.rows for r in pipeline.run_export(spark, sf0001, root).collect()}
    for name in pipeline.EXPORT_TABLES:
        silver = layers.silver_tables(spark, sf0001)[name]
        back = spark.read.schema(silver.schema).json(os.path.join(root, "json", name))
        assert _rows(back) == _rows(silver)
        csv = spark.read.option("header", "true").csv(os.path.join(root, "csv", name))
        assert csv.columns == silver.columns and csv.count() == silver.count()
        assert counts[(name, "json")] == counts[(name, "csv")] == silver.count()


def test_change_feed_labels_and_empty_snapshot(spark):
    schema = "snapshot_date date, id string, v string"
    d1, d2, d3, d4 = (dt.date(2026, 7, i) for i in (1, 2, 3, 4))
    versions = spark.createDataFrame([
        (d1, "a", "x"), (d1, "b", "y"), (d1, "c", None),
        (d2, "a", "x"), (d2, "c", None), (d2, "d", "z"), (d2, "b", "y2"),
        (d4, "a", "x"),
    ], schema)
    # Snapshot d3 landed, but none of its rows survived cleaning.
    dates = spark.createDataFrame([(d,) for d in (d1, d2, d3, d4)], "snapshot_date date")
    got = {(r.snapshot_date, r.id): r.change
           for r in history_ops.change_feed(versions, ["id"], "withdrawn", dates=dates).collect()}
    assert got == {
        (d2, "a"): "unchanged", (d2, "b"): "changed", (d2, "c"): "unchanged", (d2, "d"): "new",
        (d3, "a"): "withdrawn", (d3, "b"): "withdrawn", (d3, "c"): "withdrawn", (d3, "d"): "withdrawn",
        (d4, "a"): "new",
    }


def test_venue_impact_flags_moves_access_and_removals(spark):
    venue_schema = "id string, lat double, lon double, pmr_accessible boolean"
    before = spark.createDataFrame([("v1", 43.94, 4.80, True), ("v2", 43.94, 4.81, False),
                                    ("v3", 43.95, 4.81, True), ("v4", 43.93, 4.80, None)], venue_schema)
    now = spark.createDataFrame([("v1", 43.94, 4.80, True), ("v2", 43.941, 4.81, True),
                                 ("v4", 43.93, 4.80, False)], venue_schema)
    shows = spark.createDataFrame([("s1", "A", "v1"), ("s2", "B", "v2"), ("s3", "C", "v3"), ("s4", "D", "v4"),
                                   ("s5", "E", "")], "id string, title string, venue_id string")
    got = {r.id: (r.change, r.moved_m is not None and r.moved_m > 100) for r in
           history_ops.venue_impact(before, now, shows).collect()}
    assert got == {"s2": ("moved_and_access_changed", True), "s3": ("removed", False),
                   "s4": ("access_changed", False)}
