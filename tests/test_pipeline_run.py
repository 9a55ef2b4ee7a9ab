"""The whole job: each phase starts from what the one before wrote, and stores keep what they hold."""

from __future__ import annotations

import os

from parvis.plans import pipeline


def _ids(spark, path):
    return {r[0] for r in spark.read.parquet(path).select("id").collect()}


def test_resumed_run_equals_uninterrupted_run(spark, data_root):
    compared = pipeline.phase_rerun_after_stop(spark, os.path.join(data_root, "odd"), "2026-07-10").collect()
    assert compared and all(r.same for r in compared)
    assert {r.table: r.rows_whole for r in compared}["silver.events"] > 0


def test_city_box_and_radius_are_settings_of_the_run(spark, sf0001, scratch):
    pipeline.run_pipeline(spark, sf0001, scratch, ["ingest"], "2026-07-10")
    rows = pipeline.run_pipeline(spark, sf0001, scratch, ["clean", "transform"], "2026-07-10",
                                 box=(43.94, 43.96, 4.80, 4.82), radius_m=0.0)
    written = {(r.phase, r.table): r.rows for r in rows.collect()}
    venues = spark.read.parquet(os.path.join(scratch, "silver", "venues"))
    assert venues.count() == venues.where("lat BETWEEN 43.94 AND 43.96 AND lon BETWEEN 4.80 AND 4.82").count() > 0
    assert sum(n for (phase, table), n in written.items() if table.startswith("edges_") and "event" not in table) == 0
