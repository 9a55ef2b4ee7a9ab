"""The report over all past days equals what running them one after the other leaves in the stores."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from parvis.plans import backfill


def _stored(spark, root, day):
    return {r.entity: (r.total_after, r.edges_after) for r in backfill.stored_after(spark, root, day).collect()}


def test_only_edges_of_moved_points_are_grouped(spark):
    days = [dt.date(2026, 7, d) for d in (1, 2, 3)]
    at = lambda schema, rows: spark.createDataFrame(rows, f"{schema}, lat double, lon double, run_date date")
    batches = {
        "venues": at("id string", [("v", 43.95, 4.8, d) for d in days]),
        "parkings": at("source_file string, id string", []),
        "bike_stations": at("id string", [("still", 43.95, 4.8, d) for d in days[1:]] + [("moved", 43.95, 4.8 + i / 10_000, d) for i, d in enumerate(days)]),
        "bus_stops": at("id string", []),
    }
    nodes = spark.createDataFrame([("v", days[0], "venues"), ("still", days[1], "bike_stations"), ("moved", days[0], "bike_stations")],
                                  "id string, since date, entity string")
    edges = backfill._near_edges(batches, nodes, 500.0)
    assert sorted((e.src, e.dst, e.type, e.run_date) for e in edges.collect()) == [
        ("v", "moved", "nearBikeStation", days[0]), ("v", "still", "nearBikeStation", days[1])]
