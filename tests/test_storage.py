"""Sinks and readers: dated snapshots, layers with row counts, graph datasets, batch validation."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from parvis.operators import quality
from parvis.plans import graph as graph_jobs
from parvis.session import MissingInputError
from parvis.sources import storage, tables


def test_snapshot_rerun_replaces_only_its_day(spark, scratch):
    root = os.path.join(scratch, "bronze")
    schema = "id string, name string, snapshot_date date"
    day1, day2 = dt.date(2026, 7, 1), dt.date(2026, 7, 2)
    storage.write_snapshot(spark.createDataFrame([("a", "Théâtre", day1)], schema), f"{root}/venues")
    storage.write_snapshot(spark.createDataFrame([("b", None, day2)], schema), f"{root}/venues")
    n = storage.write_snapshot(spark.createDataFrame([("c", "Salle", day2), ("d", "É", day2)], schema), f"{root}/venues")
    assert n == 2
    latest = tables.read_latest_bronze(spark, root, "venues", "id string, name string")
    assert sorted((r.id, r.name) for r in latest.collect()) == [("c", "Salle"), ("d", "É")]
    everything = spark.read.json(f"{root}/venues")
    assert sorted(r.id for r in everything.collect()) == ["a", "c", "d"]
    with pytest.raises(MissingInputError) as err:
        tables.read_latest_bronze(spark, root, "events")
    assert err.value.source == "events"


def test_write_layer_counts_rows_and_keeps_nulls(spark, scratch):
    df = spark.createDataFrame([("a", None, ["x"]), ("b", 1.5, [])], "id string, v double, lines array<string>")
    path = os.path.join(scratch, "layer")
    assert storage.write_layer(df, path) == 2
    assert storage.write_layer(df.limit(0), path) == 0
    assert spark.read.parquet(path).count() == 0


def test_graph_datasets_round_trip(spark, scratch):
    node_schema = "id string, label string, name string, lat double"
    nodes = {"Venue": spark.createDataFrame([("v1", "Venue", "Salle", 43.9), ("v2", "Venue", None, None)], node_schema)}
    for label in ["Event", "Parking", "BikeStation", "BusStop"]:
        nodes[label] = spark.createDataFrame([], node_schema)
    edges = spark.createDataFrame([("e1", "v1", "EVENT_AT_VENUE")], "src string, dst string, type string")
    written = graph_jobs.write_graph(graph_jobs.Graph(nodes, edges), os.path.join(scratch, "g"))
    assert written["nodes_venues"] == 2 and written["nodes_events"] == 0 and written["edges_event_at_venue"] == 1
    assert set(written) == {"nodes_events", "nodes_venues", "nodes_parkings", "nodes_bike_stations", "nodes_bus_stops",
                            "edges_event_at_venue", "edges_venue_near_parking", "edges_venue_near_bike",
                            "edges_venue_near_bus"}
    raw = spark.read.text(os.path.join(scratch, "g", "nodes_venues")).collect()
    assert any('"name":null' in r.value for r in raw)
    props, back_edges = graph_jobs.read_graph(spark, os.path.join(scratch, "g"))
    got = {(r.label, r.id): r.props for r in props.collect()}
    assert got[("Venue", "v1")] == {"name": "Salle", "lat": "43.9"}
    assert got[("Venue", "v2")] == {}
    assert [tuple(r) for r in back_edges.collect()] == [("e1", "v1", "EVENT_AT_VENUE")]


def test_batch_validation(spark):
    # Made-up feed items for the test.
    good = spark.createDataFrame([('{"id": 1}',), ('{"id": 2}',)], "item string")
    bad = spark.createDataFrame([('{"id": 1}',), ('"oops"',), ("7",)], "item string")
    quality.validate_batch(good, "item", "events")
    with pytest.raises(MissingInputError):
        quality.validate_batch(bad, "item", "events")
    with pytest.raises(MissingInputError):
        quality.validate_batch(good.where(F.lit(False)), "item", "events")
