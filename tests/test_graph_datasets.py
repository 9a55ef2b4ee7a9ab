"""Graph folders are loaded whole, whatever their datasets are called."""

from __future__ import annotations

import os

import pytest

from parvis.plans import graph, layers, programme
from parvis.session import MissingInputError


def test_datasets_of_any_name_are_loaded(spark, scratch):
    stops = spark.createDataFrame([("l1", "x", "Line 1E5", 1e-7, 12345678.5, [1, 2]), ("l2", "x", None, 2.0, None, [])],
                                  "id string, label string, name string, low double, high double, stops array<int>")
    plain = spark.createDataFrame([("2026-07-05", "Days")], "id string, label string")
    links = spark.createDataFrame([("l1", "2026-07-05", "RUNS_ON"), ("l1", "gone", "RUNS_ON")], "src string, dst string, type string")
    graph.write_datasets({"bus_lines": stops, "days": plain, "empty": plain.limit(0)}, {"line_on_day": links, "none": links.limit(0)}, scratch)
    counts = graph.run_graph_load(spark, scratch, None, os.path.join(scratch, "store"))
    nodes = {(r.label, r.id): r.props for r in spark.read.parquet(os.path.join(scratch, "store/nodes")).collect()}
    assert nodes == {("Bus_Lines", "l1"): {"name": "Line 1E5", "low": "0.0000001", "high": "12345678.5", "stops": "[1,2]"},
                     ("Bus_Lines", "l2"): {"low": "2.0", "stops": "[]"}, ("Days", "2026-07-05"): {}}
    assert [tuple(r) for r in spark.read.parquet(os.path.join(scratch, "store/edges")).collect()] == [
        ("Bus_Lines", "l1", "RUNS_ON", "Days", "2026-07-05")]
    assert {tuple(r)[1:] for r in counts.collect() if r.submitted} == {
        ("Bus_Lines", 2, 2, 0, 0), ("Days", 1, 1, 0, 0), ("RUNS_ON", 2, 1, 0, 1)}


def test_a_folder_without_datasets_is_an_error(spark, scratch):
    with pytest.raises(MissingInputError):
        graph.read_graph(spark, scratch)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_days_and_categories_join_the_graph(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    got = {tuple(r) for r in graph.graph_extended_load(spark, data).collect()}
    days = [(str(r.day), r.id) for r in programme.daily_programme(spark, data).collect()]
    categories = [(r.category, r.id) for r in layers.silver_shows(spark, data).collect() if r.category]
    want = {("node", "Days", d, None, None) for d, _ in days} | {("node", "Categories", c, None, None) for c, _ in categories}
    want |= {("edge", "EVENT_ON_DAY", None, i, d) for d, i in days} | {("edge", "EVENT_IN_CATEGORY", None, i, c) for c, i in categories}
    assert got == want
