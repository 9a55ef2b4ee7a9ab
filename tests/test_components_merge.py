"""Connected components against union-find, and the idempotent keyed merges."""

from __future__ import annotations

import random

from parvis.operators import components, merge
from parvis.plans import graph as graph_jobs


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, 40)]          # a long chain
    edges += [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(50)]
    edges += [("n005", "missing"), ("n010", "n010")]                       # dangling and self edges
    got = components.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    ).collect()
    want = _union_find(nodes, edges)
    assert {r.node: (r.component, r.size) for r in got} == want


def test_upsert_replace_is_idempotent_and_counts(spark):
    schema = "id string, v string"
    target = spark.createDataFrame([("a", "1"), ("b", "2"), ("c", None)], schema)
    batch = spark.createDataFrame([("b", "2"), ("c", "3"), ("d", None), ("a", None)], schema)
    once = merge.upsert_replace(target, batch, ["id"])
    twice = merge.upsert_replace(once, batch, ["id"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert dict(once.collect()) == {"a": None, "b": "2", "c": "3", "d": None}
    c = merge.upsert_counts(target, batch, ["id"], "x").first()
    assert (c.inserted, c.modified, c.unchanged, c.total_after) == (1, 2, 1, 4)
    again = merge.upsert_counts(once, batch, ["id"], "x").first()
    assert (again.inserted, again.modified) == (0, 0)
    empty = spark.createDataFrame([], schema)
    assert sorted(merge.upsert_replace(target, empty, ["id"]).collect()) == sorted(target.collect())


def test_graph_store_merge_property_wise_and_edges(spark):
    node_schema = "label string, id string, props map<string,string>"
    store = spark.createDataFrame([("Venue", "v1", {"name": "Old", "lat": "43.9"})], node_schema)
    batch = spark.createDataFrame([
        ("Venue", "v1", {"name": "New"}),
        ("Event", "e1", {"title": "T"}),
        ("Parking", "v1", {"name": "Same id, other label"}),
    ], node_schema)
    edges = spark.createDataFrame([("e1", "v1", "EVENT_AT_VENUE"), ("e1", "nowhere", "EVENT_AT_VENUE")],
                                  "src string, dst string, type string")
    empty_edges = spark.createDataFrame([], graph_jobs.EDGE_STORE_SCHEMA)
    nodes, stored, counts = graph_jobs.load_graph(batch, edges, store, empty_edges)
    props = {(r.label, r.id): r.props for r in nodes.collect()}
    assert props[("Venue", "v1")] == {"name": "New", "lat": "43.9"}
    assert len(stored.collect()) == 2  # one edge per label pair of v1
    c = {(r.kind, r.name): r for r in counts.collect()}
    assert (c[("node", "Venue")].created, c[("node", "Venue")].updated) == (0, 1)
    assert c[("node", "Event")].created == 1
    assert (c[("edge", "EVENT_AT_VENUE")].submitted, c[("edge", "EVENT_AT_VENUE")].created,
            c[("edge", "EVENT_AT_VENUE")].dangling) == (2, 2, 1)
    nodes2, stored2, counts2 = graph_jobs.load_graph(batch, edges, nodes, stored)
    c2 = {(r.kind, r.name): r for r in counts2.collect()}
    assert all(r.created == 0 and r.updated == 0 for r in c2.values())


def test_merge_properties_keeps_stored_values_under_nulls(spark):
    schema = "label string, id string, title string, price double"
    store = spark.createDataFrame([("Event", "e1", "Old", 10.0), ("Event", "e2", "Keep", 5.0)], schema)
    batch = spark.createDataFrame([("Event", "e1", None, 12.0), ("Event", "e3", "New", None)], schema)
    merged = merge.merge_properties(store, batch, ["label", "id"])
    assert {r.id: (r.title, r.price) for r in merged.collect()} == {
        "e1": ("Old", 12.0), "e2": ("Keep", 5.0), "e3": ("New", None)}
    flags = {r.id: (r.created, r.updated) for r in merge.merge_property_counts(store, batch, ["label", "id"]).collect()}
    assert flags == {"e1": (False, True), "e3": (True, False)}
    again = merge.merge_properties(merged, batch, ["label", "id"])
    assert sorted(again.collect()) == sorted(merged.collect())
    unchanged = {r.id: r.updated for r in merge.merge_property_counts(merged, batch, ["label", "id"]).collect()}
    assert unchanged == {"e1": False, "e3": False}


def test_long_chains_are_one_component(spark):
    for length in (131, 2000):
        chain = ["a000"] + [f"n{length - i:05d}" for i in range(1, length)]
        got = components.connected_components(
            spark.createDataFrame([(n,) for n in chain], "node string"),
            spark.createDataFrame(list(zip(chain, chain[1:])), "src string, dst string"))
        assert [tuple(r) for r in got.groupBy("component", "size").count().collect()] == [("a000", length, length)]
