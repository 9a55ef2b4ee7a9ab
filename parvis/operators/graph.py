"""Property graph of shows, venues and nearby points, built from Silver tables.

Nodes are one per Silver row, edges are ``(src, dst, type)``. Proximity edges
are projected straight from the radius-join pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parvis.functions.text import without_exponent

# Node labels with the Silver table they come from and their properties, in order.
NODE_LABELS = {
    "Event": ("events", ["title", "category", "date_start", "date_end", "price_min", "price_max", "pmr_accessible"]),
    "Venue": ("venues", ["name", "address", "lat", "lon", "capacity", "pmr_accessible"]),
    "Parking": ("parkings", ["name", "lat", "lon", "capacity", "hourly_rate", "open_24h"]),
    "BikeStation": ("bike_stations", ["name", "lat", "lon", "available_bikes", "capacity"]),
    "BusStop": ("bus_stops", ["name", "lat", "lon", "lines", "pmr_accessible"]),
}

# Edge types with the dataset name they are written under and the point kind they link.
EDGE_TYPES = {
    "EVENT_AT_VENUE": ("event_at_venue", None),
    "VENUE_NEAR_PARKING": ("venue_near_parking", "parking"),
    "VENUE_NEAR_BIKE_STATION": ("venue_near_bike", "bike_station"),
    "VENUE_NEAR_BUS_STOP": ("venue_near_bus", "bus_stop"),
}

LABEL_BY_DATASET = {table: label for label, (table, _) in NODE_LABELS.items()}


def node_id(label: str) -> Column:
    """A node's id: the Silver id, or ``source_file:id`` for parkings."""
    if label == "Parking":
        return F.concat_ws(":", "source_file", "id")
    return F.col("id")


def label_nodes(label: str, silver: DataFrame) -> DataFrame:
    """Typed node rows of one label: id, label, then its properties (NULL kept)."""
    _, props = NODE_LABELS[label]
    cols = []
    for p in props:
        c = F.col(p)
        if label == "BusStop" and p == "lines":
            c = F.coalesce(c, F.array().cast("array<string>"))
        cols.append(c.alias(p))
    return silver.select(node_id(label).alias("id"), F.lit(label).alias("label"), *cols)


def all_label_nodes(silver: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {label: label_nodes(label, silver[table]) for label, (table, _) in NODE_LABELS.items()}


def edges_from(shows: DataFrame, pairs: DataFrame) -> DataFrame:
    """All edges: src, dst, type. Event edges need a non-empty venue_id; the venue need not exist."""
    at_venue = shows.where(F.col("venue_id").isNotNull() & (F.col("venue_id") != "")).select(
        F.col("id").alias("src"), F.col("venue_id").alias("dst"), F.lit("EVENT_AT_VENUE").alias("type"))
    kind_to_type = F.create_map(*[x for t, (_, k) in EDGE_TYPES.items() if k for x in (F.lit(k), F.lit(t))])
    near = pairs.select(F.col("venue_id").alias("src"), F.col("poi_id").alias("dst"),
                        kind_to_type[F.col("poi_kind")].alias("type"))
    return at_venue.unionByName(near)


def graph_rows(nodes: dict[str, DataFrame], edges: DataFrame) -> DataFrame:
    """One long table: kind 'node' rows (label, id) and kind 'edge' rows (label = type, src, dst)."""
    node_rows = None
    for label, df in nodes.items():
        part = df.select(F.lit("node").alias("kind"), F.lit(label).alias("label"), "id",
                         F.lit(None).cast("string").alias("src"), F.lit(None).cast("string").alias("dst"))
        node_rows = part if node_rows is None else node_rows.unionByName(part)
    edge_rows = edges.select(F.lit("edge").alias("kind"), F.col("type").alias("label"),
                             F.lit(None).cast("string").alias("id"), "src", "dst")
    return node_rows.unionByName(edge_rows)


def graph_counts(graph: DataFrame) -> DataFrame:
    """Nodes per label and edges per type, zero rows included, plus an 'all' total per kind.

    Zero-weight rows for every known label and type join the graph rows, so one
    rollup pass yields every name and both totals, empty ones included.
    """
    names = [("node", label) for label in NODE_LABELS] + [("edge", t) for t in EDGE_TYPES]
    every = graph.sparkSession.createDataFrame(names, "kind string, name string").withColumn("w", F.lit(0))
    weighted = graph.select("kind", F.col("label").alias("name"), F.lit(1).alias("w")).unionByName(every)
    rolled = weighted.rollup("kind", "name").agg(F.sum("w").alias("n"), F.grouping_id().alias("_g"))
    return rolled.where(F.col("_g") < 3).select(
        "kind", F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("name")).alias("name"),
        F.col("n").cast("bigint"))


def property_text(c: Column, dtype: str) -> Column:
    """A property value as text: ISO dates, true/false, decimal ints, shortest doubles, JSON lists."""
    if dtype.startswith("array") or dtype.startswith("map") or dtype.startswith("struct"):
        return F.to_json(c)
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if dtype in ("double", "float"):
        return without_exponent(c.cast("string"))
    return c.cast("string")


def node_properties(nodes: DataFrame) -> DataFrame:
    """label, id, props: property name → text, NULL properties left out."""
    fields = [f for f in nodes.schema.fields if f.name not in ("id", "label")]
    entries = F.array(*[F.struct(F.lit(f.name).alias("k"), property_text(F.col(f.name), f.dataType.simpleString()).alias("v"))
                        for f in fields])
    kept = F.filter(entries, lambda e: e["v"].isNotNull())
    return nodes.select("label", "id", F.map_from_entries(kept).alias("props"))


def dangling_edges(node_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose src or dst equals no node id under any label: type, src, dst, missing."""
    ids = node_ids.select(F.col("id").alias("_id"), F.lit(True).alias("_hit")).distinct()
    s = ids.select(F.col("_id").alias("src"), F.col("_hit").alias("_src_ok"))
    d = ids.select(F.col("_id").alias("dst"), F.col("_hit").alias("_dst_ok"))
    checked = edges.join(s, "src", "left").join(d, "dst", "left")
    missing = (
        F.when(F.col("_src_ok").isNull() & F.col("_dst_ok").isNull(), F.lit("both"))
        .when(F.col("_src_ok").isNull(), F.lit("src"))
        .when(F.col("_dst_ok").isNull(), F.lit("dst"))
    )
    return checked.select("type", "src", "dst", missing.alias("missing")).where(F.col("missing").isNotNull())


def component_labels(nodes: DataFrame, edges: DataFrame, components_fn) -> DataFrame:
    """Connected components of (label, id) nodes; an edge links all nodes sharing its end ids.

    Components are found over ids; a node whose id touches no live edge is its
    own component of size 1, even when another label shares the id.
    """
    ids = nodes.select(F.col("id").alias("node")).distinct()
    edges = edges.select("src", "dst").join(ids.withColumnRenamed("node", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("node", "dst"), "dst", "left_semi")
    by_id = components_fn(ids, edges)
    live = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    linked = by_id.join(live.distinct(), "node", "left_semi").select("node", "component")
    labelled = nodes.select("label", F.col("id").alias("node")).join(linked, "node", "left")
    sizes = labelled.where(F.col("component").isNotNull()).groupBy("component").agg(F.count("*").alias("size"))
    return labelled.join(sizes, "component", "left").select(
        "label", F.col("node").alias("id"),
        F.coalesce("component", "node").alias("component"),
        F.coalesce("size", F.lit(1)).cast("bigint").alias("size"),
    )
