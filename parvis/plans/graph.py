"""Graph jobs: build the property graph from Silver, report on it, merge it into a store."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parvis.functions.geo import WALK_RADIUS_M
from parvis.functions.text import strip_unicode, without_exponent
from parvis.operators import components, graph, merge, proximity
from parvis.plans import layers
from parvis.plans.programme import programme_days
from parvis.session import MissingInputError, cut_lineage, scratch_path
from parvis.sources import geojson, osm, storage, tables

EVENT_ON_DAY, EVENT_IN_CATEGORY = "EVENT_ON_DAY", "EVENT_IN_CATEGORY"


class Graph:
    """Typed node sets per label and the edge list (src, dst, type) of one build."""

    def __init__(self, nodes: dict[str, DataFrame], edges: DataFrame):
        self.nodes = nodes
        self.edges = edges

    def node_ids(self) -> DataFrame:
        out = None
        for df in self.nodes.values():
            part = df.select("label", "id")
            out = part if out is None else out.unionByName(part)
        return out

    def property_maps(self) -> DataFrame:
        out = None
        for df in self.nodes.values():
            part = graph.node_properties(df)
            out = part if out is None else out.unionByName(part)
        return out


def graph_of(silver: dict[str, DataFrame], radius_m: float = WALK_RADIUS_M) -> Graph:
    """The property graph of the five Silver tables."""
    pois = proximity.poi_union(silver["parkings"], silver["bike_stations"], silver["bus_stops"])
    pairs = proximity.venue_poi_pairs(silver["venues"], pois, radius_m)
    return Graph(graph.all_label_nodes(silver), graph.edges_from(silver["events"], pairs))


def build_graph(spark: SparkSession, data_dir: str, radius_m: float = WALK_RADIUS_M) -> Graph:
    return graph_of(layers.silver_tables(spark, data_dir), radius_m)


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph as one long table of node rows (label, id) and edge rows (type, src, dst)."""
    g = build_graph(spark, data_dir)
    return graph.graph_rows(g.nodes, g.edges)


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_counts(graph_build(spark, data_dir))


def node_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node's property map as sent to a graph store: no id, label or NULL values."""
    return build_graph(spark, data_dir).property_maps()


def dangling_edge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    g = build_graph(spark, data_dir)
    return graph.dangling_edges(g.node_ids(), g.edges)


def graph_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the whole graph, edges undirected, labelled by least node id."""
    g = build_graph(spark, data_dir)
    return graph.component_labels(g.node_ids(), g.edges, components.connected_components)


def id_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids naming more than one thing: element types behind one venue id, documents behind one
    parking id, labels behind one graph id."""
    candidates = osm.filter_venue_elements(layers.latest_osm_elements(spark, data_dir))
    name = strip_unicode(F.try_element_at("tags", F.lit("name")))
    venue_ids = candidates.where(name.isNotNull() & (F.length(name) > 0)).select(
        F.concat(F.lit("osm_"), F.col("element_id").cast("string")).alias("id"), "element_type")
    by_type = venue_ids.groupBy("id").agg(F.countDistinct("element_type").alias("n")).where("n > 1")
    parkings = geojson.normalize_parkings(layers.latest_parking_features(spark, data_dir))
    by_doc = parkings.groupBy("id").agg(F.countDistinct("source_file").alias("n")).where("n > 1")
    by_label = build_graph(spark, data_dir).node_ids().groupBy("id").agg(
        F.countDistinct("label").alias("n")).where("n > 1")
    return (
        by_type.select(F.lit("venue_element_type").alias("kind"), "id", "n")
        .unionByName(by_doc.select(F.lit("parking_document").alias("kind"), "id", "n"))
        .unionByName(by_label.select(F.lit("graph_label").alias("kind"), "id", "n"))
    )


# ---------------------------------------------------------------- graph datasets on disk

def write_graph(g: Graph, graph_dir: str) -> dict[str, int]:
    """Write the nine graph datasets as JSON (NULLs written out, empty ones too).

    Node datasets hold id, label and the label's properties; edge datasets hold
    ``from``, ``to`` and ``type``. Returns rows per dataset.
    """
    nodes = {graph.NODE_LABELS[label][0]: df for label, df in g.nodes.items()}
    edges = {dataset: g.edges.where(F.col("type") == edge_type) for edge_type, (dataset, _) in graph.EDGE_TYPES.items()}
    return write_datasets(nodes, edges, graph_dir)


def write_datasets(nodes: dict[str, DataFrame], edges: dict[str, DataFrame], graph_dir: str) -> dict[str, int]:
    """Write node datasets (id, label, properties) and edge datasets (src, dst, type) under their names; rows of each."""
    root = graph_dir.rstrip("/")
    written = {f"nodes_{name}": storage.write_json(df, f"{root}/nodes_{name}") for name, df in nodes.items()}
    for name, df in edges.items():
        rows = df.select(F.col("src").alias("from"), F.col("dst").alias("to"), "type")
        written[f"edges_{name}"] = storage.write_json(rows, f"{root}/edges_{name}")
    return written


def _dataset_lines(spark: SparkSession, graph_dir: str, kind: str) -> DataFrame:
    """value, dataset: every JSON line of the folder's ``kind_*`` datasets and the rest of its dataset's name."""
    try:
        lines = spark.read.text(f"{graph_dir.rstrip('/')}/{kind}_*")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"graph {kind}", f"no dataset under {graph_dir}") from exc
        raise
    return lines.select("value", F.regexp_extract("_metadata.file_path", f"/{kind}_([^/]+)/[^/]+$", 1).alias("dataset"))


def _label_of_dataset() -> Column:
    known = F.create_map(*[F.lit(x) for pair in graph.LABEL_BY_DATASET.items() for x in pair])
    return F.coalesce(known[F.col("dataset")], F.translate(F.initcap(F.translate("dataset", "_", " ")), " ", "_"))


def read_graph(spark: SparkSession, graph_dir: str) -> tuple[DataFrame, DataFrame]:
    """(node property maps, edges) of every ``nodes_*`` and ``edges_*`` dataset that the folder holds.

    A node's label comes from its dataset's name: known names have their label,
    others are put in title case. Its properties are whatever its row has beside
    ``id`` and ``label``. An edge's type comes from its own row.
    """
    lines = _dataset_lines(spark, graph_dir, "nodes").select(
        _label_of_dataset().alias("label"), F.from_json("value", "map<string,string>").alias("row"),
        F.try_variant_get(F.parse_json("value"), "$", "map<string,variant>").alias("typed"))
    # Only numbers written with an exponent are read as doubles here.
    text = F.transform_values("row", lambda k, v: F.when(
        F.schema_of_variant(F.col("typed")[k]) == "DOUBLE", without_exponent(v)).otherwise(v))
    props = F.map_filter(text, lambda k, v: ~k.isin("id", "label") & v.isNotNull())
    nodes = lines.select("label", F.col("row")["id"].alias("id"), props.alias("props"))
    edge = F.from_json("value", "`from` string, `to` string, type string")
    edges = _dataset_lines(spark, graph_dir, "edges").select(edge.alias("e")).select(
        F.col("e.from").alias("src"), F.col("e.to").alias("dst"), "e.type")
    return nodes, edges


# ---------------------------------------------------------------- graph store merge

NODE_STORE_SCHEMA = "label string, id string, props map<string,string>"
EDGE_STORE_SCHEMA = "src_label string, src string, type string, dst_label string, dst string"


def merge_node_maps(store: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new node store, per-row created/updated flags) of a property-wise merge on (label, id)."""
    s = store.select("label", "id", F.col("props").alias("_old"))
    joined = batch.join(s, ["label", "id"], "left")
    new, old = F.col("props"), F.col("_old")
    changed = F.exists(F.map_keys(new), lambda k: ~F.coalesce(old[k] == new[k], F.lit(False)))
    flags = joined.select(
        "label", "id", old.isNull().alias("created"), (old.isNotNull() & changed).alias("updated"))
    kept_old = F.map_filter(old, lambda k, v: ~F.map_contains_key(new, k))
    merged_batch = joined.select(
        "label", "id", F.when(old.isNull(), new).otherwise(F.map_concat(kept_old, new)).alias("props"))
    untouched = store.join(batch.select("label", "id"), ["label", "id"], "left_anti")
    return untouched.unionByName(merged_batch), flags


def load_graph(nodes: DataFrame, edges: DataFrame, node_store: DataFrame, edge_store: DataFrame):
    """Merge a graph batch into a store: (new nodes, new edges, per-label and per-type counts)."""
    new_nodes, flags = merge_node_maps(node_store, nodes)
    all_nodes = new_nodes.select("label", "id")
    new_edges, created, dangling = merge.merge_edges(edge_store, edges, all_nodes)
    node_counts = flags.groupBy("label").agg(
        F.count("*").alias("submitted"), F.count_if("created").alias("created"),
        F.count_if("updated").alias("updated"))
    edge_sub = edges.groupBy("type").agg(F.count("*").alias("submitted"))
    edge_new = created.groupBy("type").agg(F.count("*").alias("created"))
    edge_dang = dangling.groupBy("type").agg(F.count("*").alias("dangling"))
    spark = nodes.sparkSession
    labels = spark.createDataFrame([(x,) for x in graph.NODE_LABELS], "name string")
    types = spark.createDataFrame([(x,) for x in graph.EDGE_TYPES], "name string")
    # Labels and types beyond the known ones have rows of their own.
    node_rows = labels.join(node_counts.withColumnRenamed("label", "name"), "name", "full_outer").select(
        F.lit("node").alias("kind"), "name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["submitted", "created", "updated"]],
        F.lit(0).cast("bigint").alias("dangling"))
    edge_rows = (
        types.join(edge_sub.withColumnRenamed("type", "name"), "name", "full_outer")
        .join(edge_new.withColumnRenamed("type", "name"), "name", "left")
        .join(edge_dang.withColumnRenamed("type", "name"), "name", "left")
        .select(F.lit("edge").alias("kind"), "name",
                F.coalesce("submitted", F.lit(0)).cast("bigint").alias("submitted"),
                F.coalesce("created", F.lit(0)).cast("bigint").alias("created"),
                F.lit(0).cast("bigint").alias("updated"),
                F.coalesce("dangling", F.lit(0)).cast("bigint").alias("dangling"))
    )
    return new_nodes, new_edges, node_rows.unionByName(edge_rows)


def _empty_store(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return spark.createDataFrame([], NODE_STORE_SCHEMA), spark.createDataFrame([], EDGE_STORE_SCHEMA)


def graph_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of merging a fresh graph build, written once and read back, into an empty graph store."""
    g = build_graph(spark, data_dir)
    folder = scratch_path(spark, "graph")
    write_graph(Graph(g.nodes, cut_lineage(g.edges)), folder)
    _, _, counts = load_graph(*read_graph(spark, folder), *_empty_store(spark))
    return counts


def extended_datasets(shows: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """(nodes, edges): festival days and categories, and which shows they have, by dataset name."""
    runs = programme_days(shows).select("id", F.date_format("day", "yyyy-MM-dd").alias("day"))
    named = shows.where(F.col("category") != "").select("id", "category")
    node = lambda df, column, label: df.select(F.col(column).alias("id"), F.lit(label).alias("label")).distinct()
    edge = lambda df, column, kind: df.select(F.col("id").alias("src"), F.col(column).alias("dst"), F.lit(kind).alias("type"))
    return ({"days": node(runs, "day", "Days"), "categories": node(named, "category", "Categories")},
            {"event_on_day": edge(runs, "day", EVENT_ON_DAY), "event_in_category": edge(named, "category", EVENT_IN_CATEGORY)})


def run_extended_load(spark: SparkSession, data_dir: str, graph_dir: str, store_out: str) -> DataFrame:
    """Write the graph with its days and categories, and load every dataset of the folder into a new store.

    Returns the counts of the load. Datasets that others put into the folder are loaded too.
    """
    silver = {name: cut_lineage(df) for name, df in layers.silver_tables(spark, data_dir).items()}
    g = graph_of(silver)
    write_graph(Graph(g.nodes, cut_lineage(g.edges)), graph_dir)
    write_datasets(*extended_datasets(silver["events"]), graph_dir)
    return run_graph_load(spark, graph_dir, None, store_out)


def graph_extended_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days, categories and their edges as a graph store holds them after loading them with the whole graph."""
    store = scratch_path(spark, "graph-store")
    run_extended_load(spark, data_dir, scratch_path(spark, "graph"), store)
    null = F.lit(None).cast("string")
    nodes = tables.read_layer(spark, f"{store}/nodes", "graph nodes").where(F.col("label").isin("Days", "Categories"))
    edges = tables.read_layer(spark, f"{store}/edges", "graph edges").where(F.col("type").isin(EVENT_ON_DAY, EVENT_IN_CATEGORY))
    return nodes.select(F.lit("node").alias("kind"), "label", "id", null.alias("src"), null.alias("dst")).unionByName(
        edges.select(F.lit("edge").alias("kind"), F.col("type").alias("label"), null.alias("id"), "src", "dst").distinct())


def run_graph_load(spark: SparkSession, graph_dir: str, store_in: str | None, store_out: str) -> DataFrame:
    """Read written graph datasets, merge them into the store at ``store_in`` and write the
    merged store to the new location ``store_out``; returns the counts."""
    nodes, edges = read_graph(spark, graph_dir)
    if store_in:
        node_store = tables.read_layer(spark, f"{store_in.rstrip('/')}/nodes", "graph nodes")
        edge_store = tables.read_layer(spark, f"{store_in.rstrip('/')}/edges", "graph edges")
    else:
        node_store, edge_store = _empty_store(spark)
    new_nodes, new_edges, counts = load_graph(nodes, edges, node_store, edge_store)
    storage.write_layer(new_nodes, f"{store_out.rstrip('/')}/nodes")
    storage.write_layer(new_edges, f"{store_out.rstrip('/')}/edges")
    return counts
