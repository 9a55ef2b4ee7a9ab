"""The whole festival job: ingest, clean, transform, load — and exports of Silver.

``run_pipeline`` composes the phase jobs over one output root. Only ingest reads
the landed tables; every later phase reads what the one before wrote. The stores
are versioned by run date: a load merges its batch into the newest earlier
version and writes its own, so nothing stored is lost and rerunning any subset of
phases after a stop leaves the same tables and stores as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parvis.functions.geo import CITY_BOX, WALK_RADIUS_M
from parvis.operators import graph as graph_ops
from parvis.operators import proximity
from parvis.plans import graph, history, ingest, layers, silver
from parvis.session import MissingInputError, cut_lineage, scratch_path
from parvis.sources import storage, tables

PHASES = ["ingest", "clean", "transform", "load"]


def _roots(out_root: str) -> dict[str, str]:
    root = out_root.rstrip("/")
    return {"bronze": f"{root}/bronze", "silver": f"{root}/silver", "gold": f"{root}/gold", "graph": f"{root}/graph"}


def store_roots(out_root: str, day: dt.date) -> dict[str, str]:
    """Folders of the document and graph stores as a run date's load left them."""
    root = f"{out_root.rstrip('/')}/stores/{day}"
    return {"documents": f"{root}/documents", "graph": f"{root}/graph"}


def _earlier_load(spark: SparkSession, loads: str, day: dt.date) -> dt.date | None:
    """The newest run date before ``day`` whose load was completed."""
    try:
        done = tables.read_layer(spark, loads, "loads")
    except MissingInputError:
        return None
    return done.where(F.col("run_date") < F.lit(day)).agg(F.max("run_date")).first()[0]


def run_load(spark: SparkSession, out_root: str, day: dt.date) -> DataFrame:
    """Merge the written Silver tables and graph into the stores; returns (table, rows) of the load.

    The report is written last, under the run date, and marks the load as complete.
    """
    roots, new, loads = _roots(out_root), store_roots(out_root, day), f"{out_root.rstrip('/')}/loads"
    earlier = _earlier_load(spark, loads, day)
    old = store_roots(out_root, earlier) if earlier else {"documents": None, "graph": None}
    documents = history.run_document_load(spark, roots["silver"], old["documents"], new["documents"])
    merged = graph.run_graph_load(spark, roots["graph"], old["graph"], new["graph"])
    report = documents.select(F.concat(F.lit("documents."), "collection").alias("table"), F.col("total_after").alias("rows")).unionByName(
        merged.select(F.concat_ws(".", F.lit("graph"), "kind", "name").alias("table"), F.col("created").alias("rows")))
    storage.write_layer(report, f"{loads}/run_date={day}")
    return spark.read.parquet(f"{loads}/run_date={day}")


def run_pipeline(spark: SparkSession, data_dir: str, out_root: str, phases=PHASES, run_date=None,
                 box=CITY_BOX, radius_m: float = WALK_RADIUS_M) -> DataFrame:
    """Run the chosen phases in order; returns (phase, table, rows) for everything written.

    ``box`` bounds the city (south, north, west, east) and ``radius_m`` is how far visitors walk.
    """
    roots, day = _roots(out_root), ingest.as_run_date(run_date)
    written: list[tuple[str, str, int]] = []
    if "ingest" in phases:
        for name, n in ingest.run_ingest(spark, data_dir, roots["bronze"], day, box).items():
            written.append(("ingest", name, n))
    if "clean" in phases:
        for name, n in silver.run_clean(spark, roots["bronze"], roots["silver"], box).items():
            written.append(("clean", name, n))
        written.append(("clean", "events_rejects", silver.write_rejects(spark, roots["bronze"], roots["silver"])))
    if "transform" in phases:
        written.append(("transform", "events_enriched", silver.run_enrich(spark, roots["silver"], roots["gold"])))
        g = graph_from_silver(spark, roots["silver"], radius_m)
        for name, n in graph.write_graph(g, roots["graph"]).items():
            written.append(("transform", name, n))
    if "load" in phases:
        written += [("load", r["table"], r["rows"]) for r in run_load(spark, out_root, day).collect()]
    return spark.createDataFrame(written, "phase string, table string, rows bigint")


def graph_from_silver(spark: SparkSession, silver_root: str, radius_m: float = WALK_RADIUS_M) -> graph.Graph:
    """The property graph built from the written Silver tables; its edges are computed once."""
    root = silver_root.rstrip("/")
    s = {name: tables.read_layer(spark, f"{root}/{name}", name)
         for name in ["events", "venues", "parkings", "bike_stations", "bus_stops"]}
    pois = proximity.poi_union(s["parkings"], s["bike_stations"], s["bus_stops"])
    pairs = proximity.venue_poi_pairs(s["venues"], pois, radius_m)
    return graph.Graph(graph_ops.all_label_nodes(s), cut_lineage(graph_ops.edges_from(s["events"], pairs)))


def festival_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every phase over the landed tables, written under a fresh folder in the shared checkpoint area."""
    return run_pipeline(spark, data_dir, scratch_path(spark, "festival"))


def _table_rows(spark: SparkSession, out_root: str, day: dt.date) -> DataFrame:
    """Rows and a content fingerprint of every Silver, Gold and store table under a root."""
    roots, stores = _roots(out_root), store_roots(out_root, day)
    targets = {f"silver.{n}": f"{roots['silver']}/{n}" for n in
               ["events", "venues", "parkings", "bike_stations", "bus_stops", "events_rejects"]}
    targets["gold.events_enriched"] = f"{roots['gold']}/events_enriched"
    targets.update({f"documents.{n}": f"{stores['documents']}/{n}" for n in history.COLLECTION_KEYS})
    targets["graph_store.nodes"] = f"{stores['graph']}/nodes"
    targets["graph_store.edges"] = f"{stores['graph']}/edges"
    out = None
    for name, path in targets.items():
        df = spark.read.parquet(path)
        row_hash = F.xxhash64(*[F.to_json(F.struct(F.col(c))) for c in sorted(df.columns)])
        part = df.agg(F.count("*").alias("rows"), F.sum(row_hash.cast("decimal(38,0)")).alias("fingerprint")).select(
            F.lit(name).alias("table"), "rows", F.col("fingerprint").cast("string"))
        out = part if out is None else out.unionByName(part)
    return out


def phase_rerun_after_stop(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Check that rerunning chosen phases after a stop equals one uninterrupted run.

    One root gets all four phases in one go. Another gets ingest and clean,
    stops, and then reruns clean, transform and load. Per table: rows and a
    content fingerprint of both runs, and whether they agree.
    """
    day = ingest.as_run_date(run_date)
    whole = scratch_path(spark, "run-whole")
    resumed = scratch_path(spark, "run-resumed")
    run_pipeline(spark, data_dir, whole, PHASES, day)
    run_pipeline(spark, data_dir, resumed, ["ingest", "clean"], day)
    run_pipeline(spark, data_dir, resumed, ["clean", "transform", "load"], day)
    a = _table_rows(spark, whole, day).withColumnRenamed("rows", "rows_whole").withColumnRenamed("fingerprint", "fp_whole")
    b = _table_rows(spark, resumed, day).withColumnRenamed("rows", "rows_resumed").withColumnRenamed("fingerprint", "fp_resumed")
    return a.join(b, "table", "full_outer").select(
        "table", "rows_whole", "rows_resumed",
        (F.col("rows_whole").eqNullSafe(F.col("rows_resumed")) & F.col("fp_whole").eqNullSafe(F.col("fp_resumed")))
        .alias("same"))


# Silver tables exported for exchange, by export name.
EXPORT_TABLES = ["events", "venues", "parkings", "bike_stations", "bus_stops"]


def run_export(spark: SparkSession, data_dir: str, export_root: str) -> DataFrame:
    """Write every Silver table as JSON and as CSV with a header; returns rows written per file set."""
    root = export_root.rstrip("/")
    silver_tables = layers.silver_tables(spark, data_dir)
    written = []
    for name in EXPORT_TABLES:
        df = silver_tables[name]
        written.append((name, "json", storage.write_json(df, f"{root}/json/{name}")))
        written.append((name, "csv", storage.write_csv(df, f"{root}/csv/{name}")))
    return spark.createDataFrame(written, "table string, format string, rows bigint")


def export_json_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_export(spark, data_dir, scratch_path(spark, "export"))
