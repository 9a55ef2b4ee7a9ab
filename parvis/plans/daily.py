"""Each day's newly landed show records, merged into lasting stores in place.

The document store keeps a show's newest version, the graph store its node and the
edge to its venue. A record replaces what is stored unless that comes from a later
snapshot. ``show_store_daily_merge`` reports all loads without running them: what a
load leaves of a show follows from the show's records alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parvis.operators import cleaning
from parvis.operators import graph as graph_ops
from parvis.plans import layers
from parvis.plans.graph import EDGE_STORE_SCHEMA, NODE_STORE_SCHEMA, merge_node_maps
from parvis.session import cut_lineage
from parvis.sources.buckets import BUCKETS, merge_buckets, read_buckets

DOCUMENT_SCHEMA = ("id string, snapshot_date date, external_id string, title string, category string, venue_id string, date_start date, "
                   "date_end date, time_start string, duration_minutes int, price_min double, price_max double, remaining_seats int, "
                   "language string, pmr_accessible boolean, surtitled boolean")
AT_VENUE = "EVENT_AT_VENUE"


def _newest(records: DataFrame) -> DataFrame:
    """One row per load_date and id: the valid record of the greatest snapshot_date, then landing time. ``n`` counts them all."""
    valid = cleaning.valid_shows(records, ["snapshot_date", "ingested_at"]).withColumn("load_date", F.to_date("ingested_at"))
    rest = [c for c in cleaning.SHOW_COLUMNS if c != "id"]
    picked = valid.groupBy("load_date", "id").agg(
        F.max(F.struct("snapshot_date", "ingested_at", *rest)).alias("r"), F.count("*").alias("n"))
    return picked.select("load_date", "id", "r.snapshot_date", *[f"r.{c}" for c in rest], "n")


def show_store_daily_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: records, shows inserted, replaced and ignored, and what the stores hold afterwards."""
    loads = _newest(layers.show_records(spark, data_dir)).select("load_date", "id", "snapshot_date", "venue_id", "n")
    by_load = Window.partitionBy("id").orderBy("load_date")  # one row per load
    stored = F.max("snapshot_date").over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    judged = cut_lineage(loads.withColumn("stored", stored).withColumn("what", F.when(F.col("stored").isNull(), "inserted").when(
        F.col("snapshot_date") >= F.col("stored"), "replaced").otherwise("ignored")))
    taken = judged.where("what != 'ignored'")
    counts = judged.groupBy("load_date").agg(
        F.sum("n").alias("batch_rows"), *[F.count_if(F.col("what") == w).alias(w) for w in ("inserted", "replaced", "ignored")],
        F.max("snapshot_date").alias("newest"))
    venues = cleaning.venue_positions(layers.bronze_venues(spark, data_dir)).select(F.col("id").alias("venue_id"))
    edges = taken.join(venues, "venue_id", "left_semi").groupBy("id", "venue_id").agg(F.min("load_date").alias("load_date")).groupBy(
        "load_date").agg(F.count("*").alias("edges"))
    # Documents that enter and leave each snapshot's number with a load; from here on one row per load and snapshot.
    moves = taken.select("load_date", F.explode(F.array(
        F.struct("snapshot_date", F.lit(1).alias("n")), F.struct(F.col("stored").alias("snapshot_date"), F.lit(-1).alias("n")))).alias("m")).where(
        "m.snapshot_date IS NOT NULL").groupBy(F.col("m.snapshot_date").alias("newest"), F.col("load_date").alias("moved")).agg(F.sum("m.n").alias("docs"))
    so_far = Window.orderBy("load_date")
    totals = counts.join(edges, "load_date", "left").select(
        "load_date", "batch_rows", "inserted", "replaced", "ignored", F.sum("inserted").over(so_far).alias("total_after"),
        F.max("newest").over(so_far).alias("newest"), F.coalesce(F.sum("edges").over(so_far), F.lit(0)).alias("edges_after"))
    current = totals.select("load_date", "newest").join(moves, "newest").where("moved <= load_date").groupBy("load_date").agg(
        F.sum("docs").alias("current_after"))
    return totals.join(current, "load_date").select(
        "load_date", "batch_rows", "inserted", "replaced", "ignored", "total_after", "current_after", "edges_after")


def start_stores(spark: SparkSession, data_dir: str, root: str, buckets: int = BUCKETS) -> None:
    """Put the current venues into the graph store under ``root``."""
    nodes = cut_lineage(graph_ops.node_properties(graph_ops.label_nodes("Venue", layers.silver_venues(spark, data_dir))))
    merge_buckets(f"{root}/nodes", nodes, ["label", "id"], lambda old, new: merge_node_maps(old, new)[0], NODE_STORE_SCHEMA, buckets)


def _keep_newest(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stored and new documents, one per id: the new one unless the stored one is of a later snapshot."""
    both = old.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    return both.groupBy("id").agg(F.max_by(F.struct(*old.columns), F.struct("snapshot_date", "new")).alias("r")).select("r.*")


def run_daily_merge(spark: SparkSession, data_dir: str, root: str, day: dt.date, buckets: int = BUCKETS) -> dict[str, list[int]]:
    """Merge the records that landed on ``day`` into the stores under ``root``; returns the buckets rewritten in each.

    A load that stopped can be repeated, and so can the newest one: what it finds
    stored of its own records is replaced by the same.
    """
    landed = layers.show_records(spark, data_dir).where(F.to_date("ingested_at") == F.lit(day))
    batch = cut_lineage(_newest(landed).drop("load_date", "n"))
    stored = read_buckets(spark, f"{root}/documents", DOCUMENT_SCHEMA).select("id", F.col("snapshot_date").alias("stored"))
    taken = cut_lineage(batch.join(stored, "id", "left").where("stored IS NULL OR snapshot_date >= stored").drop("stored"))
    documents = merge_buckets(f"{root}/documents", taken.select(*[c.split()[0] for c in DOCUMENT_SCHEMA.split(", ")]), ["id"],
                              _keep_newest, DOCUMENT_SCHEMA, buckets)
    nodes = merge_buckets(f"{root}/nodes", cut_lineage(graph_ops.node_properties(graph_ops.label_nodes("Event", taken))), ["label", "id"],
                          lambda old, new: merge_node_maps(old, new)[0], NODE_STORE_SCHEMA, buckets)
    venues = read_buckets(spark, f"{root}/nodes", NODE_STORE_SCHEMA).where("label = 'Venue'").select(F.col("id").alias("dst"))
    edges = taken.select(F.lit("Event").alias("src_label"), F.col("id").alias("src"), F.lit(AT_VENUE).alias("type"),
                         F.lit("Venue").alias("dst_label"), F.col("venue_id").alias("dst")).join(venues, "dst", "left_semi")
    linked = merge_buckets(f"{root}/edges", cut_lineage(edges), ["src"], lambda old, new: old.unionByName(new).distinct(), EDGE_STORE_SCHEMA, buckets)
    return {"documents": documents, "nodes": nodes, "edges": linked}
