"""Jobs over the whole snapshot history: change feeds, versioned venues, replays, serving loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parvis.operators import cleaning, history, merge
from parvis.plans import layers
from parvis.sources import osm, storage, tables


def silver_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver shows of every daily snapshot, each cleaned alone: one row per (snapshot_date, id)."""
    return cleaning.clean_shows(layers.show_records(spark, data_dir), keep=["snapshot_date"])


def venues_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver venues of every map extract, each cleaned alone: one row per (snapshot_date, id)."""
    bronze = osm.ingest_venues(layers.osm_elements(spark, data_dir), keep=("snapshot_date",))
    return cleaning.clean_venues(bronze, keep=["snapshot_date"])


def silver_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_by_snapshot(spark, data_dir)


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot after the first: new, changed, unchanged and withdrawn shows."""
    dates = layers.show_records(spark, data_dir).select("snapshot_date")
    return history.change_feed(silver_by_snapshot(spark, data_dir), ["id"], "withdrawn", dates=dates)


def venue_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per map extract after the first: venues opened, removed, changed or unchanged."""
    dates = layers.osm_elements(spark, data_dir).select("snapshot_date")
    return history.change_feed(venues_by_extract(spark, data_dir), ["id"], "removed", dates=dates)


def venue_history_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned venue dimension over the map extracts, with validity dates."""
    dates = layers.osm_elements(spark, data_dir).select("snapshot_date")
    runs = history.version_runs(venues_by_extract(spark, data_dir), "id", dates=dates)
    return runs.select("id", "valid_from", "valid_to", "is_current",
                       *[c for c in cleaning.VENUE_COLUMNS if c != "id"])


def replay_snapshots_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving collection after upserting every snapshot in date order, whole row per id.

    Replaying whole-row upserts in date order leaves each id with its row from
    the latest snapshot that held it, which one grouped pick computes directly.
    """
    silver = silver_by_snapshot(spark, data_dir)
    rest = [c for c in cleaning.SHOW_COLUMNS if c != "id"]
    latest = silver.groupBy("id").agg(F.max_by(F.struct(*rest), "snapshot_date").alias("_r"),
                                      F.max("snapshot_date").alias("last_snapshot_date"))
    return latest.select("id", *[F.col(f"_r.{c}").alias(c) for c in rest], "last_snapshot_date")


# Event node properties merged from each snapshot.
EVENT_PROPERTIES = ["title", "category", "date_start", "date_end", "price_min", "price_max", "pmr_accessible"]


def replay_snapshots_graph_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event nodes after merging every snapshot property by property, in date order.

    A property-wise merge replayed in date order leaves each property at its
    value in the latest snapshot where it was not NULL; ``max_by`` over the
    snapshots that carry a value computes that per property in one pass.
    """
    silver = silver_by_snapshot(spark, data_dir)
    return silver.groupBy("id").agg(*[
        F.max_by(p, F.when(F.col(p).isNotNull(), F.col("snapshot_date"))).alias(p) for p in EVENT_PROPERTIES
    ])


def run_replay_upsert(spark: SparkSession, data_dir: str, out_root: str) -> str:
    """Replay the snapshots one by one into a collection, writing each result to a new location.

    Returns the location of the final collection. Each step reads the previous
    location and writes the next, so a stop leaves every finished step intact.
    """
    silver = silver_by_snapshot(spark, data_dir)
    dates = [r[0] for r in silver.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    current = spark.createDataFrame([], silver.drop("snapshot_date").withColumn(
        "last_snapshot_date", F.lit(None).cast("date")).schema)
    path = None
    for day in dates:
        batch = silver.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date").withColumn(
            "last_snapshot_date", F.lit(day))
        merged = merge.upsert_replace(current, batch, ["id"])
        path = f"{out_root.rstrip('/')}/collection_{day.isoformat()}"
        storage.write_layer(merged, path)
        current = spark.read.parquet(path)
    return path


def run_silver_history(spark: SparkSession, data_dir: str, history_root: str) -> list:
    """Incrementally (re)build the dated Silver history; returns the snapshot dates rewritten.

    A manifest beside the history records each snapshot's row count and last
    landing time. Only snapshots that are new or received late rows since the
    manifest was written are cleaned again; their partitions are replaced and
    all others stay untouched, so a stop and restart converges to the same
    history as one run over everything.
    """
    root = history_root.rstrip("/")
    records = layers.show_records(spark, data_dir)
    seen = records.groupBy("snapshot_date").agg(F.count("*").alias("rows"), F.max("ingested_at").alias("last_ingested_at"))
    try:
        manifest = spark.read.parquet(f"{root}/_manifest")
    except Exception:
        manifest = spark.createDataFrame([], seen.schema)
    # What is seen is fixed before cleaning: rows that land meanwhile are new to the next run.
    storage.write_layer(seen, f"{root}/_manifest_next")
    seen = spark.read.parquet(f"{root}/_manifest_next")
    changed = seen.join(manifest, ["snapshot_date", "rows", "last_ingested_at"], "left_anti")
    dates = [r[0] for r in changed.select("snapshot_date").collect()]
    if dates:
        todo = records.where(F.col("snapshot_date").isin(dates))
        silver = cleaning.clean_shows(todo, keep=["snapshot_date"])
        silver.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "snapshot_date").parquet(f"{root}/shows")
        seen.write.mode("overwrite").parquet(f"{root}/_manifest")
    return dates


def _previous_slice(df: DataFrame) -> DataFrame | None:
    """Rows of the second-newest snapshot_date, or None when there is only one."""
    dates = [r[0] for r in df.select("snapshot_date").distinct().orderBy(F.col("snapshot_date").desc()).limit(2).collect()]
    if len(dates) < 2:
        return None
    return df.where(F.col("snapshot_date") == F.lit(dates[1]))


# Serving collections and their keys.
COLLECTION_KEYS = {
    "events": ["id"], "venues": ["id"], "parkings": ["source_file", "id"],
    "bike_stations": ["id"], "bus_stops": ["id"],
}


def document_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the five Silver tables into serving collections; count inserted and modified rows.

    The stored collections hold the previous snapshot's shows and the previous
    extract's venues (the other collections start empty); the batch is the
    current Silver tables.
    """
    batch = layers.silver_tables(spark, data_dir)
    targets = {name: spark.createDataFrame([], df.schema) for name, df in batch.items()}
    prev_shows = _previous_slice(layers.show_records(spark, data_dir))
    if prev_shows is not None:
        targets["events"] = cleaning.clean_shows(prev_shows)
    prev_osm = _previous_slice(layers.osm_elements(spark, data_dir))
    if prev_osm is not None:
        targets["venues"] = cleaning.clean_venues(osm.ingest_venues(prev_osm))
    counts = None
    for name, df in batch.items():
        part = merge.upsert_counts(targets[name], df, COLLECTION_KEYS[name], name)
        counts = part if counts is None else counts.unionByName(part)
    total = counts.groupBy().agg(*[F.sum(c).cast("bigint").alias(c)
                                   for c in ["inserted", "modified", "unchanged", "total_after"]])
    return counts.unionByName(total.select(F.lit("all").alias("collection"), "*"))


def run_document_load(spark: SparkSession, silver_root: str, store_in: str | None, store_out: str) -> DataFrame:
    """Upsert written Silver tables into the collections at ``store_in``; write to ``store_out``.

    Returns the per-collection counts. An empty batch leaves a collection as it
    was; no stored row is ever deleted.
    """
    counts = None
    for name, keys in COLLECTION_KEYS.items():
        batch = tables.read_layer(spark, f"{silver_root.rstrip('/')}/{name}", name)
        if store_in:
            target = tables.read_layer(spark, f"{store_in.rstrip('/')}/{name}", name)
        else:
            target = spark.createDataFrame([], batch.schema)
        part = merge.upsert_counts(target, batch, keys, name)
        storage.write_layer(merge.upsert_replace(target, batch, keys), f"{store_out.rstrip('/')}/{name}")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def venue_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shows whose venue moved, changed accessibility or vanished between the two newest extracts.

    One row per Silver show at such a venue: id, title, venue_id, change
    ('removed', 'moved', 'access_changed' or 'moved_and_access_changed'),
    moved_m (great-circle metres between the venue's two positions, NULL when
    removed), access_before and access_after.
    """
    versions = venues_by_extract(spark, data_dir)
    extracts = layers.osm_elements(spark, data_dir).select("snapshot_date").distinct()
    newest = [r[0] for r in extracts.orderBy(F.col("snapshot_date").desc()).limit(2).collect()]
    if len(newest) < 2:
        return spark.createDataFrame([], "id string, title string, venue_id string, change string, "
                                         "moved_m double, access_before boolean, access_after boolean")
    now_d, before_d = newest
    before = versions.where(F.col("snapshot_date") == F.lit(before_d)).drop("snapshot_date")
    now = versions.where(F.col("snapshot_date") == F.lit(now_d)).drop("snapshot_date")
    return history.venue_impact(before, now, layers.silver_shows(spark, data_dir))
