"""The festival job for every past day, each run merging into the stores that the run before left.

``run_backfill`` runs the days one after the other and writes everything they
leave. ``festival_backfill`` gives the same report without running them: a stored
key stays, so a store's state after any day follows from the first day on which
each key appears, and an edge's from the first run that has it and both its ends.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parvis.functions.geo import CITY_BOX, WALK_RADIUS_M
from parvis.operators import cleaning, proximity
from parvis.operators import graph as graph_ops
from parvis.plans import feeds, layers, pipeline, silver
from parvis.plans.history import COLLECTION_KEYS
from parvis.session import cut_lineage
from parvis.sources import bikes, geojson, gtfs, osm, storage, tables


def run_dates(spark: SparkSession, data_dir: str) -> list[dt.date]:
    """The days of the show snapshots, ascending."""
    return [r[0] for r in layers.show_records(spark, data_dir).select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


# ---------------------------------------------------------------- all days at once

def _from(day: Column, runs: Column) -> Column:
    """The runs that see what landed on ``day``."""
    return F.filter(runs, lambda r: r >= day)


def silver_of_each_run(spark: SparkSession, data_dir: str, box=CITY_BOX) -> dict[str, DataFrame]:
    """The five Silver tables as each run has them, told apart by ``run_date``."""
    dates = run_dates(spark, data_dir)
    runs, by_run = F.array(*[F.lit(d) for d in dates]).cast("array<date>"), ["run_date"]
    elements = layers.osm_elements(spark, data_dir)
    features = tables.read_table(spark, data_dir, tables.PARKING_FEATURES)

    def newest(rows: DataFrame) -> DataFrame:
        """Rows of the newest snapshot that each run finds."""
        days = rows.select(F.lit("").alias("source"), F.col("snapshot_date").alias("day")).distinct()
        each = spark.createDataFrame([(d, "") for d in dates], "run_date date, source string")
        return rows.join(feeds.day_of_each_run(each, days).select("run_date", F.col("data_date").alias("snapshot_date")), "snapshot_date")

    # Only a station's latest reading between two runs can be its state at a later one.
    landed = layers.bike_readings(spark, data_dir).withColumn("first_run", F.array_min(_from(F.to_date("fetched_at"), runs)))
    states = bikes.latest_readings(landed.where("first_run IS NOT NULL"), ("first_run",))
    seen = states.withColumn("run_date", F.explode(_from(F.col("first_run"), runs))).drop("first_run")
    archives = layers.gtfs_archives(spark, data_dir)
    stops = gtfs.raw_stop_rows(archives).join(archives.select("archive_id", F.to_date("fetched_at").alias("day")), "archive_id").withColumn(
        "run_date", F.explode(_from(F.col("day"), runs)))
    return {
        "events": cleaning.clean_shows(layers.show_records(spark, data_dir), ["snapshot_date"]).withColumnRenamed("snapshot_date", "run_date"),
        "venues": cleaning.clean_venues(osm.ingest_venues(newest(elements), box, ("run_date",)), by_run, box),
        "parkings": cleaning.clean_parkings(geojson.normalize_parkings(newest(features), ("run_date",)), by_run, box),
        "bike_stations": cleaning.clean_bike_stations(bikes.ingest_bike_stations(seen, ("run_date",)), by_run, box),
        "bus_stops": cleaning.clean_bus_stops(gtfs.normalize_bus_stops(gtfs.parsed_stop_rows(stops, box), ("run_date",)), by_run, box),
    }


def _ends(nodes: DataFrame, name: str) -> DataFrame:
    return nodes.select(F.col("id").alias(name), F.col("since").alias(f"{name}_since"), F.col("entity").alias(f"{name}_entity"))


def _first_run(runs: Column) -> Column:
    """The first of the runs that finds both ends stored; NULL if none does."""
    return F.array_min(F.filter(runs, lambda r: (r >= F.col("src_since")) & (r >= F.col("dst_since"))))


def _near_edges(batches: dict[str, DataFrame], nodes: DataFrame, radius_m: float) -> DataFrame:
    """src_entity, src, type, dst_entity, dst and run_date (the run that stores it first) of each edge to a point near a venue.

    Positions are compared once, not once a run. Only what was found at several
    places can give an edge twice, so only such edges are grouped.
    """
    def placed(rows: DataFrame) -> DataFrame:
        at = rows.groupBy("kind", "id", "lat", "lon").agg(F.collect_set("run_date").alias("runs"))
        moved = F.count("*").over(Window.partitionBy("kind", "id")) > 1
        return cut_lineage(at.withColumn("moved", moved).withColumn("place", F.monotonically_increasing_id()))

    points = [("Venue", "venues"), *[(label, graph_ops.NODE_LABELS[label][0]) for label in ("Parking", "BikeStation", "BusStop")]]
    venues, *others = [batches[table].select(F.lit(label).alias("kind"), graph_ops.node_id(label).alias("id"), "lat", "lon", "run_date")
                       for label, table in points]
    venues, pois = placed(venues), placed(reduce(DataFrame.unionByName, others))
    pairs = cut_lineage(proximity.radius_pairs(venues, pois, radius_m, ("place", "lat", "lon"), ("place", "lat", "lon")).select("left_id", "right_id"))
    side = lambda df, key, name: df.withColumnRenamed("id", name).join(_ends(nodes, name), name).select(
        F.col("place").alias(key), name, f"{name}_since", f"{name}_entity", *[F.col(c).alias(f"{name}_{c}") for c in ("kind", "runs", "moved")])
    edge = ["src_entity", "src", "type", "dst_entity", "dst"]
    found = pairs.join(side(venues, "left_id", "src"), "left_id").join(side(pois, "right_id", "dst"), "right_id").withColumns({
        "type": F.concat(F.lit("near"), "dst_kind"), "run_date": _first_run(F.array_intersect("src_runs", "dst_runs"))}).where("run_date IS NOT NULL")
    several = found.where("src_moved OR dst_moved").groupBy(*edge).agg(F.min("run_date").alias("run_date"))
    return found.where("NOT (src_moved OR dst_moved)").select(*edge, "run_date").unionByName(several)


def _edges_by_target(batches: dict[str, DataFrame], radius_m: float) -> DataFrame:
    """entity, run_date: the run that stores each edge first, under the entity where it ends."""
    nodes = reduce(DataFrame.unionByName, [
        batches[table].groupBy(graph_ops.node_id(label).alias("id")).agg(F.min("run_date").alias("since")).withColumn("entity", F.lit(table))
        for label, (table, _) in graph_ops.NODE_LABELS.items()])
    nodes = cut_lineage(nodes)
    at_venue = batches["events"].where("venue_id != ''").groupBy(F.col("id").alias("src"), F.col("venue_id").alias("dst")).agg(
        F.collect_set("run_date").alias("runs"))
    at_venue = at_venue.join(_ends(nodes, "src"), "src").join(_ends(nodes, "dst"), "dst").withColumn("run_date", _first_run(F.col("runs")))
    stored = at_venue.where("run_date IS NOT NULL").select("dst_entity", "run_date").unionByName(
        _near_edges(batches, nodes, radius_m).select("dst_entity", "run_date"))
    return stored.withColumnRenamed("dst_entity", "entity")


def festival_backfill(spark: SparkSession, data_dir: str, box=CITY_BOX, radius_m: float = WALK_RADIUS_M) -> DataFrame:
    """Per run date and entity: rows of the run, keys new to the stores, documents and edges stored after it."""
    batches = {name: cut_lineage(df) for name, df in silver_of_each_run(spark, data_dir, box).items()}
    rows = reduce(DataFrame.unionByName, [df.select("run_date", F.lit(name).alias("entity"), F.lit("batch").alias("what")) for name, df in batches.items()])
    new = reduce(DataFrame.unionByName, [
        df.groupBy(*COLLECTION_KEYS[name]).agg(F.min("run_date").alias("run_date")).select("run_date", F.lit(name).alias("entity"), F.lit("new").alias("what"))
        for name, df in batches.items()])
    edges = _edges_by_target(batches, radius_m).where("entity != 'events'").withColumn("what", F.lit("edge"))
    every = spark.createDataFrame([(d, name, None) for d in run_dates(spark, data_dir) for name in batches], "run_date date, entity string, what string")
    counted = every.unionByName(rows).unionByName(new).unionByName(edges).groupBy("run_date", "entity").agg(
        *[F.count_if(F.col("what") == w).alias(w) for w in ("batch", "new", "edge")])
    so_far = Window.partitionBy("entity").orderBy("run_date")  # one row per run
    return counted.select("run_date", "entity", F.col("batch").alias("batch_rows"), F.col("new").alias("inserted"),
                          F.sum("new").over(so_far).alias("total_after"), F.sum("edge").over(so_far).alias("edges_after"))


# ---------------------------------------------------------------- day by day

def _bronze_of(spark: SparkSession, data_dir: str, day: dt.date, box) -> dict[str, DataFrame]:
    """What a run on ``day`` finds of each source, as Bronze rows."""
    def newest(rows: DataFrame) -> DataFrame:
        known = rows.where(F.col("snapshot_date") <= F.lit(day))
        return known.where(F.col("snapshot_date") == F.lit(known.agg(F.max("snapshot_date")).first()[0]))

    landed = lambda rows: rows.where(F.to_date("fetched_at") <= F.lit(day))
    return {
        layers.SHOWS_SOURCE: layers.show_records(spark, data_dir).where(F.col("snapshot_date") == F.lit(day)),
        layers.VENUES_SOURCE: osm.ingest_venues(newest(layers.osm_elements(spark, data_dir)), box),
        layers.PARKINGS_SOURCE: geojson.normalize_parkings(newest(tables.read_table(spark, data_dir, tables.PARKING_FEATURES))),
        layers.BIKES_SOURCE: bikes.ingest_bike_stations(landed(layers.bike_readings(spark, data_dir))),
        layers.BUS_SOURCE: gtfs.ingest_bus_stops(landed(layers.gtfs_archives(spark, data_dir)), box),
    }


def run_day(spark: SparkSession, data_dir: str, out_root: str, day: dt.date, box=CITY_BOX, radius_m: float = WALK_RADIUS_M) -> None:
    """One day's run: dated Bronze, Silver, enriched shows and graph, merged into the stores of the day before.

    Repeating the newest day's run leaves the stores as they were.
    """
    root = out_root.rstrip("/")
    for source, rows in _bronze_of(spark, data_dir, day, box).items():
        storage.write_snapshot(rows.withColumn("snapshot_date", F.lit(day)), f"{root}/bronze/{source}")
    silver.run_clean(spark, f"{root}/bronze", f"{root}/silver", box, day)
    pipeline.run_pipeline(spark, data_dir, root, ["transform", "load"], day, box, radius_m)


def stored_after(spark: SparkSession, out_root: str, day: dt.date) -> DataFrame:
    """entity, total_after, edges_after: what the stores hold after a day's run."""
    stores = pipeline.store_roots(out_root, day)
    totals = reduce(DataFrame.unionByName, [
        tables.read_layer(spark, f"{stores['documents']}/{name}", name).agg(F.count("*").alias("total_after")).withColumn("entity", F.lit(name))
        for name in COLLECTION_KEYS])
    names = F.create_map(*[F.lit(x) for label, (table, _) in graph_ops.NODE_LABELS.items() for x in (label, table)])
    edges = tables.read_layer(spark, f"{stores['graph']}/edges", "graph edges").groupBy(names[F.col("dst_label")].alias("entity")).agg(
        F.count("*").alias("edges_after"))
    return totals.join(edges, "entity", "left").select("entity", "total_after", F.coalesce("edges_after", F.lit(0)).alias("edges_after"))


def run_backfill(spark: SparkSession, data_dir: str, out_root: str, box=CITY_BOX, radius_m: float = WALK_RADIUS_M) -> list[dt.date]:
    """Run every past day in turn under ``out_root``; returns the days."""
    dates = run_dates(spark, data_dir)
    for day in dates:
        run_day(spark, data_dir, out_root, day, box, radius_m)
    return dates
