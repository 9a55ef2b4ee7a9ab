"""The five feeds of every run date at once, each from its fetch of that day or wholly from its fallback.

A feed's fetch of a day is what landed that day. Where nothing did, the run takes
the newest earlier day on which the fetch succeeded; for shows it takes the day's
listing snapshot. Which day a run reads is settled for all run dates in one pass
over the days, so each raw table is read once however many dates are ingested.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parvis.functions.geo import CITY_BOX
from parvis.plans import ingest, layers
from parvis.session import MissingInputError, cut_lineage
from parvis.sources import bikes, geojson, gtfs, osm, pages, storage, tables

SHOWS, VENUES, PARKINGS, BIKES, BUSES = FEEDS = ["shows", "venues", "parkings", "bike_stations", "bus_stops"]

#: Names of the feeds' Bronze snapshots.
BRONZE_SOURCES = dict(zip(FEEDS, [
    layers.SHOWS_SOURCE, layers.VENUES_SOURCE, layers.PARKINGS_SOURCE, layers.BIKES_SOURCE, layers.BUS_SOURCE]))

ORIGIN_API, ORIGIN_FALLBACK, ORIGIN_NONE = "api", "fallback", "none"


def day_of_each_run(runs: DataFrame, fetched: DataFrame) -> DataFrame:
    """run_date, source, data_date: the newest day of ``fetched`` (source, day) no later than that of each row of ``runs``.

    ``runs`` has run_date and source. ``data_date`` is null where there is no such day.
    """
    timeline = fetched.select("source", "day", F.col("day").alias("fetched"), F.lit(None).cast("date").alias("run_date")).unionByName(
        runs.select("source", F.col("run_date").alias("day"), F.lit(None).cast("date").alias("fetched"), "run_date"))
    # On a day with both, the fetch comes first.
    order = Window.partitionBy("source").orderBy("day", F.col("run_date").isNotNull())
    return timeline.withColumn("data_date", F.last("fetched", ignorenulls=True).over(order)).where(
        "run_date IS NOT NULL").select("run_date", "source", "data_date")


def _show_batches(spark: SparkSession, data_dir: str, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(picks, rows) of the shows: the newest crawl begun on the run date, or else the day's listing snapshot."""
    raw = ingest.show_pages(spark, data_dir)
    crawls = raw.groupBy("crawl_id").agg(F.to_date(F.min("fetched_at")).alias("run_date")).groupBy("run_date").agg(
        F.max("crawl_id").alias("crawl_id"))
    by_run = cut_lineage(runs.join(crawls, "run_date", "left"))
    crawled = by_run.where("crawl_id IS NOT NULL")
    found, _ = pages.flatten_crawls(raw.join(crawled.select("crawl_id"), "crawl_id", "left_semi"))
    text = [F.col(c).cast("string").alias(c) for c in pages.EVENT_FIELDS]
    api = found.join(crawled, "crawl_id").select("run_date", F.lit(ORIGIN_API).alias("source"), "crawl_id", "item_no", *text)
    failed = by_run.where("crawl_id IS NULL").select(F.col("run_date").alias("snapshot_date"))
    snapshot = layers.show_records(spark, data_dir).join(failed, "snapshot_date", "left_semi").select(
        F.col("snapshot_date").alias("run_date"), F.lit(ORIGIN_FALLBACK).alias("source"),
        F.lit(None).cast("long").alias("crawl_id"), F.lit(None).cast("int").alias("item_no"), *text)
    picks = by_run.select(
        "run_date", F.lit(SHOWS).alias("source"), F.col("run_date").alias("data_date"),
        F.when(F.col("crawl_id").isNull(), ORIGIN_FALLBACK).otherwise(ORIGIN_API).alias("origin"))
    return picks, api.unionByName(snapshot)


def feed_batches(spark: SparkSession, data_dir: str, box=CITY_BOX) -> tuple[DataFrame, dict[str, DataFrame]]:
    """(picks, batches): where each run's feeds come from, and the Bronze rows per feed with their ``run_date``.

    ``picks`` has run_date, source, data_date and origin. There is one run per
    listing snapshot. A batch that breaks its feed's rules has no rows.
    """
    runs = cut_lineage(layers.show_records(spark, data_dir).select(F.col("snapshot_date").alias("run_date")).distinct())
    elements = layers.osm_elements(spark, data_dir)
    features = tables.read_table(spark, data_dir, tables.PARKING_FEATURES)
    readings = layers.bike_readings(spark, data_dir).withColumn("day", F.to_date("fetched_at"))
    archives = layers.gtfs_archives(spark, data_dir).withColumn("day", F.to_date("fetched_at"))
    stops = cut_lineage(gtfs.raw_stop_rows(archives).join(archives.select("archive_id", "day"), "archive_id"))
    days = {VENUES: elements.select(F.col("snapshot_date").alias("day")), PARKINGS: features.select(F.col("snapshot_date").alias("day")),
            BIKES: readings.select("day"), BUSES: stops.where("has_stops").select("day")}
    fetched = reduce(DataFrame.unionByName, [d.distinct().withColumn("source", F.lit(s)) for s, d in days.items()])
    each = runs.withColumn("source", F.explode(F.array(*[F.lit(s) for s in days])))
    chosen = cut_lineage(day_of_each_run(each, fetched))
    shows, show_rows = _show_batches(spark, data_dir, runs)

    def of(source: str, rows: DataFrame, day: str) -> DataFrame:
        own = chosen.where(F.col("source") == source).select("run_date", F.col("data_date").alias(day))
        return rows.join(own, day)

    batches = {
        SHOWS: show_rows,
        VENUES: osm.ingest_venues(of(VENUES, elements, "snapshot_date"), box, ("run_date",)),
        PARKINGS: geojson.normalize_parkings(of(PARKINGS, features, "snapshot_date"), ("run_date",)),
        BIKES: bikes.ingest_bike_stations(of(BIKES, readings, "day").drop("day"), ("run_date",)),
        BUSES: gtfs.normalize_bus_stops(gtfs.parsed_stop_rows(of(BUSES, stops, "day"), box), ("run_date",)),
    }
    picks = chosen.withColumn(
        "origin", F.when(F.col("data_date").isNull(), ORIGIN_NONE).when(
            F.col("data_date") == F.col("run_date"), ORIGIN_API).otherwise(ORIGIN_FALLBACK))
    return picks.unionByName(shows), batches


def feed_report(picks: DataFrame, batches: dict[str, DataFrame]) -> DataFrame:
    """run_date, source, origin, data_date, records and status ('ok', 'rejected' or 'missing') of every run's feeds."""
    counts = reduce(DataFrame.unionByName, [
        rows.groupBy("run_date").agg(F.count("*").alias("records")).withColumn("source", F.lit(s)) for s, rows in batches.items()])
    status = F.when(F.col("origin") == ORIGIN_NONE, "missing").when(F.col("records").isNull(), "rejected").otherwise("ok")
    return picks.join(counts, ["run_date", "source"], "left").select(
        "run_date", "source", "origin", "data_date", F.coalesce("records", F.lit(0)).alias("records"), status.alias("status"))


def feeds_ingest_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date and feed: where its batch came from, of which day it is, and how many records it gave."""
    return feed_report(*feed_batches(spark, data_dir))


def run_feed_ingest(spark: SparkSession, data_dir: str, bronze_root: str, allow_fallback: bool = True, box=CITY_BOX) -> DataFrame:
    """Write every accepted batch as its run date's Bronze snapshot and return the report.

    A rerun replaces the snapshots of the same dates; rejected and missing batches
    write nothing. With ``allow_fallback`` off, a failed fetch is an error and
    nothing is written.
    """
    picks, batches = feed_batches(spark, data_dir, box)
    if not allow_fallback:
        failed = picks.where(F.col("origin") != ORIGIN_API).orderBy("run_date", "source").first()
        if failed is not None:
            raise MissingInputError(failed["source"], f"nothing was fetched on {failed['run_date']} and fallback is off")
    for source, rows in batches.items():
        storage.write_snapshot(rows.withColumnRenamed("run_date", "snapshot_date"), f"{bronze_root.rstrip('/')}/{BRONZE_SOURCES[source]}")
    return feed_report(picks, batches)
