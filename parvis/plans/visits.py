"""Walks between shows and venues: the next show in reach, and the shortest routes to all venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parvis.operators import cleaning, proximity, routes
from parvis.plans import layers
from parvis.plans.programme import performances
from parvis.session import cut_lineage

#: Metres that a visitor walks in a minute.
WALKING_SPEED = 80.0
#: Distances that differ by no more count as equal.
TIE_M = 1e-6
FIRST_WALK_M = 50.0


def located_performances(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(performances at known venues, venue positions)."""
    venues = cut_lineage(cleaning.venue_positions(layers.bronze_venues(spark, data_dir)))
    shows = performances(layers.silver_shows(spark, data_dir))
    return cut_lineage(shows.join(venues.select(F.col("id").alias("venue_id")), "venue_id", "left_semi")), venues


def _reached(asks: DataFrame, timetable: DataFrame, venues: DataFrame, radius_m: float) -> DataFrame:
    """The first start that each ask (day, venue_id, end) reaches within ``radius_m``, with its venue and show."""
    from_venues = venues.join(asks.select(F.col("venue_id").alias("id")).distinct(), "id", "left_semi")
    near = proximity.radius_pairs(from_venues, venues, radius_m + TIE_M).select(
        F.col("left_id").alias("venue_id"), F.col("right_id").alias("next_venue_id"), "distance_m")
    ask = ["day", "venue_id", "end"]
    in_time = F.filter("times", lambda t: t["start"] >= F.col("end") + F.col("distance_m") / WALKING_SPEED)
    found = asks.select(*ask).join(near, "venue_id").join(timetable, ["day", "next_venue_id"]).withColumn("time", F.get(in_time, F.lit(0))).where(
        "time IS NOT NULL").select(*ask, "next_venue_id", "distance_m", "time.start", "time.next_id")
    first = found.groupBy(*ask).agg(F.min(F.struct("start", "distance_m")).alias("least"))
    tied = found.join(first, ask).where((F.col("start") == F.col("least.start")) & (F.col("distance_m") <= F.col("least.distance_m") + TIE_M))
    return tied.groupBy(*ask).agg(F.min(F.struct("next_id", "next_venue_id", "start", "distance_m")).alias("next"))


def next_shows(shows: DataFrame, venues: DataFrame) -> DataFrame:
    """Each performance of ``shows`` with the one that starts first among those its visitors reach on foot that day.

    The search walks further from round to round. What it found is final once no
    show of that day starts earlier and late enough for a longer walk, so in a
    dense city a few venues around each performance are enough.
    """
    starts = cut_lineage(shows.groupBy("day", F.col("venue_id").alias("next_venue_id"), "start").agg(F.min("id").alias("next_id")))
    timetable = cut_lineage(starts.groupBy("day", "next_venue_id").agg(F.sort_array(F.collect_list(F.struct("start", "next_id"))).alias("times")))
    by_day = cut_lineage(starts.groupBy("day").agg(F.sort_array(F.collect_set("start")).alias("starts")))
    asks = cut_lineage(shows.select("day", "venue_id", "end").distinct().join(by_day, "day").where(F.col("end") <= F.element_at("starts", -1)).drop("starts"))
    found, radius_m = None, FIRST_WALK_M
    while True:
        ask = ["day", "venue_id", "end"]
        later = F.get(F.filter("starts", lambda s: s >= F.col("end") + radius_m / WALKING_SPEED), F.lit(0))
        tried = cut_lineage(asks.join(_reached(asks, timetable, venues, radius_m), ask, "left").join(F.broadcast(by_day), "day").select(
            *ask, "next", later.alias("later")))
        final = F.col("later").isNull() | F.coalesce(F.col("next.start") <= F.col("later"), F.lit(False))
        new = tried.where(final & F.col("next").isNotNull()).select(*ask, "next")
        found = new if found is None else found.unionByName(new)
        asks = tried.where(~final).select(*ask)
        if asks.isEmpty():
            break
        radius_m *= 2
    clock = F.format_string("%02d:%02d", F.floor(F.col("next.start") / 60), F.col("next.start") % 60)
    return shows.join(found, ["day", "venue_id", "end"], "left").select(
        "day", F.col("id").alias("show_id"), "venue_id", "next.next_id", "next.next_venue_id",
        F.when(F.col("next").isNotNull(), clock).alias("next_start"), "next.distance_m")


def next_show_on_foot(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each performance the next show that its visitors can reach on foot the same day."""
    return next_shows(*located_performances(spark, data_dir))


def busiest_venue(spark: SparkSession, data_dir: str, venues: DataFrame) -> str | None:
    """The venue of the most current shows; of several the least id."""
    named = cleaning.valid_shows(layers.latest_show_records(spark, data_dir)).select("id", "venue_id").join(
        venues.select(F.col("id").alias("venue_id")), "venue_id", "left_semi")
    busiest = named.groupBy("venue_id").agg(F.countDistinct("id").alias("shows")).orderBy(F.desc("shows"), "venue_id").first()
    return busiest and busiest["venue_id"]


def venue_walk_routes(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """Shortest walks from the busiest venue, or from ``start``, to all others, in legs of at most 500 metres between venues."""
    venues = cut_lineage(cleaning.venue_positions(layers.bronze_venues(spark, data_dir)))
    legs = proximity.radius_pairs(venues, venues).where("left_id != right_id").select(
        F.col("left_id").alias("src"), F.col("right_id").alias("dst"), F.col("distance_m").alias("length"))
    found = routes.shortest_routes(venues.select(F.col("id").alias("node")), legs, start or busiest_venue(spark, data_dir, venues) or "")
    return found.select(F.col("node").alias("venue_id"), F.col("distance").alias("distance_m"),
                        (F.col("distance") / WALKING_SPEED).alias("walk_minutes"), F.col("previous").alias("previous_id"))
