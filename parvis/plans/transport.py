"""Getting visitors home and around: bikes after a show, bikes to carry, shuttle stops, lasting car parks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parvis.functions.geo import WALK_RADIUS_M, chord_for_radius
from parvis.operators import cleaning, components, greedy, proximity, series
from parvis.plans import layers, visits
from parvis.session import cut_lineage
from parvis.sources import bikes, geojson, tables

#: Places of one name within so many metres are one car park.
SAME_PARKING_M = 50.0


def station_states(readings: DataFrame) -> DataFrame:
    """number, last_update, bikes: one state per update, from its newest poll, of several the one with fewest bikes."""
    known = readings.where("number IS NOT NULL AND last_update IS NOT NULL AND available_bikes IS NOT NULL")
    newest = F.max(F.struct("fetched_at", (-F.col("available_bikes")).alias("less"))).alias("r")
    return known.groupBy("number", "last_update").agg(newest).select("number", "last_update", (-F.col("r.less")).alias("bikes"))


def states_at(asks: DataFrame, states: DataFrame) -> DataFrame:
    """number, at, last_update, bikes: each station's state at the times asked (number, at); none before its first reading.

    Readings and asks are laid in one sequence per station and day, so a station
    with many readings is spread over as many tasks as it has days.
    """
    state = F.struct("last_update", "bikes")
    events = states.select("number", F.col("last_update").alias("at"), F.lit(0).alias("asked"), state.alias("state")).unionByName(
        asks.select("number", "at", F.lit(1).alias("asked")).distinct(), allowMissingColumns=True)
    found = series.with_latest(events, ["number"], ["at", "asked"], "state", F.to_date("at"), "latest")
    return found.where("asked = 1 AND latest IS NOT NULL").select("number", "at", "latest.last_update", "latest.bikes")


def _bikes_nearby(radius_m: float):
    """A function of (asks, states) of one map cell and week that adds up what stands near each venue when asked."""
    reach = chord_for_radius(radius_m) ** 2
    never = np.iinfo(np.int64).max

    def on_sphere(rows: pa.Table) -> np.ndarray:
        lat, lon = (np.radians(rows[c].to_numpy()) for c in ("lat", "lon"))
        return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])

    def add_up(asks: pa.Table, states: pa.Table) -> pa.Table:
        asks = asks.sort_by("venue_id")
        at, updated, week = (t[c].to_numpy().astype("datetime64[us]").astype(np.int64)
                            for t, c in ((asks, "at"), (states, "last_update"), (asks, "week")))
        times, time = np.unique(at, return_inverse=True)
        # One line of states, station by station; a state from before the week stands at its start.
        since = np.maximum(updated, week[:1]) if len(at) else updated
        order = np.lexsort((updated, since, states["number"].to_numpy()))
        updated, since, bikes = updated[order], since[order], states["bikes"].to_numpy()[order]
        _, first, count = np.unique(states["number"].to_numpy()[order], return_index=True, return_counts=True)
        place = on_sphere(states.take(pa.array(order[first])))
        latest = np.array([np.searchsorted(since[f:f + n], times, "right") + f - 1 for f, n in zip(first, count)], int).reshape(len(first), len(times))
        known = latest >= first[:, None]
        stations, empty, total, oldest = (np.zeros(len(at), np.int64) for _ in range(4))
        venues, start = np.unique(asks["venue_id"].to_numpy(), return_index=True)
        for own, venue in zip(np.split(np.arange(len(at)), start[1:]), on_sphere(asks.take(pa.array(start))).T):
            near = np.flatnonzero(((place - venue[:, None]) ** 2).sum(0) <= reach)
            asked = np.ix_(near, time[own])
            here, state = known[asked], latest[asked]
            left = np.where(here, bikes[state], 0)
            stations[own], total[own], empty[own] = here.sum(0), left.sum(0), (here & (left == 0)).sum(0)
            oldest[own] = np.where(here, updated[state], never).min(0, initial=never)
        return pa.table({"venue_id": asks["venue_id"], "ends_at": asks["at"], "stations": stations, "empty_stations": empty, "bikes": total,
                         "oldest_update": pa.array(oldest, mask=stations == 0).cast(pa.timestamp("us"))})

    return add_up


def bikes_at_ends(shows: DataFrame, venues: DataFrame, stations: DataFrame, readings: DataFrame, radius_m: float = WALK_RADIUS_M) -> DataFrame:
    """The bikes near each performance's venue when it ends.

    ``shows`` has day, id, venue_id and end in minutes after midnight; ``stations`` has number, lat and lon.

    Where venues and stations are dense, a row for each end and station nearby would be far more than
    all readings. So venues and states meet by map cell and week, and are added up there.
    """
    ends_at = F.expr("CAST(day AS timestamp_ntz) + make_dt_interval(0, 0, end)")
    week_of = lambda c: F.trunc(F.to_date(c), "week")
    shows = shows.select("day", F.col("id").alias("show_id"), "venue_id", ends_at.alias("ends_at"))
    # Shows that end together at one venue ask once.
    asks = cut_lineage(proximity.with_cell(venues, radius_m).withColumnRenamed("id", "venue_id").join(
        shows.select("venue_id", F.col("ends_at").alias("at")).distinct(), "venue_id").withColumn("week", week_of("at")))
    near = cut_lineage(proximity.with_cells_around(stations.select("number", "lat", "lon"), radius_m).join(
        asks.select("cell", "week").distinct(), "cell"))
    states = cut_lineage(station_states(readings).join(near.select("number").distinct(), "number"))
    # What a station's readings of a week leave open is its state when the week begins.
    starts = near.select("number", F.col("week").cast("timestamp_ntz").alias("at")).distinct()
    by_week = states.withColumn("week", week_of("last_update")).unionByName(
        states_at(starts, states).withColumn("week", F.to_date("at")).drop("at"))
    found = asks.groupBy("cell", "week").cogroup(by_week.join(near, ["number", "week"]).groupBy("cell", "week")).applyInArrow(
        _bikes_nearby(radius_m), "venue_id string, ends_at timestamp_ntz, stations long, empty_stations long, bikes long, oldest_update timestamp_ntz")
    return shows.join(found, ["venue_id", "ends_at"], "left").fillna(0, ["stations", "empty_stations", "bikes"]).select(
        "day", "show_id", "venue_id", "ends_at", "stations", "empty_stations", "bikes", "oldest_update")


def bikes_after_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each performance, the shared bikes that stand near its venue when it ends."""
    readings = layers.bike_readings(spark, data_dir)
    bronze = bikes.normalize_bike_stations(bikes.latest_readings(readings), ("number",))
    return bikes_at_ends(*visits.located_performances(spark, data_dir), cleaning.clean_bike_stations(bronze, ["number"]), readings)


def bike_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes to carry from well-filled to short stations, nearest pairs first, until each is about half full."""
    balance = F.col("available_bikes") - F.floor(F.col("capacity") / 2)
    moves = greedy.nearest_transfers(layers.silver_bike_stations(spark, data_dir).withColumn("balance", balance))
    return moves.select("from_id", "to_id", F.col("amount").cast("int").alias("bikes"), "distance_m")


def shuttle_stop_plan(spark: SparkSession, data_dir: str, radius_m: float = WALK_RADIUS_M) -> DataFrame:
    """The bus stops where shuttles should halt, so that few of them bring visitors close to most shows."""
    venues = cut_lineage(layers.silver_venues(spark, data_dir).select("id", "lat", "lon"))
    shows = layers.silver_shows(spark, data_dir).groupBy(F.col("venue_id").alias("item")).agg(F.count("*").alias("weight"))
    near = proximity.radius_pairs(venues, layers.silver_bus_stops(spark, data_dir), radius_m)
    links = near.select(F.col("right_id").alias("choice"), F.col("left_id").alias("item")).distinct().join(shows, "item")
    return greedy.greatest_cover(links).select(
        "rank", F.col("choice").alias("stop_id"), F.col("added").alias("added_shows"), F.col("covered").alias("served_shows"))


def lasting_parkings(parkings: DataFrame, radius_m: float = SAME_PARKING_M) -> DataFrame:
    """source_file, id, parking_id, first_seen, last_seen for every named and located record of ``parkings``.

    Records of one name are one car park if steps of at most ``radius_m`` lead from
    one to the other. Its lasting id is the least of its first day, so later
    documents never change it. Documents mostly repeat a car park at the same place,
    so distinct places are linked, not records.
    """
    name = F.lower(F.trim(F.regexp_replace("name", r"(?U)\s+", " ")))
    records = parkings.select("source_file", "id", "snapshot_date", name.alias("name"), "lat", "lon").where(
        "name != '' AND lat IS NOT NULL AND lon IS NOT NULL")
    place = F.concat_ws("\u0001", "name", "lat", "lon")
    records = cut_lineage(records.withColumn("place", place))
    places = records.select("place", "name", "lat", "lon").distinct()
    at = ("place", "lat", "lon")
    links = proximity.radius_pairs(places, places, radius_m, at, at, same=("name",)).where("left_id < right_id")
    roots = components.component_roots(links.select(F.col("left_id").alias("src"), F.col("right_id").alias("dst")))
    found = cut_lineage(records.join(roots.withColumnRenamed("node", "place"), "place", "left").select(
        "source_file", "id", "snapshot_date", F.coalesce("component", "place").alias("root")))
    parks = found.groupBy("root").agg(
        F.min(F.struct("snapshot_date", F.concat_ws(":", "source_file", "id").alias("id"))).alias("first"), F.max("snapshot_date").alias("last_seen"))
    return found.join(parks, "root").select(
        "source_file", found["id"], F.col("first.id").alias("parking_id"), F.col("first.snapshot_date").alias("first_seen"), "last_seen")


def parking_lasting_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lasting id for each car park of all feed documents, whose own ids are mere positions."""
    features = tables.read_table(spark, data_dir, tables.PARKING_FEATURES)
    return lasting_parkings(geojson.normalize_parkings(features, ("snapshot_date",)))
