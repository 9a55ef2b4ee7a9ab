"""Bike-station reading analytics: uptime, rebalancing flows, attribute history, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parvis.operators import series
from parvis.plans import layers

# Age beyond which a reading is stale, in seconds before it was fetched.
STALE_AFTER_SECONDS = 3600


def bike_station_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: readings open, closed, empty, full, stale or inconsistent; first and last poll."""
    readings = layers.bike_readings(spark, data_dir).where(F.col("number").isNotNull()).distinct()
    c = F.col
    age_us = F.unix_micros(F.col("fetched_at").cast("timestamp")) - F.unix_micros(F.col("last_update").cast("timestamp"))
    inconsistent = (c("bike_stands").isNotNull() & c("available_bikes").isNotNull()
                    & c("available_bike_stands").isNotNull()
                    & ((c("available_bikes") + c("available_bike_stands")) != c("bike_stands")))
    return readings.groupBy("number").agg(
        F.count("*").alias("readings"),
        F.count_if(c("status") == "OPEN").alias("open_readings"),
        F.count_if(c("status") == "CLOSED").alias("closed_readings"),
        F.count_if(c("available_bikes") == 0).alias("empty_readings"),
        F.count_if(c("available_bike_stands") == 0).alias("full_readings"),
        F.count_if(c("last_update").isNull() | (age_us > STALE_AFTER_SECONDS * 1_000_000)).alias("stale_readings"),
        F.count_if(inconsistent).alias("inconsistent_readings"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


# The same report stated in SQL over the raw readings, as an independent check.
BIKE_STATION_UPTIME_SQL = """
WITH r AS (SELECT DISTINCT * FROM bike_station_readings WHERE number IS NOT NULL)
SELECT number,
       count(*) AS readings,
       count(*) FILTER (WHERE status = 'OPEN') AS open_readings,
       count(*) FILTER (WHERE status = 'CLOSED') AS closed_readings,
       count(*) FILTER (WHERE available_bikes = 0) AS empty_readings,
       count(*) FILTER (WHERE available_bike_stands = 0) AS full_readings,
       count(*) FILTER (WHERE last_update IS NULL
                        OR epoch_us(fetched_at) - epoch_us(last_update) > 3600000000) AS stale_readings,
       count(*) FILTER (WHERE bike_stands IS NOT NULL AND available_bikes IS NOT NULL
                        AND available_bike_stands IS NOT NULL
                        AND available_bikes + available_bike_stands <> bike_stands) AS inconsistent_readings,
       min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM r
GROUP BY number
"""


def station_rebalancing_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes returned to and taken from each station per hour, from successive readings."""
    readings = layers.bike_readings(spark, data_dir).where(
        F.col("number").isNotNull() & F.col("last_update").isNotNull() & F.col("available_bikes").isNotNull())
    one = readings.groupBy("number", "last_update").agg(
        F.max(F.struct("fetched_at", (-F.col("available_bikes")).alias("neg"))).alias("_k"))
    kept = one.select("number", "last_update", (-F.col("_k.neg")).alias("available_bikes"))
    with_prev = series.with_previous(kept, ["number"], ["last_update"], ["available_bikes"],
                                     F.date_trunc("day", "last_update"))
    delta = F.col("available_bikes") - F.col("prev_available_bikes")
    hourly = with_prev.withColumn("hour", F.date_trunc("hour", "last_update")).groupBy("number", "hour").agg(
        F.count("*").alias("readings"),
        F.sum(F.when(delta > 0, delta).otherwise(F.lit(0))).alias("returned"),
        F.sum(F.when(delta < 0, -delta).otherwise(F.lit(0))).alias("taken"),
    )
    return hourly.select(
        "number", F.col("hour").cast("timestamp_ntz").alias("hour"), "readings",
        F.col("returned").cast("bigint"), F.col("taken").cast("bigint"),
        (F.col("returned") - F.col("taken")).cast("bigint").alias("net"))


# Attributes whose change starts a new version of a station.
STATION_ATTRIBUTES = ["name", "address", "lat", "lng", "bike_stands"]


def bike_station_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned station attributes: one row per run of identical name, address, position and stands.

    Per station and last_update the reading fetched last is kept (ties: least
    name, then address). A version starts at a reading whose attributes differ
    from the previous reading's, NULL equal to NULL; the next start closes it.
    """
    readings = layers.bike_readings(spark, data_dir).where(
        F.col("number").isNotNull() & F.col("last_update").isNotNull())
    newest_first = -F.unix_micros(F.col("fetched_at").cast("timestamp"))
    picked = readings.groupBy("number", "last_update").agg(F.min(F.struct(
        newest_first.alias("_f"), "name", "address", F.col("position.lat").alias("lat"),
        F.col("position.lng").alias("lng"), "bike_stands")).alias("_a"))
    kept = picked.select("number", "last_update", *[F.col(f"_a.{a}").alias(a) for a in STATION_ATTRIBUTES],
                         F.lit(True).alias("_seen"))
    with_prev = series.with_previous(kept, ["number"], ["last_update"], [*STATION_ATTRIBUTES, "_seen"],
                                     F.date_trunc("day", "last_update"))
    same = F.col("prev__seen").isNotNull()
    for a in STATION_ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.col(f"prev_{a}"))
    starts = with_prev.where(~same)
    # Version starts are few per station, so this window holds little.
    nxt = Window.partitionBy("number").orderBy("last_update")
    return starts.select(
        "number",
        F.col("last_update").alias("valid_from"),
        F.lead("last_update").over(nxt).alias("valid_to"),
        *STATION_ATTRIBUTES,
    )


def approx_station_availability_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per station: readings, approximate median and 90th percentile of available bikes, exact min and max.

    ``percentile_approx`` keeps a bounded sketch per station, merged across
    partitions, so no station's readings are ever gathered in one place.
    """
    readings = layers.bike_readings(spark, data_dir).where(
        F.col("number").isNotNull() & F.col("available_bikes").isNotNull())
    return readings.groupBy("number").agg(
        F.count("*").alias("readings"),
        F.percentile_approx("available_bikes", 0.5, accuracy).cast("bigint").alias("p50_bikes"),
        F.percentile_approx("available_bikes", 0.9, accuracy).cast("bigint").alias("p90_bikes"),
        F.min("available_bikes").cast("bigint").alias("min_bikes"),
        F.max("available_bikes").cast("bigint").alias("max_bikes"),
    )
