"""Polled bike-station readings → latest state per station → Bronze bike stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parvis.functions.text import two_digit

# Operator network name of the shared bikes.
BIKE_NETWORK = "Vélopop"

READING_COLUMNS = [
    "number", "contract_name", "name", "address", "position", "bike_stands", "available_bikes",
    "available_bike_stands", "status", "last_update", "fetched_at",
]


def latest_readings(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per non-null station number (and ``keep`` columns), its reading with the greatest last_update.

    A NULL last_update ranks lowest and ties go to the greatest fetched_at.
    The grouped ``max`` of a struct ordered by (last_update, fetched_at, …)
    combines on the map side, so a station with a huge share of readings never
    lands whole in one task.
    """
    rest = [c for c in readings.columns if c not in ("number", "last_update", "fetched_at", *keep)]
    order = F.struct(
        F.col("last_update").isNotNull().alias("_has_update"),
        "last_update", "fetched_at", *rest,
    )
    latest = readings.where(F.col("number").isNotNull()).groupBy(*keep, "number").agg(F.max(order).alias("_r"))
    return latest.select(*keep, "number", *[F.col(f"_r.{c}").alias(c) for c in ["last_update", "fetched_at", *rest]])


def normalize_bike_stations(latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze bike station from each station's state reading; ``keep`` columns ride along."""
    capacity = F.coalesce(F.col("bike_stands").cast("int"), F.lit(0))
    bikes = F.coalesce(F.col("available_bikes").cast("int"), F.lit(0))
    return latest.select(
        *keep, F.concat(F.lit("velo_"), two_digit("number")).alias("id"),
        F.coalesce("name", F.lit("")).alias("name"),
        F.col("position.lat").alias("lat"),
        F.col("position.lng").alias("lon"),
        capacity.alias("capacity"),
        bikes.alias("available_bikes"),
        (capacity - bikes).alias("available_docks"),
        F.lit(False).alias("pmr_accessible"),
        F.lit(BIKE_NETWORK).alias("network"),
    )


def ingest_bike_stations(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return normalize_bike_stations(latest_readings(readings, keep), keep)
