"""Clean and enrich jobs: Bronze → Silver tables → Gold ``events_enriched``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parvis.functions.geo import CITY_BOX
from parvis.operators import cleaning, enrich
from parvis.plans import layers
from parvis.sources import storage, tables


def shows_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, deduplicated Silver shows from the newest Bronze snapshot."""
    return layers.silver_shows(spark, data_dir)


def venues_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_venues(spark, data_dir)


def parkings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_parkings(spark, data_dir)


def bike_stations_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_bike_stations(spark, data_dir)


def bus_stops_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_bus_stops(spark, data_dir)


def events_enriched_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold table: every Silver show with its venue's name, address, location, access and capacity."""
    return enrich.enrich_shows(layers.silver_shows(spark, data_dir), layers.silver_venues(spark, data_dir))


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-snapshot show rows that cleaning drops, each with the first rule it fails."""
    return rejected_shows(layers.latest_show_records(spark, data_dir))


def rejected_shows(latest: DataFrame) -> DataFrame:
    """The Bronze show rows that cleaning drops, as they came, with the first rule each fails."""
    parsed = cleaning.parse_shows(latest, keep=[F.struct(*latest.columns).alias("_raw")])
    judged = parsed.select("_raw", cleaning.show_reject_reason().alias("reason"))
    return judged.where(F.col("reason").isNotNull()).select("_raw.*", "reason")


def run_clean(spark: SparkSession, bronze_root: str, silver_root: str, box=CITY_BOX, day=None) -> dict[str, int]:
    """Clean the newest written Bronze snapshots, or those of one ``day``, into the five Silver tables, replacing previous ones.

    Returns rows written per table.
    """
    root = silver_root.rstrip("/")
    cleaned = layers.silver_from_bronze(spark, bronze_root, box, day)
    return {name: storage.write_layer(df, f"{root}/{name}") for name, df in cleaned.items()}


def write_rejects(spark: SparkSession, bronze_root: str, silver_root: str) -> int:
    """Quarantine the show rows that cleaning dropped in a table beside Silver."""
    rejects = rejected_shows(layers.written_bronze(spark, bronze_root, layers.SHOWS_SOURCE))
    return storage.write_layer(rejects, f"{silver_root.rstrip('/')}/events_rejects")


def run_enrich(spark: SparkSession, silver_root: str, gold_root: str) -> int:
    """Join the written Silver shows and venues and write Gold ``events_enriched``.

    Fails naming the table when a Silver input is missing.
    """
    root = silver_root.rstrip("/")
    shows = tables.read_layer(spark, f"{root}/events", "events")
    venues = tables.read_layer(spark, f"{root}/venues", "venues")
    return storage.write_layer(enrich.enrich_shows(shows, venues), f"{gold_root.rstrip('/')}/events_enriched")
