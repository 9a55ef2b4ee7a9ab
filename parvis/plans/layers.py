"""Bronze and Silver layers built from a folder of landed raw tables.

Each function takes the SparkSession and the data folder and returns a lazy
DataFrame; nothing is written until a sink is called.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parvis.functions.geo import CITY_BOX
from parvis.operators import cleaning
from parvis.session import MissingInputError
from parvis.sources import bikes, geojson, gtfs, osm, tables


# Names under which each source is written to Bronze and reported in errors.
SHOWS_SOURCE = "events"
VENUES_SOURCE = "venues"
PARKINGS_SOURCE = "parkings"
BIKES_SOURCE = "bike_stations"
BUS_SOURCE = "transport"

# What the cleaners read of each written Bronze source. Numbers and flags of shows arrive as text.
BRONZE_SCHEMAS = {
    SHOWS_SOURCE: "id string, external_id string, title string, description string, category string, venue_id string, "
                  "date_start string, date_end string, time_start string, duration_minutes string, price_min string, "
                  "price_max string, remaining_seats string, language string, pmr_accessible string, surtitled string",
    VENUES_SOURCE: "id string, name string, address string, city string, postal_code string, lat double, lon double, "
                   "type string, capacity int, pmr_accessible boolean, pmr_spots int, phone string, website string",
    PARKINGS_SOURCE: "source_file string, id string, name string, lat double, lon double, capacity int, pmr_spots int, "
                     "hourly_rate_eur double, open_24h boolean",
    BIKES_SOURCE: "id string, name string, lat double, lon double, capacity int, available_bikes int, "
                  "available_docks int, pmr_accessible boolean, network string",
    BUS_SOURCE: "id string, name string, lat double, lon double, lines array<string>, pmr_accessible boolean, "
                "shelter boolean, real_time_display boolean",
}


def show_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.SHOW_RECORDS)


def latest_show_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest daily show snapshot, as landed; fails when there is none."""
    return tables.latest_slice(show_records(spark, data_dir), "snapshot_date", SHOWS_SOURCE)


def silver_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_shows(latest_show_records(spark, data_dir))


def osm_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.OSM_ELEMENTS)


def latest_osm_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.latest_slice(osm_elements(spark, data_dir), "snapshot_date", VENUES_SOURCE)


def bronze_venues(spark: SparkSession, data_dir: str, box=CITY_BOX) -> DataFrame:
    return osm.ingest_venues(latest_osm_elements(spark, data_dir), box)


def silver_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_venues(bronze_venues(spark, data_dir))


def latest_parking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = tables.read_table(spark, data_dir, tables.PARKING_FEATURES)
    return tables.latest_slice(features, "snapshot_date", PARKINGS_SOURCE)


def bronze_parkings(spark: SparkSession, data_dir: str) -> DataFrame:
    return geojson.normalize_parkings(latest_parking_features(spark, data_dir))


def silver_parkings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_parkings(bronze_parkings(spark, data_dir))


def bike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.BIKE_READINGS)


def bronze_bike_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes.ingest_bike_stations(bike_readings(spark, data_dir))


def silver_bike_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_bike_stations(bronze_bike_stations(spark, data_dir))


def gtfs_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.GTFS_ARCHIVES)


def bronze_bus_stops(spark: SparkSession, data_dir: str, box=CITY_BOX) -> DataFrame:
    return gtfs.ingest_bus_stops(gtfs_archives(spark, data_dir), box)


def silver_bus_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_bus_stops(bronze_bus_stops(spark, data_dir))


def silver_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five Silver tables by serving-collection name."""
    return {
        "events": silver_shows(spark, data_dir),
        "venues": silver_venues(spark, data_dir),
        "parkings": silver_parkings(spark, data_dir),
        "bike_stations": silver_bike_stations(spark, data_dir),
        "bus_stops": silver_bus_stops(spark, data_dir),
    }


def written_bronze(spark: SparkSession, bronze_root: str, source: str, day: dt.date | None = None) -> DataFrame:
    """Rows of a source's newest written Bronze snapshot; fails naming the source when there is none.

    With a ``day``, the rows of that day's snapshot, or none if nothing was written for it.
    """
    if day is None:
        return tables.read_latest_bronze(spark, bronze_root, source, BRONZE_SCHEMAS[source])
    try:
        return tables.read_bronze(spark, bronze_root, source, BRONZE_SCHEMAS[source]).where(F.col("snapshot_date") == F.lit(day))
    except MissingInputError:
        return spark.createDataFrame([], BRONZE_SCHEMAS[source])


def silver_from_bronze(spark: SparkSession, bronze_root: str, box=CITY_BOX, day: dt.date | None = None) -> dict[str, DataFrame]:
    """The five Silver tables cleaned from the newest written Bronze snapshots, or from those of one ``day``."""
    bronze = lambda source: written_bronze(spark, bronze_root, source, day)
    return {
        "events": cleaning.clean_shows(bronze(SHOWS_SOURCE)),
        "venues": cleaning.clean_venues(bronze(VENUES_SOURCE), box=box),
        "parkings": cleaning.clean_parkings(bronze(PARKINGS_SOURCE), box=box),
        "bike_stations": cleaning.clean_bike_stations(bronze(BIKES_SOURCE), box=box),
        "bus_stops": cleaning.clean_bus_stops(bronze(BUS_SOURCE), box=box),
    }
