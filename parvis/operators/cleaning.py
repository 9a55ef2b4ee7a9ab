"""Bronze → Silver cleaning: cast, filter, fill, one row per key, project.

Every cleaner is a ``DataFrame → DataFrame`` function. Filtering happens before
deduplication, so an invalid copy of a row never displaces a valid one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parvis.functions.geo import CITY_BOX, in_box
from parvis.functions.text import (
    is_blank,
    is_blank_unicode,
    parse_decimal,
    parse_int_truncated,
    parse_iso_date,
    trim_spaces,
)

# Silver column order of each entity.
SHOW_COLUMNS = [
    "id", "external_id", "title", "category", "venue_id", "date_start", "date_end", "time_start",
    "duration_minutes", "price_min", "price_max", "remaining_seats", "language", "pmr_accessible",
    "surtitled",
]
VENUE_COLUMNS = [
    "id", "name", "address", "city", "postal_code", "lat", "lon", "type", "capacity",
    "pmr_accessible", "pmr_spots", "phone", "website",
]
PARKING_COLUMNS = [
    "source_file", "id", "name", "lat", "lon", "capacity", "hourly_rate", "open_24h", "pmr_spots", "type",
]
BIKE_STATION_COLUMNS = [
    "id", "name", "lat", "lon", "capacity", "available_bikes", "available_docks", "network",
    "pmr_accessible",
]
BUS_STOP_COLUMNS = ["id", "name", "lat", "lon", "lines", "pmr_accessible", "shelter", "real_time_display"]

# Values filled into NULLs by the venue cleaner.
DEFAULT_CITY = "Avignon"
DEFAULT_POSTAL_CODE = "84000"

# Reasons a show row is dropped, in the order they are tested.
SHOW_REJECT_REASONS = ["null_id", "blank_title", "null_date_start", "null_venue_id"]


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the least copy by the remaining columns (NULLs first).

    A grouped ``min`` over a struct is aggregated partially on the map side, so
    a key holding a large share of the rows is combined before the shuffle and
    never gathered whole into one task. The pick is deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
    out = picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
    return out.select(*(order or df.columns))


def add_missing(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Add absent optional columns as typed NULLs."""
    for name, dtype in types.items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


# ---------------------------------------------------------------- shows

def parse_shows(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Typed show columns, parsed from Bronze text; nothing is dropped yet."""
    return df.select(
        *keep,
        "id", "external_id",
        trim_spaces("title").alias("title"),
        trim_spaces("category").alias("category"),
        "venue_id",
        parse_iso_date("date_start").alias("date_start"),
        parse_iso_date("date_end").alias("date_end"),
        F.col("time_start").cast("string").alias("time_start"),
        parse_int_truncated("duration_minutes").alias("duration_minutes"),
        parse_decimal("price_min").alias("price_min"),
        parse_decimal("price_max").alias("price_max"),
        parse_int_truncated("remaining_seats").alias("remaining_seats"),
        "language",
        F.col("pmr_accessible").try_cast("boolean").alias("pmr_accessible"),
        F.col("surtitled").try_cast("boolean").alias("surtitled"),
    )


def show_reject_reason(parsed: DataFrame | None = None) -> Column:
    """First failing rule of a parsed show row, NULL when it passes."""
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(is_blank("title"), F.lit("blank_title"))
        .when(F.col("date_start").isNull(), F.lit("null_date_start"))
        .when(F.col("venue_id").isNull(), F.lit("null_venue_id"))
    )


def valid_shows(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Parsed, filtered and filled show rows, every surviving copy kept."""
    parsed = parse_shows(df, keep)
    kept = parsed.where(
        F.col("id").isNotNull()
        & ~is_blank("title")
        & F.col("date_start").isNotNull()
        & F.col("venue_id").isNotNull()
    )
    return kept.withColumns({
        "price_min": F.coalesce("price_min", F.lit(0.0)),
        "price_max": F.coalesce("price_max", F.lit(0.0)),
        "remaining_seats": F.coalesce("remaining_seats", F.lit(0)),
    })


def clean_shows(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver shows: one row per id (per ``keep`` group, e.g. snapshot_date)."""
    keep = list(keep)
    return dedup_by_key(valid_shows(df, keep), keep + ["id"], keep + SHOW_COLUMNS)


# ---------------------------------------------------------------- located entities

def located_reject_reason(box=CITY_BOX) -> Column:
    """First failing rule of a located row: id, name, coordinates, box."""
    return (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(is_blank_unicode("name"), F.lit("blank_name"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("null_coordinates"))
        .when(~in_box("lat", "lon", box), F.lit("outside_box"))
    )


def _located_filter(df: DataFrame, box) -> DataFrame:
    return df.where(F.col("id").isNotNull() & ~is_blank_unicode("name") & in_box("lat", "lon", box))


def clean_venues(df: DataFrame, keep: Sequence[str] = (), box=CITY_BOX) -> DataFrame:
    """Silver venues: located rows in the box, defaults filled, one row per id."""
    keep = list(keep)
    df = add_missing(df, {"address": "string", "city": "string", "postal_code": "string",
                          "type": "string", "capacity": "int", "pmr_accessible": "boolean",
                          "pmr_spots": "int", "phone": "string", "website": "string"})
    typed = df.select(
        *keep,
        F.col("id").cast("string").alias("id"),
        F.col("name").cast("string").alias("name"),
        F.col("address").cast("string").alias("address"),
        F.col("city").cast("string").alias("city"),
        F.col("postal_code").cast("string").alias("postal_code"),
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lon").try_cast("double").alias("lon"),
        F.col("type").cast("string").alias("type"),
        F.col("capacity").try_cast("double").try_cast("int").alias("capacity"),
        F.col("pmr_accessible").cast("boolean").alias("pmr_accessible"),
        F.col("pmr_spots").try_cast("double").try_cast("int").alias("pmr_spots"),
        F.col("phone").cast("string").alias("phone"),
        F.col("website").cast("string").alias("website"),
    )
    kept = _located_filter(typed, box).withColumns({
        "name": trim_spaces("name"),
        "city": F.coalesce("city", F.lit(DEFAULT_CITY)),
        "postal_code": F.coalesce("postal_code", F.lit(DEFAULT_POSTAL_CODE)),
        "capacity": F.coalesce("capacity", F.lit(0)),
        "pmr_spots": F.coalesce("pmr_spots", F.lit(0)),
    })
    return dedup_by_key(kept, keep + ["id"], keep + VENUE_COLUMNS)


def venue_positions(df: DataFrame, box=CITY_BOX) -> DataFrame:
    """id, lat, lon of every venue that cleaning keeps; of several positions the least latitude, then longitude."""
    kept = _located_filter(df.select(
        "id", "name", F.col("lat").try_cast("double").alias("lat"), F.col("lon").try_cast("double").alias("lon")), box)
    return kept.groupBy("id").agg(F.min(F.struct("lat", "lon")).alias("at")).select("id", "at.lat", "at.lon")


def clean_parkings(df: DataFrame, keep: Sequence[str] = (), box=CITY_BOX) -> DataFrame:
    """Silver parkings keyed by (source_file, id); the rate may arrive under either name."""
    keep = list(keep)
    rate = "hourly_rate_eur" if "hourly_rate_eur" in df.columns else "hourly_rate"
    df = add_missing(df, {"source_file": "string", rate: "double", "open_24h": "boolean",
                          "pmr_spots": "int", "capacity": "int", "type": "string"})
    typed = df.select(
        *keep,
        F.col("source_file").cast("string").alias("source_file"),
        F.col("id").cast("string").alias("id"),
        F.col("name").cast("string").alias("name"),
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lon").try_cast("double").alias("lon"),
        F.col("capacity").try_cast("double").try_cast("int").alias("capacity"),
        F.col(rate).try_cast("double").alias("hourly_rate"),
        F.col("open_24h").cast("boolean").alias("open_24h"),
        F.col("pmr_spots").try_cast("double").try_cast("int").alias("pmr_spots"),
        F.col("type").cast("string").alias("type"),
    )
    kept = _located_filter(typed, box).withColumns({
        "name": trim_spaces("name"),
        "capacity": F.coalesce("capacity", F.lit(0)),
        "hourly_rate": F.coalesce("hourly_rate", F.lit(0.0)),
    })
    return kept.select(*keep, *PARKING_COLUMNS)


def clean_bike_stations(df: DataFrame, keep: Sequence[str] = (), box=CITY_BOX) -> DataFrame:
    """Silver bike stations: missing free docks derived, nothing filled, one row per id."""
    keep = list(keep)
    df = add_missing(df, {"available_docks": "int", "network": "string", "pmr_accessible": "boolean"})
    typed = df.select(
        *keep,
        F.col("id").cast("string").alias("id"),
        F.col("name").cast("string").alias("name"),
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lon").try_cast("double").alias("lon"),
        F.col("capacity").try_cast("double").try_cast("int").alias("capacity"),
        F.col("available_bikes").try_cast("double").try_cast("int").alias("available_bikes"),
        F.col("available_docks").try_cast("double").try_cast("int").alias("available_docks"),
        F.col("network").cast("string").alias("network"),
        F.col("pmr_accessible").cast("boolean").alias("pmr_accessible"),
    )
    derived = typed.withColumn(
        "available_docks",
        F.when(F.col("available_docks").isNull(), F.col("capacity") - F.col("available_bikes"))
        .otherwise(F.col("available_docks")),
    )
    kept = _located_filter(derived, box).withColumn("name", trim_spaces("name"))
    return dedup_by_key(kept, keep + ["id"], keep + BIKE_STATION_COLUMNS)


def clean_bus_stops(df: DataFrame, keep: Sequence[str] = (), box=CITY_BOX) -> DataFrame:
    """Silver bus stops: one row per id over all archives; lines pass through."""
    keep = list(keep)
    df = add_missing(df, {"lines": "array<string>", "pmr_accessible": "boolean",
                          "shelter": "boolean", "real_time_display": "boolean"})
    typed = df.select(
        *keep,
        F.col("id").cast("string").alias("id"),
        F.col("name").cast("string").alias("name"),
        F.col("lat").try_cast("double").alias("lat"),
        F.col("lon").try_cast("double").alias("lon"),
        F.col("lines").cast("array<string>").alias("lines"),
        F.col("pmr_accessible").cast("boolean").alias("pmr_accessible"),
        F.col("shelter").cast("boolean").alias("shelter"),
        F.col("real_time_display").cast("boolean").alias("real_time_display"),
    )
    kept = _located_filter(typed, box).withColumn("name", trim_spaces("name"))
    return dedup_by_key(kept, keep + ["id"], keep + BUS_STOP_COLUMNS)
