"""Data-quality jobs over Bronze records and Silver tables, and feed vocabulary profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parvis.functions.text import HH_MM_TEXT, is_blank_unicode
from parvis.operators import cleaning, quality
from parvis.plans import layers, programme
from parvis.sources import geojson, storage, tables

# Festival days every show date must fall in.
FESTIVAL_FIRST_DAY = dt.date(2026, 7, 5)
FESTIVAL_LAST_DAY = dt.date(2026, 7, 26)

# Fixed values the rules expect.
VENUE_CITY = "Avignon"
VENUE_POSTCODE = "84000"
BIKE_NETWORK = "Vélopop"

# Key columns checked for repeats, per entity.
UNIQUE_KEYS = {
    "shows": ["id", "external_id"],
    "venues": ["id"],
    "parkings": ["id"],
    "bike_stations": ["id"],
    "bus_stops": ["id"],
}

# Required fields of the Bronze records, per entity.
REQUIRED_FIELDS = {
    "shows": ["id", "external_id", "title", "category", "venue_id", "date_start", "date_end", "time_start",
              "duration_minutes", "price_min", "price_max", "remaining_seats", "pmr_accessible"],
    "venues": ["id", "name", "address", "city", "lat", "lon", "type", "capacity", "pmr_accessible"],
    "parkings": ["id", "name", "address", "lat", "lon", "capacity", "pmr_spots", "hourly_rate_eur", "open_24h"],
    "bike_stations": ["id", "name", "lat", "lon", "capacity", "available_bikes", "available_docks"],
    "bus_stops": ["id", "name", "lat", "lon", "lines", "pmr_accessible", "shelter"],
}


def bronze_entities(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The Bronze records each check reads: newest show snapshot and the four ingest outputs."""
    return {
        "shows": layers.latest_show_records(spark, data_dir),
        "venues": layers.bronze_venues(spark, data_dir),
        "parkings": layers.bronze_parkings(spark, data_dir),
        "bike_stations": layers.bronze_bike_stations(spark, data_dir),
        "bus_stops": layers.bronze_bus_stops(spark, data_dir),
    }


def _union(frames):
    out = None
    for df in frames:
        out = df if out is None else out.unionByName(df)
    return out


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = bronze_entities(spark, data_dir)
    return _union(quality.repeated_values(bronze[e], e, keys) for e, keys in UNIQUE_KEYS.items())


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = bronze_entities(spark, data_dir)
    return _union(quality.missing_counts(bronze[e], e, fields) for e, fields in REQUIRED_FIELDS.items())


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver shows whose non-empty venue_id matches no Silver venue."""
    return quality.orphans(layers.silver_shows(spark, data_dir), layers.silver_venues(spark, data_dir),
                           "venue_id", "id", ["id", "venue_id"])


def silver_rules() -> dict[str, dict]:
    """Row rules per Silver entity; a row violates a rule when it is false or NULL."""
    c = F.col
    first, last = F.lit(FESTIVAL_FIRST_DAY), F.lit(FESTIVAL_LAST_DAY)
    return {
        "shows": {
            "category_allowed": c("category").isin(*programme.CATEGORIES),
            "dates_in_festival": c("date_start").between(first, last) & c("date_end").between(first, last),
            "start_before_end": c("date_start") <= c("date_end"),
            "time_format": c("time_start").rlike(HH_MM_TEXT),
            "duration_positive": c("duration_minutes") > 0,
            "price_order": (c("price_min") >= 0) & (c("price_min") <= c("price_max")),
            "seats_not_negative": c("remaining_seats") >= 0,
        },
        "venues": {
            "capacity_positive": c("capacity") > 0,
            "no_spots_without_access": (c("pmr_spots") == 0) | c("pmr_accessible"),
            "city_fixed": c("city") == VENUE_CITY,
            "postcode_fixed": c("postal_code") == VENUE_POSTCODE,
        },
        "parkings": {
            "capacity_positive": c("capacity") > 0,
            "rate_not_negative": c("hourly_rate") >= 0,
        },
        "bike_stations": {
            "docks_add_up": (c("available_bikes") + c("available_docks")) == c("capacity"),
            "bikes_not_negative": c("available_bikes") >= 0,
            "network_fixed": c("network") == BIKE_NETWORK,
        },
        "bus_stops": {
            "has_line": F.size("lines") >= 1,
        },
    }


def _silver_by_entity(spark, data_dir):
    silver = layers.silver_tables(spark, data_dir)
    return {"shows": silver["events"], "venues": silver["venues"], "parkings": silver["parkings"],
            "bike_stations": silver["bike_stations"], "bus_stops": silver["bus_stops"]}


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = _silver_by_entity(spark, data_dir)
    return _union(quality.rule_violations(silver[e], e, rules) for e, rules in silver_rules().items())


def check_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver shows per category, plus free shows, free parkings and large parkings."""
    shows = layers.silver_shows(spark, data_dir)
    parkings = layers.silver_parkings(spark, data_dir)
    per_category = shows.groupBy("category").agg(F.count("*").alias("n")).select(
        F.lit("shows_in_category").alias("measure"), "category", "n")
    free_shows = shows.agg(F.count_if((F.col("price_min") == 0) & (F.col("price_max") == 0)).alias("n")).select(
        F.lit("free_shows").alias("measure"), F.lit(None).cast("string").alias("category"), "n")
    park = parkings.agg(F.count_if(F.col("hourly_rate") == 0).alias("free"),
                        F.count_if(F.col("capacity") >= 1000).alias("large"))
    park_rows = park.select(F.explode(F.array(
        F.struct(F.lit("free_parkings").alias("measure"), F.col("free").alias("n")),
        F.struct(F.lit("large_parkings").alias("measure"), F.col("large").alias("n")),
    )).alias("_m")).select("_m.measure", F.lit(None).cast("string").alias("category"), "_m.n")
    return per_category.unionByName(free_shows).unionByName(park_rows)


def quality_report_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long report: duplicate, missing-value, foreign-key and rule checks, every check listed."""
    unique_found = check_unique(spark, data_dir).groupBy("entity", "key_column").agg(
        F.count("*").alias("violations"))
    unique_all = spark.createDataFrame(
        [(e, k) for e, keys in UNIQUE_KEYS.items() for k in keys], "entity string, key_column string")
    unique = unique_all.join(unique_found, ["entity", "key_column"], "left").select(
        "entity", F.concat(F.lit("unique:"), "key_column").alias("check"),
        F.coalesce("violations", F.lit(0)).alias("violations"))
    required = check_required(spark, data_dir).select(
        "entity", F.concat(F.lit("required:"), "field").alias("check"), F.col("missing").alias("violations"))
    fk = check_foreign_key(spark, data_dir).agg(F.count("*").alias("violations")).select(
        F.lit("shows").alias("entity"), F.lit("venue_exists").alias("check"), "violations")
    rules = check_rules(spark, data_dir).select(
        "entity", F.concat(F.lit("rule:"), "rule").alias("check"), "violations")
    report = unique.unionByName(required).unionByName(fk).unionByName(rules)
    return report.select("entity", "check", F.col("violations").cast("bigint"),
                         (F.col("violations") == 0).alias("passed"))


def run_quality_report(spark: SparkSession, data_dir: str, report_path: str) -> int:
    """Write the long quality report as a table; returns its rows."""
    return storage.write_layer(quality_report_all_entities(spark, data_dir), report_path)


GEO_REASONS = ["null_id", "blank_name", "null_coordinates", "outside_box", "kept"]


def geo_rejects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per located entity and reason, rows the cleaners drop (first failing reason) or keep."""
    inputs = {
        "venues": layers.bronze_venues(spark, data_dir),
        "parkings": layers.bronze_parkings(spark, data_dir),
        "bike_stations": layers.bronze_bike_stations(spark, data_dir),
        "bus_stops": layers.bronze_bus_stops(spark, data_dir),
    }
    reason = F.coalesce(cleaning.located_reject_reason(), F.lit("kept"))
    judged = _union(df.select(F.lit(e).alias("entity"), reason.alias("reason")) for e, df in inputs.items())
    counted = judged.groupBy("entity", "reason").agg(F.count("*").alias("rows"))
    grid = spark.createDataFrame([(e, r) for e in inputs for r in GEO_REASONS], "entity string, reason string")
    return grid.join(counted, ["entity", "reason"], "left").select(
        "entity", "reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


# The tag profile stated in SQL over the raw elements, as an independent check.
OSM_TAG_PROFILE_SQL = r"""
WITH tags AS (
  SELECT snapshot_date, element_type, e.key AS tag_key, e.value AS value
  FROM osm_elements, UNNEST(map_entries(tags)) AS t(e)
), per_value AS (
  SELECT snapshot_date, element_type, tag_key, value, count(*) AS c FROM tags GROUP BY ALL
)
SELECT snapshot_date, element_type, tag_key,
       sum(c)::BIGINT AS elements,
       sum(CASE WHEN value IS NULL OR regexp_full_match(value, '\s*') THEN c ELSE 0 END)::BIGINT AS empty_values,
       count(value)::BIGINT AS distinct_values,
       arg_min(value, (-c, value)) FILTER (WHERE value IS NOT NULL) AS top_value,
       max(c) FILTER (WHERE value IS NOT NULL)::BIGINT AS top_value_rows
FROM per_value
GROUP BY ALL
"""


def osm_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract, element type and tag key: elements, blank values, distinct values, top value."""
    tags = layers.osm_elements(spark, data_dir).select(
        "snapshot_date", "element_type", F.explode("tags").alias("tag_key", "value"))
    per_value = tags.groupBy("snapshot_date", "element_type", "tag_key", "value").agg(F.count("*").alias("_c"))
    blank = F.col("value").isNull() | is_blank_unicode("value")
    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("_c")).alias("neg"), F.col("value").alias("v"))))
    profile = per_value.groupBy("snapshot_date", "element_type", "tag_key").agg(
        F.sum("_c").alias("elements"),
        F.sum(F.when(blank, F.col("_c")).otherwise(F.lit(0))).alias("empty_values"),
        F.count("value").alias("distinct_values"),
        top.alias("_top"),
    )
    return profile.select(
        "snapshot_date", "element_type", "tag_key",
        F.col("elements").cast("bigint"), F.col("empty_values").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
        F.col("_top.v").alias("top_value"), (-F.col("_top.neg")).cast("bigint").alias("top_value_rows"),
    )


def parking_property_keys_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    features = tables.read_table(spark, data_dir, tables.PARKING_FEATURES)
    return geojson.property_key_profile(features)
