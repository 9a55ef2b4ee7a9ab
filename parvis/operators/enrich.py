"""Shows enriched with their venue's location, capacity and access."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parvis.operators.cleaning import SHOW_COLUMNS

# Venue columns appended to each show, as (output name, venue column).
VENUE_FIELDS = [
    ("venue_name", "name"), ("venue_address", "address"), ("venue_lat", "lat"), ("venue_lon", "lon"),
    ("venue_pmr_accessible", "pmr_accessible"), ("venue_capacity", "capacity"),
]


def enrich_shows(shows: DataFrame, venues: DataFrame) -> DataFrame:
    """Left equi-join of shows to venues on ``venue_id = id``; no show is lost or repeated.

    Venues are unique on id, so the row count equals the show count. Spark picks
    a broadcast join at run time only when the venue side proves small; otherwise
    a sort-merge join runs, with adaptive skew splitting for a venue that hosts a
    large share of all shows.
    """
    v = venues.select(F.col("id").alias("_vid"), *[F.col(src).alias(dst) for dst, src in VENUE_FIELDS])
    joined = shows.join(v, shows["venue_id"] == v["_vid"], "left")
    return joined.select(*SHOW_COLUMNS, *[dst for dst, _ in VENUE_FIELDS])
