"""Map-extract elements → venue candidates → Bronze venue records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parvis.functions.geo import CITY_BOX, in_box_sql
from parvis.functions.text import DECIMAL_TEXT, sql_string, strip_sql

# Tag values that make an element a venue candidate.
THEATRE_AMENITIES = ["theatre", "arts_centre"]
NODE_ONLY_AMENITY = "cinema"
CIVIC_BUILDING = "civic"

# Defaults applied to venue fields the map leaves out.
DEFAULT_CITY = "Avignon"
DEFAULT_POSTAL_CODE = "84000"
DEFAULT_VENUE_TYPE = "theatre"
ACCESSIBLE_WHEELCHAIR_VALUES = ["yes", "limited"]

VENUE_BRONZE_COLUMNS = [
    "id", "name", "address", "city", "postal_code", "lat", "lon", "type", "capacity",
    "pmr_accessible", "pmr_spots", "phone", "website",
]


def element_point(df: DataFrame) -> DataFrame:
    """Add ``point_lat`` and ``point_lon``: a node's own position, a way's or relation's centre."""
    return df.selectExpr(
        "*",
        "CASE WHEN element_type = 'node' THEN lat ELSE center.lat END AS point_lat",
        "CASE WHEN element_type = 'node' THEN lon ELSE center.lon END AS point_lon",
    )


def _tag(key: str) -> str:
    return f"try_element_at(tags, '{key}')"


def _in_list(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def venue_candidate_sql(box=CITY_BOX) -> str:
    """Theatres and arts centres (nodes, ways), cinemas (nodes), civic buildings (ways), in the box."""
    wanted = (
        f"coalesce((element_type IN ('node', 'way') AND {_tag('amenity')} IN ({_in_list(THEATRE_AMENITIES)})) "
        f"OR (element_type = 'node' AND {_tag('amenity')} = '{NODE_ONLY_AMENITY}') "
        f"OR (element_type = 'way' AND {_tag('building')} = '{CIVIC_BUILDING}'), false)"
    )
    return f"{wanted} AND {in_box_sql('point_lat', 'point_lon', box)}"


def filter_venue_elements(elements: DataFrame, box=CITY_BOX, keep: tuple[str, ...] = ()) -> DataFrame:
    """Venue candidates of an extract: element_id, element_type, lat, lon of its point, tags.

    ``keep`` names extra input columns carried through (such as snapshot_date).
    """
    return (
        element_point(elements)
        .where(venue_candidate_sql(box))
        .selectExpr(*keep, "element_id", "element_type", "point_lat AS lat", "point_lon AS lon", "tags")
    )


def _first_nonempty(*keys: str) -> str:
    return "coalesce(" + ", ".join(f"nullif({_tag(k)}, '')" for k in keys) + ")"


def normalize_venues(candidates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze venue records from venue candidates; unnamed elements are skipped."""
    capacity = f"trim({_tag('capacity')})"
    return (
        candidates.selectExpr("*", f"{strip_sql(_tag('name'))} AS _name")
        .where("_name IS NOT NULL AND length(_name) > 0")
        .selectExpr(
            *keep,
            "concat('osm_', CAST(element_id AS STRING)) AS id",
            "_name AS name",
            f"coalesce({_tag('addr:street')}, '') AS address",
            f"coalesce({_tag('addr:city')}, '{DEFAULT_CITY}') AS city",
            f"coalesce({_tag('addr:postcode')}, '{DEFAULT_POSTAL_CODE}') AS postal_code",
            "CAST(lat AS DOUBLE) AS lat",
            "CAST(lon AS DOUBLE) AS lon",
            f"coalesce({_tag('amenity')}, '{DEFAULT_VENUE_TYPE}') AS type",
            f"coalesce(CASE WHEN {capacity} RLIKE {sql_string(DECIMAL_TEXT)} "
            f"THEN try_cast(try_cast({capacity} AS DOUBLE) AS INT) END, 0) AS capacity",
            f"coalesce({_tag('wheelchair')} IN ({_in_list(ACCESSIBLE_WHEELCHAIR_VALUES)}), false) AS pmr_accessible",
            "0 AS pmr_spots",
            f"{_first_nonempty('phone', 'contact:phone')} AS phone",
            f"{_first_nonempty('website', 'contact:website')} AS website",
        )
    )


def ingest_venues(elements: DataFrame, box=CITY_BOX, keep: tuple[str, ...] = ()) -> DataFrame:
    """Candidate filter followed by normalisation; ``keep`` columns (e.g. snapshot_date) ride along."""
    return normalize_venues(filter_venue_elements(elements, box, keep), keep)
