"""Great-circle geometry as native Spark expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from parvis.functions.text import ident

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6_371_000.0

# The festival city box: latitude and longitude bounds in degrees, inclusive.
CITY_BOX = (43.92, 43.96, 4.79, 4.83)

# Default walking radius in metres.
WALK_RADIUS_M = 500.0


def in_box_sql(lat: str, lon: str, box=CITY_BOX) -> str:
    lat_min, lat_max, lon_min, lon_max = box
    return (
        f"coalesce({lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon}) "
        f"AND {lat} >= {lat_min!r} AND {lat} <= {lat_max!r} AND {lon} >= {lon_min!r} AND {lon} <= {lon_max!r}, false)"
    )


def in_box(lat: str, lon: str, box=CITY_BOX) -> Column:
    """True when both coordinates lie in the box, bounds included; NULL or NaN fails."""
    return F.expr(in_box_sql(ident(lat), ident(lon), box))


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL text of the great-circle distance in metres: 2R·atan2(√a, √(1−a)).

    ``a`` is clamped into [0, 1] so rounding can never produce NaN; a NULL
    coordinate gives NULL.
    """
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    clamped = f"(CASE WHEN {a} < 0D THEN 0D WHEN {a} > 1D THEN 1D ELSE {a} END)"
    return f"(2D * {EARTH_RADIUS_M!r}D * atan2(sqrt({clamped}), sqrt(1D - {clamped})))"


def haversine_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance in metres between two points given by column names."""
    return F.expr(haversine_sql(*(ident(c) for c in (lat1, lon1, lat2, lon2))))


def chord_for_radius(radius_m: float) -> float:
    """Straight-line distance on the unit sphere spanned by an arc of ``radius_m``."""
    angle = min(max(radius_m, 0.0) / EARTH_RADIUS_M, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def cube_cell_sql(lat: str, lon: str, cell_size: float) -> list[str]:
    """SQL of the integer cube coordinates of a point on the unit sphere."""
    x = f"cos(radians({lat})) * cos(radians({lon}))"
    y = f"cos(radians({lat})) * sin(radians({lon}))"
    z = f"sin(radians({lat}))"
    return [f"CAST(floor(({c}) / {cell_size!r}D) AS BIGINT)" for c in (x, y, z)]
