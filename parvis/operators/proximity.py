"""Geodesic radius join, proximity lists and nearest points, as equi-joins.

Points are mapped to the unit sphere and bucketed into cubes whose side is the
chord of the radius. Two points within the radius differ by at most one cube on
each axis, so one side is replicated to its 27 neighbouring cubes and joined on
the cube; the exact great-circle test then filters. Each pair meets exactly
once, and poles or the antimeridian need no special case.

Points of one city crowd into few cubes, so the stream side also carries a
deterministic salt (a hash of its key) and the replicated side is copied once
per salt value: a dense cube is spread over ``salt_buckets`` tasks instead of
one. Adaptive execution splits whatever skew remains.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from parvis.functions.geo import EARTH_RADIUS_M, WALK_RADIUS_M, chord_for_radius, cube_cell_sql, haversine_sql
from parvis.functions.text import ident
from parvis.session import cut_lineage

# Relative slack on the cube side so rounding never separates a pair at the radius.
CELL_SLACK = 1e-9

# Every neighbouring cube offset, (dx, dy, dz) in {-1, 0, 1}³.
NEIGHBOUR_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]

DEFAULT_SALT_BUCKETS = 4

# Kinds of point of interest near a venue.
POI_KINDS = ["parking", "bike_station", "bus_stop"]


def cell_size(radius_m: float) -> float:
    return chord_for_radius(radius_m) * (1 + CELL_SLACK) + 1e-12


# SQL of the 27 neighbouring cube offsets, exploded on the replicated side.
NEIGHBOURS_SQL = "array(" + ", ".join(
    f"named_struct('dx', {dx}L, 'dy', {dy}L, 'dz', {dz}L)" for dx, dy, dz in NEIGHBOUR_OFFSETS) + ")"


def radius_pairs(
    left: DataFrame,
    right: DataFrame,
    radius_m: float = WALK_RADIUS_M,
    left_cols: tuple[str, str, str] = ("id", "lat", "lon"),
    right_cols: tuple[str, str, str] = ("id", "lat", "lon"),
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    same: tuple[str, ...] = (),
) -> DataFrame:
    """Every (left, right) pair within ``radius_m``: left_id, right_id, distance_m.

    Only rows that are equal in the columns ``same`` are compared.

    ``left`` is the streamed side; ``right`` is replicated to neighbouring cubes.
    Rows with a NULL or NaN coordinate match nothing.
    """
    size = cell_size(radius_m)
    lid, llat, llon = (ident(c) for c in left_cols)
    rid, rlat, rlon = (ident(c) for c in right_cols)
    salts = max(1, int(salt_buckets))
    alike = [f"_same{i}" for i in range(len(same))]
    equal = [f"{ident(c)} AS {name}" for c, name in zip(same, alike)]

    def located(lat, lon):
        return f"{lat} IS NOT NULL AND {lon} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lon})"

    lx, ly, lz = cube_cell_sql(llat, llon, size)
    lpts = left.where(located(llat, llon)).selectExpr(
        f"{lid} AS left_id", f"{llat} AS _llat", f"{llon} AS _llon",
        f"{lx} AS _lcx", f"{ly} AS _lcy", f"{lz} AS _lcz", *equal,
        f"CAST(pmod(xxhash64({lid}), {salts}) AS INT) AS _salt",
    )
    rx, ry, rz = cube_cell_sql(rlat, rlon, size)
    rpts = right.where(located(rlat, rlon)).selectExpr(
        f"{rid} AS right_id", f"{rlat} AS _rlat", f"{rlon} AS _rlon",
        f"{rx} AS _rcx", f"{ry} AS _rcy", f"{rz} AS _rcz", *equal,
    )
    replicated = (
        rpts.selectExpr("*", f"explode({NEIGHBOURS_SQL}) AS _o")
        .selectExpr(
            "right_id", "_rlat", "_rlon", *alike,
            "_rcx + _o.dx AS _lcx", "_rcy + _o.dy AS _lcy", "_rcz + _o.dz AS _lcz",
            f"explode(sequence(0, {salts - 1})) AS _salt",
        )
    )
    joined = lpts.join(replicated, ["_lcx", "_lcy", "_lcz", "_salt", *alike])
    dist = haversine_sql("_llat", "_llon", "_rlat", "_rlon")
    return joined.selectExpr("left_id", "right_id", f"{dist} AS distance_m").where(f"distance_m <= {radius_m!r}D")


def with_cell(points: DataFrame, radius_m: float) -> DataFrame:
    """``points`` (lat, lon, ...) that have a position, with the ``cell`` of the map that each lies in."""
    x, y, z = cube_cell_sql("lat", "lon", cell_size(radius_m))
    located = points.where("lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)")
    return located.withColumn("cell", F.expr(f"struct({x} AS x, {y} AS y, {z} AS z)"))


def with_cells_around(points: DataFrame, radius_m: float) -> DataFrame:
    """``points`` once for every ``cell`` that may hold something within ``radius_m`` of them."""
    around = with_cell(points, radius_m).withColumn("_o", F.explode(F.expr(NEIGHBOURS_SQL)))
    return around.withColumn("cell", F.expr("struct(cell.x + _o.dx AS x, cell.y + _o.dy AS y, cell.z + _o.dz AS z)")).drop("_o")


def poi_union(parkings: DataFrame, bikes: DataFrame, buses: DataFrame) -> DataFrame:
    """Tagged union of the three point kinds: poi_kind, poi_id, lat, lon.

    A parking's id is only unique within its source document, so its point id
    is ``source_file:id``.
    """
    return (
        parkings.select(F.lit("parking").alias("poi_kind"),
                        F.concat_ws(":", "source_file", "id").alias("poi_id"), "lat", "lon")
        .unionByName(bikes.select(F.lit("bike_station").alias("poi_kind"), F.col("id").alias("poi_id"), "lat", "lon"))
        .unionByName(buses.select(F.lit("bus_stop").alias("poi_kind"), F.col("id").alias("poi_id"), "lat", "lon"))
    )


def venue_poi_pairs(venues: DataFrame, pois: DataFrame, radius_m: float = WALK_RADIUS_M) -> DataFrame:
    """venue_id, poi_kind, poi_id, distance_m for every venue–point pair within the radius."""
    keyed = pois.select(F.concat_ws("\u0001", "poi_kind", "poi_id").alias("_k"), "lat", "lon")
    pairs = radius_pairs(venues, keyed, radius_m, ("id", "lat", "lon"), ("_k", "lat", "lon"))
    parts = F.split("right_id", "\u0001", 2)
    return pairs.select(
        F.col("left_id").alias("venue_id"),
        parts[0].alias("poi_kind"),
        parts[1].alias("poi_id"),
        "distance_m",
    )


def proximity_lists(venues: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per venue with sorted, distinct point ids of each kind (empty when none)."""
    lists = pairs.groupBy("venue_id").agg(*[
        F.array_sort(F.collect_set(F.when(F.col("poi_kind") == k, F.col("poi_id")))).alias(f"_{k}")
        for k in POI_KINDS
    ])
    empty = F.array().cast("array<string>")
    return (
        venues.select(F.col("id").alias("venue_id"))
        .join(lists, "venue_id", "left")
        .select(
            "venue_id",
            F.coalesce("_parking", empty).alias("nearby_parkings"),
            F.coalesce("_bike_station", empty).alias("nearby_bike_stations"),
            F.coalesce("_bus_stop", empty).alias("nearby_bus_stops"),
        )
    )


def nearest_points(
    venues: DataFrame,
    pois: DataFrame,
    start_radius_m: float = WALK_RADIUS_M,
    growth: float = 4.0,
    tie_m: float = 1e-6,
) -> DataFrame:
    """Per venue and point kind, the nearest point however far: venue_id, poi_kind, poi_id, distance_m.

    Searches by expanding radius: at each step, venues and kinds not yet
    resolved are radius-joined; a match found within the radius is the global
    nearest, since every point within it was compared. Unresolved pairs are
    retried at ``growth`` times the radius until the radius spans the sphere.
    Distances within ``tie_m`` are ties, won by the least poi_id.
    """
    located_venues = cut_lineage(
        venues.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("id", "lat", "lon"))
    points = cut_lineage(pois.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                         .select("poi_kind", "poi_id", "lat", "lon"))
    kinds_present = points.select("poi_kind").distinct()
    # Each venue is paired with the (at most three) kinds that have a located point.
    wanted = (
        located_venues.select(F.col("id").alias("venue_id"),
                              F.explode(F.array(*[F.lit(k) for k in POI_KINDS])).alias("poi_kind"))
        .join(kinds_present, "poi_kind", "left_semi")
    )

    radius = start_radius_m
    found = None
    max_radius = math.pi * EARTH_RADIUS_M * 1.01
    left = Observation()
    pending = cut_lineage(wanted.observe(left, F.count(F.lit(1)).alias("n")))
    # Every round's inputs are cut from their lineage, so a round's plan never
    # nests the plans of the rounds before it; the rows still pending are
    # counted while they are written.
    while (left.get.get("n") or 0) > 0:
        todo_venues = located_venues.join(pending.select(F.col("venue_id").alias("id")).distinct(), "id", "left_semi")
        pairs = venue_poi_pairs(todo_venues, points, radius).join(pending, ["venue_id", "poi_kind"], "left_semi")
        best = cut_lineage(_nearest_of(pairs, tie_m))
        found = best if found is None else found.unionByName(best)
        if radius >= max_radius:
            break
        left = Observation()
        pending = cut_lineage(pending.join(best.select("venue_id", "poi_kind"), ["venue_id", "poi_kind"], "left_anti")
                              .observe(left, F.count(F.lit(1)).alias("n")))
        radius = min(radius * growth, max_radius)
    if found is None:
        found = wanted.select("venue_id", "poi_kind", F.lit(None).cast("string").alias("poi_id"),
                              F.lit(None).cast("double").alias("distance_m")).limit(0)
    return found


def _nearest_of(pairs: DataFrame, tie_m: float) -> DataFrame:
    least = pairs.groupBy("venue_id", "poi_kind").agg(F.min("distance_m").alias("_dmin"))
    close = pairs.join(least, ["venue_id", "poi_kind"]).where(F.col("distance_m") <= F.col("_dmin") + tie_m)
    pick = close.groupBy("venue_id", "poi_kind").agg(F.min(F.struct("poi_id", "distance_m")).alias("_b"))
    return pick.select("venue_id", "poi_kind", F.col("_b.poi_id").alias("poi_id"), F.col("_b.distance_m").alias("distance_m"))
