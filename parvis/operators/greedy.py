"""Greedy choices made in parallel, with the result of making them one by one.

A greedy job takes the best candidate, then the best of what is left, and so on.
Whether a candidate is taken depends only on those that share something with it, so
every round takes all candidates at once that are better than whatever they compete
with. No task sees more than a group's partial minimum, and the number of rounds
follows the longest chain of competitors, not the number of choices.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from parvis.functions.geo import EARTH_RADIUS_M
from parvis.operators import proximity
from parvis.session import cut_lineage, scratch_path

FIRST_RADIUS_M = 250.0
RADIUS_GROWTH = 4
#: Decimals of a metre by which distances are compared.
TIE_DECIMALS = 6


def _counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` written to the shared checkpoint folder and read back, and its number of rows.

    A checkpoint would hand what Spark infers from a round's filters to the next
    round's plan, where it doubles each time; files begin afresh.
    """
    path, seen = scratch_path(df.sparkSession, "greedy"), Observation()
    df.observe(seen, F.count("*").alias("n")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get.get("n") or 0


def _moves(pairs: DataFrame) -> list[DataFrame]:
    """from_id, to_id, amount, distance_m of each round over ``pairs`` (order, from_id, to_id, surplus, need, distance_m)."""
    moves = []
    pairs, left = _counted(pairs)
    while left:
        first = lambda end: pairs.groupBy(end).agg(F.min("order").alias("order"))
        # The nearest partner of both its ends: nothing can take from either before.
        made = first("from_id").join(first("to_id"), "order").join(pairs.drop("from_id", "to_id"), "order").select(
            "from_id", "to_id", F.least("surplus", "need").alias("amount"), "distance_m")
        moves.append(made)
        given, got = made.select("from_id", F.col("amount").alias("given")), made.select("to_id", F.col("amount").alias("got"))
        rest = pairs.join(given, "from_id", "left").join(got, "to_id", "left").withColumns({
            "surplus": F.col("surplus") - F.coalesce("given", F.lit(0)), "need": F.col("need") - F.coalesce("got", F.lit(0))})
        pairs, left = _counted(rest.where("surplus > 0 AND need > 0").select(pairs.columns))
    return moves


def nearest_transfers(places: DataFrame, first_radius_m: float = FIRST_RADIUS_M) -> DataFrame:
    """from_id, to_id, amount, distance_m: what places with a surplus give to places in need, nearest pairs first.

    ``places`` has id, lat, lon and balance, positive where there is a surplus. Each
    pair in turn moves what the surplus and the need still left allow; equally distant
    pairs go by least from_id, then least to_id. Places without a position take no part.

    The search begins with near pairs and widens its radius for what is left. By then
    no surplus lies within the last radius of a need, so no search meets crowds of pairs.
    """
    located = places.where("lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND balance != 0")
    places = cut_lineage(located.select("id", "lat", "lon", F.col("balance").cast("long").alias("balance")))
    moved = places.sparkSession.createDataFrame(
        [], f"from_id {places.schema['id'].dataType.simpleString()}, to_id {places.schema['id'].dataType.simpleString()}, amount long, distance_m double")
    radius, farthest = first_radius_m, math.pi * EARTH_RADIUS_M * 1.01
    while True:
        ends = places.agg(F.count_if(F.col("balance") > 0).alias("givers"), F.count_if(F.col("balance") < 0).alias("takers")).first()
        if not ends.givers or not ends.takers:
            return moved
        givers, takers = places.where("balance > 0"), places.where("balance < 0")
        near = proximity.radius_pairs(givers, takers, radius).select(
            F.struct(F.round("distance_m", TIE_DECIMALS).alias("d"), F.col("left_id").alias("f"), F.col("right_id").alias("t")).alias("order"),
            F.col("left_id").alias("from_id"), F.col("right_id").alias("to_id"), "distance_m")
        pairs = near.join(givers.select(F.col("id").alias("from_id"), F.col("balance").alias("surplus")), "from_id").join(
            takers.select(F.col("id").alias("to_id"), (-F.col("balance")).alias("need")), "to_id")
        moves = _moves(pairs)
        if moves:
            made = cut_lineage(reduce(DataFrame.unionByName, moves))
            moved = moved.unionByName(made)
            ends = F.explode(F.array(F.struct(F.col("from_id").alias("id"), (-F.col("amount")).alias("change")),
                                     F.struct(F.col("to_id").alias("id"), F.col("amount").alias("change"))))
            change = made.select(ends.alias("e")).groupBy("e.id").agg(F.sum("e.change").alias("change"))
            places, _ = _counted(places.join(change, "id", "left").select(
                "id", "lat", "lon", (F.col("balance") + F.coalesce("change", F.lit(0))).alias("balance")).where("balance != 0"))
        if radius >= farthest:
            return moved
        radius = min(RADIUS_GROWTH * radius, farthest)


def greatest_cover(links: DataFrame) -> DataFrame:
    """rank, choice, added, covered: choices taken by how much they add to what earlier ones cover.

    ``links`` has choice, item and weight, one row for each item that a choice covers;
    an item has the same weight in all its rows. Ties go to the least choice. Taking
    ends when no choice would add anything.
    """
    links, left = _counted(links.where("weight > 0").select("choice", "item", F.col("weight").cast("long").alias("weight")))
    taken = links.select("choice", F.col("weight").alias("added")).limit(0)
    while left:
        gains = cut_lineage(links.groupBy("choice").agg(F.sum("weight").alias("gain"), F.count("*").alias("items")))
        order = F.struct((-F.col("gain")).alias("g"), "choice")
        best = links.join(gains, "choice").groupBy("item").agg(F.min(order).alias("b")).groupBy("b.choice").agg(F.count("*").alias("won"))
        # Best for each of its items, so that no rival can lower what it adds.
        made = cut_lineage(best.join(gains, "choice").where("won = items").select("choice", F.col("gain").alias("added")))
        taken = taken.unionByName(made)
        covered = links.join(made, "choice", "left_semi").select("item").distinct()
        links, left = _counted(links.join(covered, "item", "left_anti"))
    # What a choice adds never rises, so ranks and sums follow from the few distinct gains.
    steps = taken.groupBy("added").agg(F.count("*").alias("n"))
    before = Window.orderBy(F.desc("added")).rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.select("added", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("places"),
                         F.coalesce(F.sum(F.col("n") * F.col("added")).over(before), F.lit(0)).alias("sum"))
    place = F.row_number().over(Window.partitionBy("added").orderBy("choice"))
    return taken.withColumn("place", place).join(steps, "added").select(
        (F.col("places") + F.col("place")).cast("int").alias("rank"), "choice", "added", (F.col("sum") + F.col("added") * F.col("place")).alias("covered"))
