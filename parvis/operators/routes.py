"""Shortest routes over weighted links, from one node to all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parvis.session import cut_lineage


def shortest_routes(nodes: DataFrame, links: DataFrame, start: str) -> DataFrame:
    """node, distance, previous for every row of ``nodes`` (node); the last two are null where no route leads.

    ``links`` has src, dst and a length above 0, and each link in both directions if
    it can be walked both ways. Every round extends only those routes that the round
    before found or shortened, and the last one shortens none, so routes may have any
    number of links.
    """
    links = cut_lineage(links.select("src", "dst", "length"))
    reached = cut_lineage(nodes.where(F.col("node") == start).select(
        "node", F.struct(F.lit(0.0).alias("distance"), F.lit(None).cast("string").alias("previous")).alias("route")))
    frontier = reached
    while not frontier.isEmpty():
        ahead = frontier.join(links, F.col("node") == F.col("src")).groupBy(F.col("dst").alias("node")).agg(
            F.min(F.struct((F.col("route.distance") + F.col("length")).alias("distance"), F.col("src").alias("previous"))).alias("new"))
        merged = cut_lineage(reached.join(ahead, "node", "full_outer").withColumn(
            "shorter", F.col("route").isNull() | F.coalesce(F.col("new.distance") < F.col("route.distance"), F.lit(False))).select(
            "node", F.when(F.col("shorter"), F.col("new")).otherwise(F.col("route")).alias("route"), "shorter"))
        reached, frontier = merged.select("node", "route"), merged.where("shorter").select("node", "route")
    return nodes.select("node").join(reached, "node", "left").select("node", "route.distance", "route.previous")
