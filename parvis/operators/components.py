"""Connected components of an undirected graph held as DataFrames.

Edges are rewritten until every component is a star around its least node id.
Each round runs two steps: the large star links the greater neighbours of every
node to the least id in its neighbourhood, the small star then links the lesser
ones to it. Links always move to a root, never one step along a path, so even a
chain of thousands of nodes settles in about as many rounds as its length has
digits in base two. There is no cap on the rounds: the loop ends when a round
leaves the edges as they were.

Every step is a grouped ``min`` combined on the map side and an equi-join whose
hot keys adaptive execution splits. No round gathers a component into one task
or emits all pairs within it. Edges are cut from their lineage in the shared
checkpoint folder every round, so a lost executor never replays the iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from parvis.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where(F.col("b") > F.col("a")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def _settle(edges: DataFrame) -> DataFrame:
    """Star edges (a, b): every linked node a but the least of its component, and that least node b."""
    before = None
    while True:
        seen = Observation()
        edges = cut_lineage(edges.observe(
            seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x"),
            F.bit_xor(F.xxhash64("b", "a", F.lit(1))).alias("y")))
        now = seen.get
        if now == before or not now.get("n"):
            return edges
        before = now
        edges = _small_star(_large_star(edges))


def component_roots(edges: DataFrame) -> DataFrame:
    """node, component for every end of an edge (``src``, ``dst``); component is the least node reachable."""
    linked = edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).distinct()
    stars = _settle(linked)
    roots = stars.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, component (least node id in it), size (nodes in it).

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``. Edges
    whose ends are not both nodes are ignored; a node without edges is its own
    component of size 1.
    """
    vertices = nodes.select("node").where(F.col("node").isNotNull()).distinct()
    known = vertices.select(F.col("node").alias("_n"))
    e = edges.select("src", "dst")
    e = e.join(known, e["src"] == known["_n"], "left_semi").join(known, e["dst"] == known["_n"], "left_semi")
    labels = vertices.join(component_roots(e), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")
