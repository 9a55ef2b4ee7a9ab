"""Near-duplicate vectors by a dual traversal of cover trees, exact to the threshold.

On the unit sphere a cosine is a distance. A cover tree holds vectors in nested
levels: the centres of a level lie within its radius of every vector below them,
and the next level has half the radius. Walking two trees at once, a pair of
nodes is dropped as soon as the distance between their centres exceeds both
covering radii and the linking distance; what remains is compared in full.

Copies collapse into one vector first. The vectors of a label are dealt into
blocks of bounded size, and every pair of blocks is walked in a task of its own,
so a label with a third of all rows spreads over the cluster. A task returns link
counts and one link per vector towards its component, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parvis.llm.tables import written
from parvis.operators.components import component_roots

SIMILARITY = 0.93
BLOCK = 2048
_LEAF = 16


@dataclass
class Node:
    """``own``: rows of all vectors below; without children it is a leaf."""

    own: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def cover_tree(vectors: np.ndarray, own: np.ndarray | None = None, level: float = 1.0) -> Node:
    """A tree over unit vectors. Greedy centres: each vector joins the first one within the level's radius."""
    own = np.arange(len(vectors)) if own is None else own
    centre = vectors[own[0]]
    radius = float(_distances(vectors[own], centre[None]).max())
    node = Node(own, centre, radius, [])
    if len(own) <= _LEAF or radius < 1e-9:
        return node
    while level >= radius:
        level /= 2
    left = own
    while len(left):
        near = _distances(vectors[left], vectors[left[0]][None])[:, 0] <= level
        near[0] = True
        node.children.append(cover_tree(vectors, left[near], level / 2))
        left = left[~near]
    return node


def close_pairs(a: np.ndarray, b: np.ndarray | None, similarity: float) -> np.ndarray:
    """(row of a, row of b) for every pair with at least this cosine; within ``a``, each pair once, if b is None."""
    first = cover_tree(a)
    same, other = b is None, a if b is None else b
    reach = np.sqrt(2 - 2 * similarity) + 1e-6  # the cosine itself decides
    found, todo = [np.zeros((0, 2), np.int64)], [(first, first if same else cover_tree(b))]
    while todo:
        x, y = todo.pop()
        if not x.children and not y.children or len(x.own) * len(y.own) <= 4096:
            i, j = np.nonzero(a[x.own] @ other[y.own].T >= similarity)
            pairs = np.stack([x.own[i], y.own[j]], axis=1)
            found.append(pairs[pairs[:, 0] < pairs[:, 1]] if same and x is y else pairs)
            continue
        xs, ys = x.children or [x], y.children or [y]
        apart = _distances(np.array([n.centre for n in xs]), np.array([n.centre for n in ys]))
        bound = np.array([n.radius for n in xs])[:, None] + np.array([n.radius for n in ys]) + reach
        keep = apart <= bound
        if x is y:
            keep = np.triu(keep)
        # Nodes of one vector need no further walk: compare them all at once.
        single = np.array([len(n.own) == 1 for n in xs])[:, None] & np.array([len(n.own) == 1 for n in ys])
        i, j = np.nonzero(keep & single)
        p, q = np.array([n.own[0] for n in xs])[i], np.array([n.own[0] for n in ys])[j]
        linked = (np.einsum("ij,ij->i", a[p], other[q]) >= similarity) & ((p != q) | (not same))
        found.append(np.stack([p, q], axis=1)[linked])
        todo += [(xs[i], ys[j]) for i, j in zip(*np.nonzero(keep & ~single))]
    return np.concatenate(found)


def _least_reachable(n: int, pairs: np.ndarray) -> np.ndarray:
    """Per row the least row of its component."""
    root = np.arange(n)
    while len(pairs):
        low = root.copy()
        np.minimum.at(low, root[pairs[:, 0]], root[pairs[:, 1]])
        np.minimum.at(low, root[pairs[:, 1]], root[pairs[:, 0]])
        while (low != low[low]).any():
            low = low[low]
        if (low[root] == root).all():
            break
        root = low[root]
    return root


def vector_links(vectors: DataFrame, similarity: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """id, links (rows of other vectors within reach), root (an id that links lead to), in parts to be summed.

    ``vectors`` has columns id, group, unit (array of double, length 1) and rows
    (copies it stands for); only vectors of one group are compared.
    """
    parts = vectors.groupBy("group").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    dealt = vectors.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "group", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "id", "unit", "rows")

    def walk(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        part, ids, rows = (table[c].to_numpy() for c in ("part", "id", "rows"))
        unit = table["unit"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        order = np.argsort(ids)
        part, ids, rows, unit = part[order], ids[order], rows[order], unit[order]
        a, b = np.flatnonzero(part == i), np.flatnonzero(part == j)
        pairs = np.zeros((0, 2), np.int64)
        if len(a) and len(b):
            pairs = close_pairs(unit[a], None if i == j else unit[b], similarity)
            pairs = np.stack([a[pairs[:, 0]], b[pairs[:, 1]]], axis=1)
        links = np.bincount(pairs[:, 0], rows[pairs[:, 1]], len(ids)) + np.bincount(pairs[:, 1], rows[pairs[:, 0]], len(ids))
        some = np.flatnonzero(links)
        root = _least_reachable(len(ids), pairs)
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})

    return cells.groupBy("group", "i", "j").applyInArrow(walk, "id long, links long, root long")


def near_duplicate_vectors(rows: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """vec_id, n_links, component_id for every row of ``rows`` (vec_id, embedding, label).

    Vectors are compared if they have the same label and length. A vector that
    is null or zero or holds a null or non-finite component, and one without
    a label, links with nothing. So does a row without an id. Rows that repeat an
    id count as one vector per distinct content.
    """
    v = rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    sound = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & (norm > 0) & (norm < float("inf")))
    usable = v.where(F.coalesce(sound, F.lit(False)))
    distinct = written(usable.groupBy("label", "v").agg(F.min("vec_id").alias("id"), F.count("*").alias("rows")), "vectors")
    units = distinct.select("id", "rows", F.struct("label", F.size("v")).alias("group"),
                            F.transform("v", lambda x: x / norm).alias("unit"))
    found = written(vector_links(units, similarity), "vector-links")
    roots = component_roots(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    judged = distinct.join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("label").alias("_l"), F.col("v").alias("_v"), (F.col("rows") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    same = (v["label"] == judged["_l"]) & (v["v"] == judged["_v"]) & v["vec_id"].isNotNull()
    return v.join(judged, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Groups of near-equal embeddings of one label, and the one of each group to keep."""
    found = near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
