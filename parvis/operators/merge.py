"""Idempotent keyed merges of a batch into a stored table, as set-based joins.

Every merge is ``(target, batch) → new target``: applying a batch twice equals
applying it once, an empty batch changes nothing and no row is ever deleted.
The result is meant to be written to a new location, never over the table it
was read from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_replace(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Whole-row upsert: batch rows replace stored rows with the same key (NULLs overwrite)."""
    keys = list(keys)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert_counts(target: DataFrame, batch: DataFrame, keys: Sequence[str], collection: str) -> DataFrame:
    """collection, inserted, modified, unchanged, total_after of a whole-row upsert.

    A key present in the target counts as modified when any column differs,
    NULL comparing equal to NULL.
    """
    keys = list(keys)
    rest = [c for c in batch.columns if c not in keys]
    t = target.select(*keys, F.struct(*rest).alias("_old"), F.lit(True).alias("_present"))
    b = batch.select(*keys, F.struct(*rest).alias("_new"))
    judged = b.join(t, keys, "left").select(
        F.when(F.col("_present").isNull(), F.lit("inserted"))
        .when(F.col("_new").eqNullSafe(F.col("_old")), F.lit("unchanged"))
        .otherwise(F.lit("modified")).alias("_s"))
    tagged = judged.unionByName(target.select(F.lit("stored").alias("_s")))
    counts = tagged.groupBy().agg(
        F.count_if(F.col("_s") == "inserted").alias("inserted"),
        F.count_if(F.col("_s") == "modified").alias("modified"),
        F.count_if(F.col("_s") == "unchanged").alias("unchanged"),
        F.count_if(F.col("_s") == "stored").alias("_t"),
    )
    return counts.select(
        F.lit(collection).alias("collection"), "inserted", "modified", "unchanged",
        (F.col("_t") + F.col("inserted")).alias("total_after"),
    )


def merge_properties(store: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Property-wise merge: a non-NULL batch value overwrites, a NULL keeps the stored value.

    Batch keys must be unique; new keys are inserted.
    """
    keys = list(keys)
    props = [c for c in batch.columns if c not in keys]
    s = store.select(*keys, *[F.col(p).alias(f"_old_{p}") for p in props])
    merged = batch.join(s, keys, "full_outer")
    return merged.select(*keys, *[F.coalesce(F.col(p), F.col(f"_old_{p}")).alias(p) for p in props])


def merge_property_counts(store: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per batch row: whether it creates a node, updates one (some property changes) or neither."""
    keys = list(keys)
    props = [c for c in batch.columns if c not in keys]
    s = store.select(*keys, F.lit(True).alias("_present"), *[F.col(p).alias(f"_old_{p}") for p in props])
    joined = batch.join(s, keys, "left")
    changes = [F.col(p).isNotNull() & ~F.col(p).eqNullSafe(F.col(f"_old_{p}")) for p in props]
    changed = F.lit(False)
    for c in changes:
        changed = changed | c
    return joined.select(
        *keys,
        F.col("_present").isNull().alias("created"),
        (F.col("_present").isNotNull() & changed).alias("updated"),
    )


def expand_edges(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stored-form edges, dangling edges).

    Edge ends match node ids under any label, so an id under two labels gives
    one stored edge per label pair: src_label, src, type, dst_label, dst.
    Dangling edges (an end matching no node) are returned apart.
    """
    ids = nodes.select(F.col("id").alias("_id"), F.col("label").alias("_label")).distinct()
    s = ids.select(F.col("_id").alias("src"), F.col("_label").alias("src_label"))
    d = ids.select(F.col("_id").alias("dst"), F.col("_label").alias("dst_label"))
    present = ids.select(F.col("_id").alias("_k")).distinct()
    sk = present.select(F.col("_k").alias("src"), F.lit(True).alias("_s_ok"))
    dk = present.select(F.col("_k").alias("dst"), F.lit(True).alias("_d_ok"))
    checked = edges.join(sk, "src", "left").join(dk, "dst", "left")
    dangling = checked.where(F.col("_s_ok").isNull() | F.col("_d_ok").isNull()).select(*edges.columns)
    live = checked.where(F.col("_s_ok") & F.col("_d_ok")).select(*edges.columns)
    expanded = live.join(s, "src").join(d, "dst").select("src_label", "src", "type", "dst_label", "dst")
    return expanded, dangling


def merge_edges(stored: DataFrame, edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new edge store, created edges, dangling edges); an edge already stored is not added again."""
    expanded, dangling = expand_edges(edges, nodes)
    key = ["src_label", "src", "type", "dst_label", "dst"]
    created = expanded.distinct().join(stored.select(*key), key, "left_anti")
    return stored.select(*key).unionByName(created), created, dangling
