"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget of words from its weight; budgets stop at a number of
epochs over the source and the excess is shared out again by weight. Whole epochs
are taken first. For the rest every document draws an exponential key divided by
its quality weight; in ascending order of keys documents are taken until the
budget is spent. The draw is a hash of the id, so reruns agree.

No source is ever sorted whole. Keys fall into buckets, whose word counts are
summed before the shuffle; the running sum over buckets shows the one in which
the budget ends, and only that one is sorted. What comes out is one row per
source, with the key at which it stops, against which every document is judged
where it lies.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from parvis.llm import words as W
from parvis.llm.tables import written

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
KEY_BUCKETS = 1 << 16


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words between white space; null has none."""
    return W.word_counts(texts)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: its words in a mix as large as all sources together.

    Sources in order of their names, null last, have the given weights in turn.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    s = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    s = s.withColumn("most", F.lit(float(max_epochs)) * F.col("source_size"))
    # Sources reach their limit in the order of most / weight. With those before it at
    # their limits, each leaves some share per weight to the others; the greatest holds.
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    s = s.withColumn("share", (F.sum("source_size").over(everything) - before) / left)
    return s.select("source", "source_size", F.least(
        "most", F.max("share").over(everything) * F.col("weight")).alias("target"))


def sampling_key(id_col: Column, quality: Column, seed: int = 0) -> Column:
    """An exponential draw divided by the quality weight; a weight of 0, below or null puts a document last."""
    uniform = (F.shiftrightunsigned(F.xxhash64(id_col.cast("string"), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.when(quality > 0, -F.log(uniform) / quality).otherwise(F.lit(float("inf")))


def _bucket(key: Column) -> Column:
    return F.least(F.floor((1 - F.exp(-key)) * KEY_BUCKETS), F.lit(KEY_BUCKETS - 1)).cast("int")


def plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source: source, source_size, target, epochs, and the last key and id of the partial epoch.

    ``sized`` has columns id, source, size and key.
    """
    s = sized.withColumn("bucket", _bucket(F.col("key")))
    buckets = s.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    in_order = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    running = buckets.withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
    t = targets.withColumnRenamed("source", "_s")
    ends = running.join(t, F.col("source").eqNullSafe(F.col("_s"))).where("before <= rest").groupBy("_s").agg(
        F.max(F.struct("bucket", "before", "rest")).alias("end")).select("_s", "end.*")
    last = s.join(ends.withColumnRenamed("bucket", "_b"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("bucket") == F.col("_b")))
    by_key = Window.partitionBy("source").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    taken = last.withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(by_key), F.lit(0))).where(
        F.col("before") + F.col("size") / 2 <= F.col("rest"))
    stops = taken.groupBy("_s").agg(F.max(F.struct("key", F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"))).alias("stop"))
    stops = ends.select("_s", F.col("bucket").alias("stop_bucket")).join(
        stops.withColumnRenamed("_s", "_t"), F.col("_s").eqNullSafe(F.col("_t")), "left").drop("_t")
    return targets.join(stops, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s", "rest")


def copies(id_col: Column, key: Column) -> Column:
    """How often a document is taken, beside the plan's row of its source."""
    own, bucket = F.struct(key.alias("key"), F.coalesce(id_col.cast("string"), F.lit("")).alias("id")), _bucket(key)
    partial = (bucket < F.col("stop_bucket")) | ((bucket == F.col("stop_bucket")) & (own <= F.col("stop")))
    return (F.col("epochs") + F.coalesce(partial, F.lit(False)).cast("int")).cast("int")


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (with column id) and ``quality``: 2 where labelled good, 0.5 where labelled bad, else 1."""
    judged = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(F.min("quality").alias("_q"))
    quality = F.when(F.col("_q") == 1, 2.0).when(F.col("_q") == 0, 0.5).otherwise(1.0)
    return docs.join(judged, F.col("id") == F.col("_id"), "left").withColumn("quality", quality).drop("_id", "_q")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """id, size, source_size, target and copies of every row of ``docs`` (id, size in words, source, quality).

    A document is taken whole or not at all, so a source comes within half a
    document of its target. Rows that share an id are drawn together; rows
    without an id are drawn as one.
    """
    sized = written(docs.select("id", "source", "size", sampling_key(F.col("id"), F.col("quality"), seed).alias("key")), "mix-sizes")
    per_source = plan(sized, weights, max_epochs).withColumnRenamed("source", "_source")
    return sized.join(per_source, F.col("source").eqNullSafe(F.col("_source"))).select(
        "id", "size", "source_size", "target", copies(F.col("id"), F.col("key")).alias("copies"))


def mix_documents(spark, sf_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources at their target weights takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        F.col("doc_id").alias("id"), "source", word_count("text").alias("size"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return mix(with_quality(docs, labels)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
