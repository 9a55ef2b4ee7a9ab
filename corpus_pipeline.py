"""From raw documents to training data: reject, deduplicate, decontaminate, mix and encode.

``STAGES`` names the steps in order. Each takes (spark, docs, sf_dir), where
``docs`` is what the step before kept and ``sf_dir`` the folder with labels and
benchmark, and returns a DataFrame; all but the last return the columns of ``docs``.
Lists of documents to keep or drop grow with the corpus, so joins with them are
sort-merge joins at every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parvis.llm import decontaminate, mixing, simhash, token_archive, toxicity
from parvis.llm.tables import written


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model finds no more likely toxic than not."""
    score = toxicity.score(toxicity.train_on_folder(spark, sf_dir, docs))
    return docs.where(score("text") < 0.5)


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _beside(docs: DataFrame, **columns: Column) -> DataFrame:
    """``docs`` as one column ``doc`` and further columns, whose names can't clash with its own."""
    return docs.select(F.struct("*").alias("doc"), *[c.alias(name) for name, c in columns.items()])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the least id, or any if none has an id.

    Ids may be missing or repeat, so each row gets a key of its own. The keys are
    written with the rows, since they could change if the rows were read anew.
    """
    row = _free_name(docs, "row")
    keyed = written(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    # Rows without an id come last in this order.
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    dropped = simhash.near_duplicates(keyed.select(order.alias("doc_id"), "text")).where(
        "doc_id.row != component_id.row").select(F.col("doc_id.row").alias(row))
    return keyed.join(dropped.hint("merge"), row, "left_anti").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark.

    Only the text decides, so texts are told apart by their hash. Rows without an
    id are searched like any other, and so are benchmark items without one.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select(F.xxhash64("text").alias("item_id"), "text")
    leaks = decontaminate.contamination(docs.select(F.xxhash64("text").alias("doc_id"), "text"), items)
    leak = _free_name(docs, "leak")
    return docs.withColumn(leak, F.xxhash64("text")).join(
        leaks.select(F.col("doc_id").alias(leak)).hint("merge"), leak, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a mix at the sources' target weights takes, repeated for each epoch over them.

    Rows are drawn by their id and text, so only rows alike in both are drawn together.
    """
    draw = F.xxhash64("doc_id", "text")
    sizes = docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count("text").alias("size"), draw.alias("draw"))
    judged = mixing.with_quality(sizes, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    sized = written(judged.select(
        F.col("draw").alias("id"), "source", "size", mixing.sampling_key(F.col("draw"), F.col("quality")).alias("key")), "mix-sizes")
    # Once written, its size is known: a row per source, so most often small enough to send to every task.
    per_source = written(mixing.plan(sized).withColumnRenamed("source", "planned"), "mix-plan")
    keys = sized.groupBy(F.col("id").alias("draw")).agg(F.min("key").alias("key")).hint("merge")
    taken = _beside(docs, draw=draw).join(keys, "draw").join(per_source, F.col("doc.source").eqNullSafe(F.col("planned")))
    copies = mixing.copies(F.col("draw"), F.col("key"))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), copies))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids to an archive; where each document's ids lie in it."""
    return token_archive.archive_table(docs.select(F.col("doc_id").alias("id"), "text"))


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("keep one of near copies", keep_one_of_near_copies),
    ("remove benchmark leaks", remove_benchmark_leaks),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each starts from the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
