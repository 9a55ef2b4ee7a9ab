"""Token counts of texts through a cache of counts by content.

The cache is a Parquet table of counts keyed by the digest of a text and the
digest of the tokenizer's file. Texts are joined to it by both; of those it
lacks, each distinct one is encoded once and its count appended. Repeated texts,
later runs over grown data and other tables thus cost a digest and a join.

A text's content is its exact UTF-8 bytes with null as empty: white space and
case change the tokens, so nothing else may be folded. Copies meet on the map
side before the shuffle, so a text that fills a third of all rows is one row per
task by then.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parvis.llm.encoding import encoder, read_tokenizer, tokenizer_digest
from parvis.llm.tables import written
from parvis.llm.words import slices
from parvis.session import scratch_path

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"


def count_tokens(docs: DataFrame, file: str, cache: str) -> DataFrame:
    """id, n_bytes and n_tokens for every row of ``docs`` (id, text).

    ``file`` is the content of a tokenizer file that keeps white space; ``cache``
    is the folder of the cache, which this call extends and may create.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(file)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    keyed = docs.select("id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.unhex(F.sha2("text", 256)))
    known = lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    missing = keyed.join(known().select("content"), "content", "left_anti").groupBy("content").agg(F.first("text").alias("text"))
    shared = spark.sparkContext.broadcast(file)

    def count(batches):
        e = encoder(shared.value, spaces_count=True)
        for batch in batches:
            sizes = [len(x) // e.dtype.itemsize for _, part in slices(batch.column(1)) for x in e.encode(part)]
            yield pa.record_batch([batch.column(0), pa.array([version] * len(sizes), pa.string()),
                                   pa.array(np.array(sizes, np.int64))], ["content", "tokenizer", "n_tokens"])

    missing.mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache)
    # Two runs at once may both have appended a text. Starting from files, Spark can split the join where a text has many copies.
    counts = written(known().groupBy("content").agg(F.max("n_tokens").alias("n_tokens")), "distinct-counts")
    return keyed.select("id", "content", F.octet_length("text").cast("long").alias("n_bytes")).join(
        counts, "content").select("id", "n_bytes", "n_tokens")


def count_document_tokens(spark, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's context."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    counted = count_tokens(docs, read_tokenizer("byte_bpe_50k.json"), scratch_path(spark, "token-counts"))
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
