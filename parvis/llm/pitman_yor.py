"""Probability of texts under a hierarchical Pitman-Yor model of words.

Words are customers of restaurants, one for each preceding word; all restaurants
share a parent for any context, whose own base is uniform over the known words and
one unknown. Gibbs sampling reseats each word's customers given the others' tables,
sweep after sweep; predictive probabilities are averaged over the sweeps after the first.

Pairs of a word and the one before it, contexts and words grow with the corpus, so
each stays in a table. Only pairs seen more than once can take a varying number of
tables, so only they are seated anew. Frequent pairs, at most ``FREQUENT_PAIRS`` by
construction, travel to the tasks and are scored there; occurrences of the others
are joined with the table, where none of them can be a hot key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parvis.llm import words as W
from parvis.llm.tables import written

DISCOUNT = 0.75
STRENGTH = 1.0
SWEEPS = 3
#: A pair is frequent if it makes up at least this part of all tokens.
FREQUENT_PAIRS = 100_000
_END = np.uint64(0)
_TEXT_BYTES = 16 << 20


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word hash, hash of the word before) of every word and the end that follows each text."""
    w = W.words(texts)
    ends = np.searchsorted(w.doc, np.arange(len(texts)), "right")
    hashes, doc = np.insert(w.hash, ends, _END), np.insert(w.doc, ends, np.arange(len(texts)))
    return doc, hashes, np.concatenate([[_END], hashes[:-1]])


def _pair_keys(context: np.ndarray, words: np.ndarray) -> np.ndarray:
    return context ^ (words << np.uint64(17) | words >> np.uint64(47))


def _pair_key() -> Column:
    """The same key as ``_pair_keys``, from the columns context and word."""
    return F.col("context").bitwiseXOR(F.shiftleft("word", 17).bitwiseOR(F.shiftrightunsigned("word", 47)))


def pair_counts(docs: DataFrame) -> DataFrame:
    """context, word, n (occurrences in training texts) and seen (in all) for every pair in ``docs`` (text, held_out)."""
    def count(batches):
        for batch in batches:
            held_out = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for start, part in W.slices(batch.column(0), _TEXT_BYTES):
                doc, words, context = _tokens(part)
                _, first, which = np.unique(_pair_keys(context, words), return_index=True, return_inverse=True)
                n = np.bincount(which, ~held_out[start + doc], len(first)).astype(np.int64)
                yield pa.record_batch([pa.array(context[first].view(np.int64)), pa.array(words[first].view(np.int64)),
                                       pa.array(n), pa.array(np.bincount(which, minlength=len(first)))], ["context", "word", "n", "seen"])

    pairs = docs.select("text", "held_out").mapInArrow(count, "context long, word long, n long, seen long")
    return pairs.groupBy("context", "word").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def _draws(words: np.ndarray, context: np.ndarray, step: int) -> np.ndarray:
    """Uniform draws that depend on nothing but the word, its context and the step."""
    with np.errstate(over="ignore"):
        return W.mix(W.mix(_pair_keys(context, words) + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)) / 2.0**64


def _seat(customers: np.ndarray, new: np.ndarray, words: np.ndarray, context: np.ndarray, sweep: int) -> np.ndarray:
    """Tables that so many customers of a dish take, one by one at first, then in groups of an eighth of those seated.

    ``new``: the weight of a new table that doesn't depend on the dish's own.
    """
    tables, seated, step = np.minimum(customers, 1).astype(float), np.minimum(customers, 1), 0
    active = np.flatnonzero(customers > 1)
    while len(active):
        group = np.minimum(np.maximum(1, seated[active] // 8), customers[active] - seated[active])
        open_new = new[active] / (new[active] + seated[active] - DISCOUNT * tables[active])
        tables[active] += np.floor(group * open_new + _draws(words[active], context[active], sweep * 1000 + step))
        seated[active] += group
        active, step = active[seated[active] < customers[active]], step + 1
    return tables


def _seated(rows: DataFrame, step: int) -> DataFrame:
    """``rows`` (context, word, customers, new, ...) and the ``tables`` that the customers take."""
    def seat(batches):
        for batch in batches:
            words, context = (batch.column(c).to_numpy().view(np.uint64) for c in ("word", "context"))
            tables = _seat(batch.column("customers").to_numpy(), batch.column("new").to_numpy(), words, context, step)
            yield batch.append_column("tables", pa.array(tables.astype(np.int64)))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(seat, f"{schema}, tables long")


def sample(counts: DataFrame, sweeps: int = SWEEPS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs, contexts and words with what the sweeps after the first leave; at least two sweeps.

    Pairs: context, word, n, seen, seats (tables on average). Contexts: context,
    customers, back_offs (per sweep). Words: word, c (occurrences), parents (per
    sweep, the probability in any context).
    """
    def totals(key: str, customers: str) -> DataFrame:
        return written(counts.groupBy(key).agg(F.sum("n").alias(customers), F.count_if(F.col("n") == 1).alias("single"),
                                               F.count_if(F.col("n") > 0).alias("tables")), f"{key}-totals")

    none = F.array().cast("array<double>")
    contexts = totals("context", "customers").withColumn("back_offs", none)
    words = totals("word", "c").withColumns({"below": F.col("tables"), "top": F.least("tables", F.lit(1)), "parents": none}).drop("tables")
    vocabulary = words.where("c > 0").count()
    pairs = counts.where("n > 1").select("context", "word", F.col("n").alias("customers"), "seen", F.lit(0).cast("long").alias("sum"))
    back_off = (STRENGTH + DISCOUNT * F.col("tables")) / (STRENGTH + F.col("customers"))

    def parent() -> tuple[Column, float]:
        """A word's probability in any context, and the weight of a new table in the parent."""
        t = words.agg(F.sum("below").alias("below"), F.sum("top").alias("top")).first()
        new = (STRENGTH + DISCOUNT * (t.top or 0)) / (vocabulary + 1)
        return (F.col("below") - DISCOUNT * F.col("top") + new) / (STRENGTH + (t.below or 0)), new

    chance, new_top = parent()
    for k in range(sweeps):
        weighed = pairs.join(contexts.select("context", (STRENGTH + DISCOUNT * F.col("tables")).alias("_open")), "context").join(
            words.select("word", chance.alias("_parent")), "word")
        seated = _seated(weighed.select("context", "word", "customers", "seen", "sum", (F.col("_open") * F.col("_parent")).alias("new")), 2 * k)
        pairs = written(seated.withColumn("sum", F.col("sum") + F.when(F.lit(k > 0), F.col("tables")).otherwise(0)).drop("new"), "seated-pairs")
        sums = lambda key: pairs.groupBy(key).agg(F.sum("tables").alias("_more"))
        tables = F.col("single") + F.coalesce("_more", F.lit(0))
        contexts = contexts.drop("tables").join(sums("context"), "context", "left").withColumn("tables", tables).drop("_more")
        below = words.drop("below", "top").join(sums("word"), "word", "left").withColumn("customers", tables).drop("_more")
        top = _seated(below.withColumns({"context": F.lit(0).cast("long"), "new": F.lit(float(new_top))}), 2 * k + 1)
        words = written(top.drop("context", "new").withColumnsRenamed({"customers": "below", "tables": "top"}), "words")
        chance, new_top = parent()
        if k:
            contexts = contexts.withColumn("back_offs", F.array_append("back_offs", back_off))
            words = words.withColumn("parents", F.array_append("parents", chance))
        contexts = written(contexts, "contexts")
    once = counts.where("n <= 1").select("context", "word", "n", "seen", F.col("n").cast("double").alias("seats"))
    return (once.unionByName(pairs.select("context", "word", F.col("customers").alias("n"), "seen", (F.col("sum") / (sweeps - 1)).alias("seats"))),
            contexts.select("context", "customers", "back_offs"), words.select("word", "c", "parents"))


def pair_chances(pairs: DataFrame, contexts: DataFrame, words: DataFrame) -> DataFrame:
    """context, word, seen, c and chance: the probability of each pair's word after its context."""
    inherited = F.aggregate(F.zip_with("back_offs", "parents", lambda b, p: b * p), F.lit(0.0), lambda s, x: s + x) / F.size("parents")
    own = (F.col("n") - DISCOUNT * F.col("seats")) / (STRENGTH + F.col("customers"))
    return pairs.join(contexts, "context").join(words, "word").select("context", "word", "seen", "c", (own + inherited).alias("chance"))


def score_texts(docs: DataFrame) -> DataFrame:
    """id, held_out, n_tokens, n_known, train_tokens, base_score and score for every row of ``docs`` (id, text, held_out).

    The model learns from rows that aren't held out. ``base_score`` is the log10
    probability under add-0.1 word frequencies, ``score`` that under the model. A
    null text is empty: its end is its only token.
    """
    docs = docs.select("id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = written(pair_counts(docs), "pair-counts")
    pairs, contexts, words = sample(counts)
    sizes = words.agg(F.sum("c").alias("total"), F.count_if(F.col("c") > 0).alias("vocabulary")).first()
    total, tokens = sizes.total or 0, counts.agg(F.sum("seen")).first()[0] or 0
    table = written(pair_chances(pairs, contexts, words).select(
        _pair_key().alias("pair"), "seen", (F.col("c") > 0).cast("int").alias("known"),
        F.log10((F.col("c") + F.lit(0.1)) / F.lit(total + 0.1 * (sizes.vocabulary + 1))).alias("base"), F.log10("chance").alias("score")), "pair-chances")
    is_frequent = F.col("seen") * FREQUENT_PAIRS >= tokens
    frequent = table.where(is_frequent).toArrow().combine_chunks()
    keys = frequent["pair"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    model = docs.sparkSession.sparkContext.broadcast((keys[order], *(frequent[c].to_numpy()[order] for c in ("known", "base", "score"))))

    def look_up(batches):
        keys, *values = model.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, texts in W.slices(batch.column(1), _TEXT_BYTES):
                n, (doc, words, context) = len(texts), _tokens(texts)
                pair = _pair_keys(context, words)
                place = np.minimum(np.searchsorted(keys, pair), max(0, len(keys) - 1))
                here = keys[place] == pair if len(keys) else np.zeros(len(pair), bool)
                known, base, score = (np.bincount(doc[here], v[place[here]], n) for v in values)
                summary = pa.StructArray.from_arrays(
                    [batch.column(0).slice(first, n), batch.column(2).slice(first, n), pa.array(np.bincount(doc, minlength=n)),
                     pa.array(known.astype(np.int64)), pa.array(base.astype(float)), pa.array(score.astype(float))],
                    ["id", "held_out", "n_tokens", "n_known", "base", "score"])
                rest = ~here
                # A text's own row has a key of its own too, lest they all meet in one partition.
                own = W.mix(np.arange(row, row + n, dtype=np.uint64))
                yield pa.record_batch([
                    pa.array(np.concatenate([np.arange(row, row + n), row + doc[rest]])), pa.array(np.concatenate([own, pair[rest]]).view(np.int64)),
                    summary.take(pa.array(np.concatenate([np.arange(n), np.zeros(rest.sum(), np.int64)]), mask=np.arange(n + rest.sum()) >= n)),
                ], ["row", "pair", "text"])
                row += n

    about = f"id {docs.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, base double, score double"
    found = docs.select("id", "text", "held_out").mapInArrow(look_up, f"row long, pair long, text struct<{about.replace(' ', ':').replace(',:', ',')}>")
    token = F.col("text").isNull()
    summed = lambda c: F.coalesce(F.sum(F.when(token, F.col(c))), F.lit(0)).alias(c)
    scored = found.join(table.where(~is_frequent), "pair", "left").groupBy("row").agg(
        F.max("text").alias("t"), summed("known"), summed("base"), summed("score"))
    return scored.select("t.id", "t.held_out", "t.n_tokens", (F.col("t.n_known") + F.col("known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                         (F.col("t.base") + F.col("base")).alias("base_score"), (F.col("t.score") + F.col("score")).alias("score"))


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model of the others, for finding unlikely text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(docs.select(F.col("doc_id").alias("id"), "text", held_out.alias("held_out"))).withColumnRenamed("id", "doc_id")
