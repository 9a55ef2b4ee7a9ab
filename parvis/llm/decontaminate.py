"""Benchmark passages inside training documents, found by winnowed fingerprints.

Of every window of consecutive word k-grams the smallest hash is kept, in
benchmark items and documents alike, so any shared span of ``window`` words has
a fingerprint in common. Fingerprints are joined on their hash; each hit is then
extended word by word to both sides, and every run of ``window`` or more equal
words marks its document words as hit. Items shorter than a window are compared
whole. Nothing rests on hashes alone.

Documents are read once and their text is never shuffled: a bit table of fixed
size, filled from the benchmark's fingerprints, drops most document
fingerprints before the join. A large benchmark fills more of the table, so more
rows reach the join; the result is the same at any size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parvis.llm import words as W
from parvis.llm.tables import written

WINDOW_WORDS = 10
KGRAM_WORDS = 5
#: Bits of the filter that tasks carry: 512 KB, whatever the benchmark's size.
FILTER_BITS = 1 << 22
_MOST = np.uint64(0xFFFFFFFFFFFFFFFF)
_SCHEMA = "id {id}, at int, size int, hash long, before array<string>, gram string, after array<string>"


def _gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on."""
    n = len(hashes) - size + 1
    out = np.full(max(n, 0), size, np.uint64)
    for i in range(size if n > 0 else 0):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    return W.mix(out)


def _least_of(values: np.ndarray, size: int, pick=np.minimum) -> np.ndarray:
    out = values[:len(values) - size + 1].copy()
    for i in range(1, size):
        pick(out, values[i:len(values) - size + 1 + i], out=out)
    return out


def _winnowed(hashes: np.ndarray, doc: np.ndarray, window: int, kgram: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the k-grams that are the least of some window."""
    grams = _gram_hashes(hashes, kgram)
    if not len(grams):
        return np.zeros(0, np.int64), grams
    whole = doc[:len(grams)] == doc[kgram - 1:]
    span = window - kgram + 1
    padded = np.concatenate([np.full(span - 1, _MOST), np.where(whole, grams, _MOST), np.full(span - 1, _MOST)])
    # A k-gram is kept if it equals the greatest of the minima of all windows over it.
    kept = whole & (_least_of(_least_of(padded, span), span, np.maximum) == grams)
    at = np.flatnonzero(kept)
    return at, grams[at]


def _fingerprints(rows: DataFrame, window: int, kgram: int, short: list[int], items: bool,
                  bits: np.ndarray | None = None) -> DataFrame:
    """Fingerprints of the texts in (id, text) with the words around them.

    Of items shorter than a window only the whole text is taken; ``short`` names
    their lengths, for which documents give every k-gram of that length. Such
    rows have their length as a negative ``size``, and no words around them.
    """
    reach = window - kgram

    def find(batches):
        for batch in batches:
            for first, texts in W.slices(batch.column(1)):
                with np.errstate(over="ignore"):
                    w = W.words(texts, W.ALNUM)
                    counts = np.bincount(w.doc, minlength=len(texts))
                    begin = np.concatenate([[0], np.cumsum(counts)])
                    found = [(*_winnowed(w.hash, w.doc, window, kgram), kgram)]
                    if items:
                        at, grams, _ = found[0]
                        long = counts[w.doc[at]] >= window
                        found = [(at[long], grams[long], kgram)]
                        short_items = np.flatnonzero((counts > 0) & (counts < window))
                        sizes = [(int(n), short_items[counts[short_items] == n]) for n in np.unique(counts[short_items])]
                        found += [(begin[own], _gram_hashes(w.hash, n)[begin[own]], -n) for n, own in sizes]
                    else:
                        for n in short:
                            grams = _gram_hashes(w.hash, n)
                            at = np.flatnonzero(w.doc[:len(grams)] == w.doc[n - 1:]) if len(grams) else np.zeros(0, int)
                            found.append((at, grams[at], -n))
                out = []
                for at, grams, signed in found:
                    if bits is not None:
                        slot = grams % np.uint64(FILTER_BITS)
                        keep = bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0
                        at, grams = at[keep], grams[keep]
                    size, side = abs(signed), reach if signed > 0 else 0
                    for i, h in zip(at.tolist(), grams.view(np.int64).tolist()):
                        d = int(w.doc[i])
                        lo, hi = max(i - side, int(begin[d])), min(i + size + side, int(begin[d + 1]))
                        text = [w.data[w.start[k]:w.end[k]].tobytes().lower().decode() for k in range(lo, hi)]
                        out.append((first + d, i - int(begin[d]), signed, h,
                                    text[:i - lo][::-1], " ".join(text[i - lo:i - lo + size]), text[i - lo + size:]))
                own, at, size, h, before, gram, after = zip(*out) if out else ((),) * 7
                strings = pa.list_(pa.string())
                yield pa.record_batch([
                    batch.column(0).take(pa.array(own, pa.int64())), pa.array(at, pa.int32()), pa.array(size, pa.int32()),
                    pa.array(h, pa.int64()), pa.array(before, strings), pa.array(gram, pa.string()), pa.array(after, strings),
                ], ["id", "at", "size", "hash", "before", "gram", "after"])

    return rows.mapInArrow(find, _SCHEMA.format(id=rows.schema["id"].dataType.simpleString()))


def _filter(prints: DataFrame) -> np.ndarray:
    """The bit table of the fingerprints; at most FILTER_BITS / 64 rows reach the driver."""
    slot = F.conv(F.substring(F.lpad(F.hex("hash"), 16, "0"), 9, 8), 16, 10).cast("long").bitwiseAND(FILTER_BITS - 1)
    rows = prints.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits"))
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for r in rows.toLocalIterator():
        table[r.word] = r.bits
    return table.view(np.uint8)


def _equal_ahead(a: str, b: str):
    """How many words of two lists agree from their start on."""
    return F.expr(f"coalesce(nullif(array_position(zip_with({a}, {b}, (x, y) -> x <=> y AND x IS NOT NULL), false), 0) - 1,"
                  f" least(size({a}), size({b})))").cast("int")


def contaminated_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, kgram: int = KGRAM_WORDS) -> DataFrame:
    """id, item, first, last: runs of document words (0-based, both included) that a benchmark item holds too.

    ``docs`` and ``items`` have columns id and text.
    """
    tests = written(_fingerprints(items, window, kgram, [], True), "benchmark-fingerprints")
    short = [-r["size"] for r in tests.where("size < 0").select("size").distinct().collect()]  # fewer than a window
    found = _fingerprints(docs, window, kgram, short, False, _filter(tests))
    t = tests.select(F.col("id").alias("item"), "hash", "size", "gram", F.col("before").alias("tb"), F.col("after").alias("ta"))
    hits = found.join(t, ["hash", "size", "gram"])
    left, right = _equal_ahead("before", "tb"), _equal_ahead("after", "ta")
    runs = hits.select("id", "item", "size", (F.col("at") - left).alias("first"),
                       (F.col("at") + F.abs("size") - 1 + right).alias("last"))
    return runs.where((F.col("size") < 0) | (F.col("last") - F.col("first") + 1 >= window)).select(
        "id", "item", "first", "last").distinct()


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  window: int = WINDOW_WORDS, kgram: int = KGRAM_WORDS) -> DataFrame:
    """doc_id, n_hit (document words inside benchmark windows), items (sorted ids as text): contaminated documents only.

    Null texts have no words. Rows sharing an id count as one document whose
    word places coincide; rows without an id are left out, as are items without one.
    """
    spans = written(contaminated_spans(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL"),
        items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text")).where("id IS NOT NULL"),
        window, kgram), "contaminated-spans")
    # The union of a document's runs: each adds the words beyond the furthest end before it.
    by_place = Window.partitionBy("id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    covered = spans.select("id", "first", "last").distinct().withColumn("reached", F.max("last").over(by_place))
    words = covered.groupBy("id").agg(F.sum(F.greatest(
        F.lit(0), F.col("last") - F.greatest(F.col("first") - 1, F.coalesce("reached", F.lit(-1))))).alias("n_hit"))
    named = spans.groupBy("id").agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    return words.join(named, "id").withColumnRenamed("id", "doc_id")


def with_word_count(docs: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """``docs`` and the number of words that contamination counts in each text."""
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return W.word_counts(texts, W.ALNUM)

    return docs.withColumn(out_col, count(F.col(text_col)))


def document_contamination(spark, sf_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    counted = with_word_count(docs, "text", "n_words").select("doc_id", "n_words")
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))
