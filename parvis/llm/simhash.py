"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, one for each bit that is set in over half the hashes
of a text's word shingles. Fingerprints within ``max_bits`` differ in so many of
their eight bytes at most, so a pair shares at least ``8 - max_bits`` bytes in
place. The byte-position index lists each distinct fingerprint under groups of
byte positions chosen so that every such pair meets in at least one list; a
pair's shared bytes are counted, pairs under the guaranteed number dropped, and
the rest verified by their bit distance.

Copies collapse into one fingerprint first. A list longer than ``BLOCK`` is dealt
into blocks, and each pair of blocks is one small array of bounded size, so no
task holds a whole list. From each array come only as many links as it takes to
connect what is within reach: components stay exact while links grow with the
fingerprints, not with their square.
"""

from __future__ import annotations

from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parvis.llm.tables import written
from parvis.operators.components import component_roots

SHINGLE_WORDS = 3
MAX_BITS = 3
BLOCK = 1024
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    total, n = np.zeros(64, np.int64), len(words) - size + 1
    digest = xxhash.xxh64_digest
    for _ in range(0, n, _HASHES_AT_ONCE):
        raw = b"".join([digest(s, 42) for s in islice(shingles, _HASHES_AT_ONCE)])
        total += _bit_counts(np.frombuffer(raw, np.uint8).reshape(-1, 8))
        n -= _HASHES_AT_ONCE
    return int.from_bytes(np.packbits(total * 2 > len(words) - size + 1).tobytes(), "big")


def _bit_counts(rows: np.ndarray) -> np.ndarray:
    """Per bit of eight byte columns, in how many rows it is set."""
    bits = np.unpackbits(rows, axis=1)
    whole = len(bits) // 255 * 255  # sums of 255 rows fit in a byte, which numpy adds fastest
    return (bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
            + bits[whole:].sum(axis=0, dtype=np.int64))


def with_fingerprint(docs: DataFrame, text_col: str, out_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` and a column with each text's fingerprint as a signed long; null counts as empty."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        prints = (fingerprint((t.as_py() or "").encode(), shingle_words) for t in texts)
        return pa.array(np.fromiter(prints, np.uint64, len(texts)).view(np.int64))

    return docs.withColumn(out_col, fingerprints(F.col(text_col)))


def _position_groups(max_bits: int) -> list[tuple[int, ...]]:
    """Groups of byte positions of which any ``8 - max_bits`` positions hold one whole.

    The positions are dealt into two halves; one half keeps at least half of
    the shared bytes.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7")
    size = (8 - max_bits + 1) // 2
    return [g for half in (range(4), range(4, 8)) for g in combinations(half, size)]


def _masks(max_bits: int) -> list[int]:
    masks = [sum(0xFF << 8 * p for p in g) for g in _position_groups(max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever fingerprints of one array are within reach of each other."""
    found, left = [], np.unique(values)
    while len(left):
        ring, left = left[:1], left[1:]
        while len(ring) and len(left):
            at, ring = ring[0], ring[1:]
            apart = at ^ left
            shared = np.count_nonzero(apart.view(np.uint8).reshape(-1, 8) == 0, axis=1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count(apart[near].view(np.uint64)) <= max_bits
            found += [(int(at), int(x)) for x in left[near]]
            ring, left = np.concatenate([ring, left[near]]), left[~near]
    return found


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """src, dst: links between the distinct fingerprints in ``fp`` that give the same components as all pairs."""
    postings = prints.select("fp").distinct().select("fp", F.posexplode(F.array(*[
        F.col("fp").bitwiseAND(F.lit(m)) for m in _masks(max_bits)])).alias("place", "bytes"))
    lengths = postings.groupBy("place", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / block).cast("int")
    dealt = postings.join(lengths, ["place", "bytes"]).select(
        "place", "bytes", "fp", parts.alias("parts"), F.pmod(F.xxhash64("fp", F.lit(7)), parts).cast("int").alias("own"))
    # Every pair of blocks, and each block with itself, is one array.
    cells = dealt.select("place", "bytes", "fp", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    arrays = cells.groupBy("place", "bytes", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).agg(
        F.collect_list("fp").alias("fps")).where(F.size("fps") > 1).select("fps")

    def link(batches):
        for batch in batches:
            column = batch.column(0)
            values = column.values.to_numpy()
            places = column.offsets.to_numpy()
            pairs = [p for i, j in zip(places[:-1], places[1:]) for p in _links(values[i:j], max_bits)]
            src, dst = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.record_batch([pa.array(src), pa.array(dst)], ["src", "dst"])

    return arrays.mapInArrow(link, "src long, dst long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fp (signed long), component_id: the least id reachable over links, one row per row of ``docs``.

    Rows without a text count as empty; empty texts have fingerprint 0, which
    links like any other. Rows without an id are linked too but never name a
    component: it is null only where no row has an id. Other columns of
    ``docs`` are not read.
    """
    prints = written(with_fingerprint(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text", "fp", shingle_words
    ).select("doc_id", "fp"), "fingerprints")
    least = prints.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = component_roots(fingerprint_links(prints, max_bits))
    members = least.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("root"))
    named = members.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = members.join(named, "root").select("fp", "component_id")
    return prints.join(by_print, "fp").select("doc_id", "fp", "component_id")


def document_near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document, for keeping one of each group."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
