"""Pack the token ids of texts of all lengths into few training sequences of one size.

Which texts share a sequence depends on their lengths alone, of which there are no
more than a sequence has places. So the plan is made from the number of pieces per
length, at most one row each, however large the corpus: for the longest piece left,
an index of the sums that one, two or three available lengths can make names a
combination that fills the rest exactly. Where there is none, the longest piece that
fits goes in and the rest is looked up again. A filled pattern is used as often as
the counts allow, so the plan's size is bounded by the lengths too.

The pieces are then numbered per length. Numbers are given within the tasks that
wrote them and shifted by what earlier tasks hold, so no task needs all pieces of a
frequent length. A piece's number is its place in the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parvis.llm import words as W
from parvis.llm.encoding import encoder, read_tokenizer
from parvis.llm.tables import written

CAPACITY = 2048
#: Pieces per length that make a difference to sums of up to three.
_MOST = 3


class Lengths:
    """Available pieces per length, and in how many ways one, two or three of them make each sum."""

    def __init__(self, counts: np.ndarray):
        self.counts = np.zeros(len(counts), np.int64)
        self._ways = np.zeros((_MOST + 1, len(counts)), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(counts):
            self.take(int(length), -int(counts[length]))

    def take(self, length: int, n: int) -> None:
        """Remove ``n`` pieces of a length, or put them back if negative."""
        before = min(int(self.counts[length]), _MOST)
        self.counts[length] -= n
        after = min(int(self.counts[length]), _MOST)
        if before == after:
            return
        # Each length multiplies the sums by none, one, two or three of itself.
        ways, end = self._ways, len(self.counts)
        for k in range(1, _MOST + 1):
            for j in range(1, min(k, before) + 1):
                if j * length < end:
                    ways[k, j * length:] -= ways[k - j, :end - j * length]
        for k in range(_MOST, 0, -1):
            for j in range(1, min(k, after) + 1):
                if j * length < end:
                    ways[k, j * length:] += ways[k - j, :end - j * length]

    def exact(self, gap: int) -> list[int]:
        """One, two or three available lengths that add up to ``gap``, the longest first; none if there are none."""
        for k in range(1, _MOST + 1):
            if self._ways[k, gap]:
                return self._combination(k, gap)
        return []

    def _combination(self, k: int, gap: int) -> list[int]:
        if k == 1:
            return [gap]
        rest = self._ways[k - 1, gap:0:-1] > 0  # by the length that goes first
        for length in np.flatnonzero(rest & (self.counts[:gap] > 0))[::-1].tolist():
            self.take(length, 1)
            found = self._combination(k - 1, gap - length) if self._ways[k - 1, gap - length] else None
            self.take(length, -1)
            if found:
                return [length, *found]
        raise AssertionError("the index names a sum that the lengths can't make")

    def longest(self, gap: int) -> list[int]:
        """The longest available length that fits."""
        return np.flatnonzero(self.counts[:gap + 1])[-1:].tolist()


def plan(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Patterns (lengths that share a sequence) and how often each is used.

    ``counts[n]`` is the number of pieces of length n; sequences hold len(counts) - 1 tokens.
    """
    left, patterns = Lengths(counts), []
    for first in range(len(counts) - 1, 0, -1):
        while left.counts[first]:
            pattern, more = [], [first]
            while more:
                for length in more:
                    left.take(length, 1)
                pattern += more
                gap = len(counts) - 1 - sum(pattern)
                more = gap and (left.exact(gap) or left.longest(gap))
            uses = Counter(pattern)
            again = min(int(left.counts[length]) // n for length, n in uses.items())
            for length, n in uses.items():
                left.take(length, n * again)
            patterns.append((pattern, again + 1))
    return patterns


def _runs(patterns: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """The plan by length: from which piece on a run of equal lengths in a pattern takes its pieces, and where to."""
    used, rows, sequence = Counter(), [], 0
    for pattern, times in patterns:
        offset = 0
        for length, n in Counter(pattern).items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    rows = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "n", "sequence", "offset"), rows.T))


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` (length, _task, _row, ...) with ``_rank``: each piece's number among those of its length, from 0."""
    sizes = pieces.groupBy("length", "_task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("length", "_task").orderBy("_row")) - 1
    return pieces.withColumn("_rank", own).join(starts, ["length", "_task"]).withColumn("_rank", F.col("_rank") + F.col("_start"))


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``sequence_id`` and ``offset`` for every row of ``pieces``, beside its columns.

    ``pieces`` comes from ``token_pieces``, with any of its columns but ``length``, ``_task`` and ``_row`` left out.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect():
        counts[r["length"]] = r["n"]
    runs = pieces.sparkSession.sparkContext.broadcast(_runs(plan(counts)))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def find(length: pa.Array, rank: pa.Array) -> pa.Array:
        at, length, rank = runs.value, length.to_numpy(), rank.to_numpy()
        # Runs are sorted by length and first piece; a piece belongs to the last run that begins no later.
        i = np.searchsorted((at["length"] << 48) + at["first"], (length.astype(np.int64) << 48) + rank, "right") - 1
        own = rank - at["first"][i]
        return pa.StructArray.from_arrays(
            [pa.array(at["sequence"][i] + own // at["n"][i]), pa.array(at["offset"][i] + own % at["n"][i] * length)],
            ["sequence_id", "offset"])

    placed = _numbered(pieces).withColumn("_at", find("length", "_rank"))
    return placed.select(*[c for c in pieces.columns if c not in ("_task", "_row")], "_at.*")


def token_pieces(docs: DataFrame, file: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """id, piece, start, length, crc32 and ids of every piece of the texts in ``docs`` (id, text).

    A text's token ids and the end id are one piece, or several if they are longer
    than ``capacity``; all but the last are then full. ``ids`` holds little-endian
    integers of 2 bytes, or 4 if the vocabulary needs them; ``crc32`` is that of the
    ids as 32-bit integers. Null texts are empty, so they are a piece of one token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(file)

    def cut(batches):
        e = encoder(shared.value, spaces_count=False)
        end, width = np.array([end_id], e.dtype).tobytes(), e.dtype.itemsize
        for batch in batches:
            for first, texts in W.slices(batch.column(1)):
                rows = []
                for i, ids in enumerate(e.encode(texts), first):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), capacity * width)):
                        part = ids[at:at + capacity * width]
                        crc = zlib.crc32(np.frombuffer(part, e.dtype).astype("<u4"))
                        rows.append((i, piece, at // width, len(part) // width, crc, part))
                own, piece, start, length, crc, ids = zip(*rows)
                yield pa.record_batch([
                    batch.column(0).take(pa.array(own)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array(length, pa.int32()), pa.array(crc, pa.int64()), pa.array(ids, pa.binary()),
                ], ["id", "piece", "start", "length", "crc32", "ids"])

    id_type = docs.schema["id"].dataType.simpleString()
    pieces = docs.select("id", "text").mapInArrow(
        cut, f"id {id_type}, piece int, start bigint, length int, crc32 bigint, ids binary")
    return written(pieces.withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "token-pieces")


def sequences(placed: DataFrame) -> DataFrame:
    """sequence_id, ids: the packed sequences themselves, from placed pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", F.aggregate(
        "parts", F.lit(b""), lambda done, x: F.concat(done, x["ids"])).alias("ids"))


def pack_documents(spark, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    pieces = token_pieces(docs, read_tokenizer("word_bpe_49k.json"), end_id=0).drop("ids")
    return place(pieces).select(
        F.col("id").alias("doc_id"), "piece", "start", F.col("length").cast("long").alias("length"),
        F.col("crc32").alias("ids_crc32"), "sequence_id", "offset")
