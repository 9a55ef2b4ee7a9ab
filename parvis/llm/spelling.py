"""Spelling variants: words that differ in one letter, each with its more frequent form.

All words make two tries, one of them read backwards, and the nodes of both have
numbers. A word cut in two is then a pair of numbers, of its beginning and its end.
Two words differ by a replaced letter if skipping one letter in each leaves the same
pair, and by an inserted one if skipping it leaves the pair of the other word's cut.
So one dictionary of pairs finds all neighbours, exactly and without comparing words.
A pair has no more entries than there are letters, since it fixes all but one.

Words are numbered in ranges of their sorted order, where a word shares nodes with the
one before it only. Nodes on the border of two ranges get one number afterwards.
"""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parvis.llm.tables import written

MIN_LENGTH = 5
MIN_COUNT = 3
#: How much more frequent a word's form must be.
TIMES = 2
#: Node numbers of one range of words.
_RANGE = 1 << 40


def _numbered(words: DataFrame, backwards: bool) -> tuple[DataFrame, dict[int, int]]:
    """(word, n, nodes, again), and the numbers to replace.

    ``nodes`` are those of a word's beginnings, from the empty one on, or of its
    ends if ``backwards``. ``again`` tells which letters repeat the one before.
    """
    def number(batches):
        part = TaskContext.get().partitionId()
        before, nodes, free = None, [], part * _RANGE
        for batch in batches:
            rows = []
            for key in batch.column(0).to_pylist():
                shared = 0 if before is None else len(commonprefix([before, key])) + 1
                new = len(key) + 1 - shared
                nodes = nodes[:shared] + list(range(free, free + new))
                free, before = free + new, key
                rows.append((nodes, [a == b for a, b in zip(key, [None, *key])]))
            lists, again = zip(*rows) if rows else ((), ())
            yield pa.record_batch([*batch.columns, pa.array([part] * len(rows), pa.int32()), pa.array(lists, pa.list_(pa.int64())),
                                   pa.array(again, pa.list_(pa.bool_()))], ["key", "n", "part", "nodes", "again"])

    key = F.reverse("word") if backwards else F.col("word")
    numbered = written(words.select(key.alias("key"), "n").repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        number, "key string, n long, part int, nodes array<long>, again array<boolean>"), "trie-nodes")
    # One row per range.
    ends = numbered.groupBy("part").agg(
        F.min("key").alias("first"), F.max("key").alias("last"), F.max_by("nodes", "key").alias("nodes")).orderBy("part").collect()
    same: dict[int, int] = {}
    for a, b in zip(ends, ends[1:]):
        for i in range(len(commonprefix([a["last"], b["first"]])) + 1):
            same[b["part"] * _RANGE + i] = same.get(a["nodes"][i], a["nodes"][i])
    word = F.reverse("key") if backwards else F.col("key")
    return numbered.select(word.alias("word"), "n", "nodes", "again"), same


def _replaced(nodes: pa.Array, same: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    nodes, (old, new) = nodes.flatten().to_numpy(), same
    if not len(old):
        return nodes
    at = np.minimum(np.searchsorted(old, nodes), len(old) - 1)
    return np.where(old[at] == nodes, new[at], nodes)


#: Kinds of entries: a letter skipped, the same where it doesn't repeat the one before, and nothing skipped.
_REPEATED, _SKIPPED, _WHOLE = 0, 1, 2


def _entries(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(names, entries): word, n and number of each word; begins, ends, number, n and kind of each of its pairs.

    Numbers ascend with the words.
    """
    (forward, same), (backward, same_back) = _numbered(words, False), _numbered(words, True)
    tables = [(np.array(sorted(s), np.int64), np.array([s[x] for x in sorted(s)], np.int64)) for s in (same, same_back)]

    def cut(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch.column(1)).to_numpy()  # one more than letters
            begins, ends = (_replaced(batch.column(i), t) for i, t in zip((1, 2), tables))
            start = np.repeat(np.cumsum(sizes) - sizes, sizes)
            at, last = np.arange(len(begins)) - start, np.repeat(sizes, sizes) - 1
            inner = at < last
            number, n = begins[start + last], np.repeat(batch.column(0).to_numpy(), sizes)
            again = batch.column(3).flatten().to_numpy(zero_copy_only=False)
            columns = [
                np.r_[begins, begins[inner]], np.r_[ends[start + last - at], ends[(start + last - at - 1)[inner]]],
                np.r_[number, number[inner]], np.r_[n, n[inner]],
                np.r_[np.full(len(begins), _WHOLE, np.int8), np.where(again, _REPEATED, _SKIPPED).astype(np.int8)]]
            yield pa.record_batch([pa.array(c) for c in columns], ["begins", "ends", "number", "n", "kind"])

    pairs = forward.join(backward.select("word", F.col("nodes").alias("back")), "word").select("n", "nodes", "back", "again")
    names = forward.select("word", "n", F.element_at("nodes", -1).alias("number"))
    return names, pairs.mapInArrow(cut, "begins long, ends long, number long, n long, kind byte")


def _neighbours(entries: DataFrame) -> DataFrame:
    """number, n_near, best: how many words are near each word, and (n, -number) of the most frequent."""
    entry = F.struct("n", (-F.col("number")).alias("order"))
    skips, new = F.col("kind") != _WHOLE, F.col("kind") == _SKIPPED
    pair = Window.partitionBy("begins", "ends")
    # The most frequent other word is the first in this order, or for that one the next.
    ordered = pair.orderBy(skips.desc(), F.desc("n"), "number")
    judged = entries.select(
        "number", "kind", F.count_if(skips).over(pair).alias("skips"), F.count_if(new).over(pair).alias("new"),
        F.max(F.when(~skips, entry)).over(pair).alias("whole"), F.max(F.when(new, entry)).over(pair).alias("best_new"),
        F.max(F.when(skips, entry)).over(pair).alias("top"), F.lead(F.when(skips, entry)).over(ordered).alias("next"))
    # A letter skipped anywhere in a run of equal ones leaves the same word, so only the first counts as inserted.
    other = F.when(F.col("top.order") == -F.col("number"), F.col("next")).otherwise(F.col("top"))
    whole = F.when(new, F.col("whole"))
    found = judged.select(
        "number", F.when(skips, F.col("skips") - 1 + whole.isNotNull().cast("int")).otherwise(F.col("new")).alias("near"),
        F.when(skips, F.greatest(other, whole)).otherwise(F.col("best_new")).alias("best")).where("near > 0")
    return found.groupBy("number").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """number, root: where following ``form`` from word to word ends.

    Each round doubles the steps taken. Every step at least doubles a count, so few rounds are needed.
    """
    reached = written(forms.select("number", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = reached.select(F.col("number").alias("root"), F.col("root").alias("further"))
        moved = written(reached.join(ahead, "root", "left").select(
            "number", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        reached = moved.select("number", "root")
        if moved.where("moved").isEmpty():
            return reached


def variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """word, form, root, n, n_near, form_n for every frequent word of ``words`` (word: one row per occurrence).

    Words of fewer than ``min_length`` letters or ``min_count`` occurrences ``n`` are
    left out, as are nulls. ``n_near`` counts the words that differ by one inserted,
    deleted or replaced letter. ``form`` is the most frequent of them, of equal ones the
    first in code-point order, if it occurs at least ``times`` as often as the word;
    ``root`` is where forms of forms end, the word itself if it has none.
    """
    counted = written(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= min_count), "word-counts")
    names, entries = _entries(counted)
    near = written(_neighbours(entries), "near-words")
    forms = near.join(names.select("number", "n"), "number").where(F.col("best.n") >= times * F.col("n")).select(
        "number", (-F.col("best.order")).alias("form"), F.col("best.n").alias("form_n"))
    roots = _roots(forms)
    named = lambda column: names.select(F.col("number").alias(column), F.col("word").alias(f"{column}_word"))
    linked = forms.join(roots, "number").join(named("form"), "form").join(named("root"), "root")
    return names.join(near.select("number", "n_near"), "number", "left").join(linked, "number", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
