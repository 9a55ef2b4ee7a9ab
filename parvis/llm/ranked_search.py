"""The best documents for each of a set of queries, by the Best Position Algorithm over impact lists.

A query term has one list per segment of documents: the documents that hold it, the
greatest part of the score first. A search reads the lists of its terms from the top,
and looks up each document it meets directly in all of them. Every place seen that
way counts, so each list has a best position up to which all places are seen. What
stands there bounds what an unseen document can still get. The search ends once that
sum lies strictly below the k-th best score; documents of equal score are thus all
met, and the least ids win.

Queries are taken in blocks of bounded size, so their vocabulary can travel to the
tasks. Each block reads every document and keeps its lists in a table; a task then
searches its segments one after the other, each starting from the scores found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parvis.llm import words as W
from parvis.llm.tables import written

RESULTS = 50
#: Queries are taken in blocks of about so many characters.
BLOCK_CHARS = 4 << 20


def _blocks(queries: DataFrame) -> Iterator[list[Row]]:
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row.text or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _term_hashes(rows: list[Row]) -> list[np.ndarray]:
    """The distinct terms of each query."""
    found = []
    for _, texts in W.slices(pa.array([r.text for r in rows], pa.string())):
        w = W.words(texts, W.ALNUM)
        found += [np.unique(h) for h in np.split(w.hash, np.searchsorted(w.doc, np.arange(1, len(texts))))]
    return found


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """One row per slice of texts: ids, sizes (terms of each text), and term, doc and tf of each posting."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches):
        known = shared.value
        for batch in batches:
            for first, texts in W.slices(batch.column(1)):
                w = W.words(texts, W.ALNUM)
                at = np.minimum(np.searchsorted(known, w.hash), len(known) - 1)
                hit = known[at] == w.hash
                keys, tf = np.unique(at[hit] * len(texts) + w.doc[hit], return_counts=True)
                row = [batch.column(0).slice(first, len(texts)), np.bincount(w.doc, minlength=len(texts)),
                       keys // len(texts), keys % len(texts), tf]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in row],
                    ["ids", "sizes", "term", "doc", "tf"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        index, f"ids array<{id_type}>, sizes array<bigint>, term array<bigint>, doc array<bigint>, tf array<bigint>")


class Segment:
    """Impact lists of the query terms over some documents, numbered in the order of their ids."""

    def __init__(self, size: int, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int):
        self.size = size
        order = np.lexsort((doc, term))
        self.doc, self.impact = doc[order], impact[order]
        self._by_impact = np.lexsort((-self.impact, term[order]))
        self._starts = np.searchsorted(term[order], np.arange(terms + 1))
        self._place = np.empty(len(doc), np.int64)
        self._place[self._by_impact] = np.arange(len(doc))

    def best(self, terms: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the ``k`` best; some that score below ``floor`` may be left out."""
        spans = [(a, b) for a, b in zip(self._starts[terms].tolist(), self._starts[terms + 1].tolist()) if a < b]
        seen = [np.zeros(b - a, bool) for a, b in spans]
        position = [0] * len(spans)
        score, met = np.zeros(self.size, np.int64), np.zeros(self.size, bool)
        depth, step = 0, k
        while spans:
            read = np.concatenate([self.doc[self._by_impact[a + depth:min(a + depth + step, b)]] for a, b in spans])
            new = np.unique(read[~met[read]])
            met[new] = True
            limit = 0
            for i, (a, b) in enumerate(spans):
                at = np.minimum(np.searchsorted(self.doc[a:b], new), b - a - 1) + a
                hit = self.doc[at] == new
                at = at[hit]
                score[new[hit]] += self.impact[at]
                seen[i][self._place[at] - a] = True
                unseen = np.flatnonzero(~seen[i][position[i]:])[:1]
                position[i] = position[i] + int(unseen[0]) if len(unseen) else b - a
                if position[i] < b - a:
                    limit += int(self.impact[self._by_impact[a + position[i] - 1]])
            depth, step = depth + step, step * 2
            found = score[met]
            kth = int(np.partition(found, -k)[-k]) if len(found) >= k else 0
            if not limit or limit < max(kth, floor):
                break
        docs = np.flatnonzero(score)
        top = docs[np.lexsort((docs, -score[docs]))[:k]]
        return top, score[top]


def _impacts(term, doc, tf, sizes, weights, texts: int, tokens: int) -> np.ndarray:
    """What each posting adds to a score, in whole numbers."""
    m = 50 + 50 * texts * sizes // tokens
    return weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[doc]))


def _search_block(docs: DataFrame, rows: list[Row], k: int) -> DataFrame:
    spark, id_type = docs.sparkSession, docs.schema["id"].dataType.simpleString()
    hashes = _term_hashes(rows)
    vocabulary = np.unique(np.concatenate(hashes))
    queries = [np.searchsorted(vocabulary, h) for h in hashes]
    schema = f"query int, id {id_type}, score bigint"
    if not len(vocabulary):
        return spark.createDataFrame([], schema)
    postings = written(_postings(docs, vocabulary), "postings")
    texts, tokens = postings.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in postings.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1)))
    shared = spark.sparkContext.broadcast((queries, weights))

    def search(batches):
        queries, weights = shared.value
        best = [[] for _ in queries]
        for batch in batches:
            ids, sizes, term, doc, tf = (c.flatten() for c in batch.columns)
            first = np.cumsum([0, *pc.list_value_length(batch.column(0)).to_pylist()[:-1]])
            doc = doc.to_numpy() + np.repeat(first, pc.list_value_length(batch.column(3)).to_numpy())
            impact = _impacts(term.to_numpy(), doc, tf.to_numpy(), sizes.to_numpy(), weights, texts, tokens)
            in_order = pc.sort_indices(ids, null_placement="at_end").to_numpy()
            number = np.empty(len(ids), np.int64)
            number[in_order] = np.arange(len(ids))
            segment = Segment(len(ids), term.to_numpy(), number[doc], impact, len(weights))
            for q, terms in enumerate(queries):
                floor = -best[q][-1][0] if len(best[q]) == k else 0
                docs, scores = segment.best(terms, k, floor)
                named = ids.take(pa.array(in_order[docs])).to_pylist()
                best[q] = sorted(best[q] + [(-s, i is None, i) for s, i in zip(scores.tolist(), named)])[:k] if named else best[q]
        found = [(q, i, -s) for q, rows in enumerate(best) for s, _, i in rows]
        if found:
            q, i, s = zip(*found)
            yield pa.record_batch([pa.array(q, pa.int32()), pa.array(i, ids.type), pa.array(s, pa.int64())], ["query", "id", "score"])

    return postings.mapInArrow(search, schema)


def search(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """query, rank, id, score: for every row of ``queries`` (id, text) its ``k`` best rows of ``docs`` (id, text).

    Terms are runs of letters, digits and characters beyond ASCII; A-Z equals a-z. A
    text scores for each distinct term of the query: the more, the rarer the term is,
    the oftener the text holds it and the shorter the text. Texts without any of the
    terms are left out, so a query may have fewer results, and one without terms has
    none. Equal scores go by ascending id, rows without an id last. Queries that share
    an id are searched one by one.
    """
    found = []
    for number, rows in enumerate(_blocks(queries.select("id", "text"))):
        names = docs.sparkSession.createDataFrame(
            [(i, r.id) for i, r in enumerate(rows)], f"query int, name {queries.schema['id'].dataType.simpleString()}")
        found.append(_search_block(docs, rows, k).join(F.broadcast(names), "query").withColumn("block", F.lit(number)))
    if not found:
        return docs.where("false").join(queries.select(F.col("id").alias("query"))).select(
            "query", F.lit(0).alias("rank"), "id", F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(F.col("name").alias("query"), "rank", "id", "score")


def documents_for_benchmark(spark, sf_dir: str) -> DataFrame:
    """The 50 documents nearest to each benchmark item by its words, to look for leaks or for training data alike."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    return search(docs, items).select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
