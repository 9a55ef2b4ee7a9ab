"""Searches equal scoring every document with plain arithmetic."""

import math
import random
import re
from collections import Counter

import numpy as np

from parvis.llm import ranked_search as S


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, queries, k):
    texts = [(i, Counter(_terms(t))) for i, t in docs]
    texts = [(i, c, c.total()) for i, c in texts if c]
    total, tokens = len(texts), sum(n for _, _, n in texts)
    df = Counter(t for _, c, _ in texts for t in c)
    out = []
    for name, text in queries:
        scored = []
        for i, c, n in texts:
            m = 100 - 50 + 50 * n * total // tokens
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(_terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(name, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def test_equals_scoring_everything(spark):
    rnd = random.Random(6)
    vocabulary = ["the"] * 30 + ["of", "Été", "ÉTÉ", "x9", "日本"] * 3 + [f"w{i}" for i in range(60)]
    text = lambda n: rnd.choice([" ", "-", ", "]).join(rnd.choices(vocabulary, k=n))
    docs = [(i, text(rnd.randrange(1, 50))) for i in range(600)]
    docs += [(1000 + i, "The same w1 w2 text") for i in range(200)]  # ties beyond the last rank
    docs += [(900, None), (901, ""), (902, "?!"), (3, "w1 repeated id"), (None, "w2 no id w1"), (903, "w1 w5 " * 70_000)]
    queries = [(f"q{i}", text(rnd.randrange(1, 12))) for i in range(12)]
    queries += [("q0", "w1 w1 W2"), (None, "w3"), ("none", None), ("blank", " "), ("unknown", "zzz")]
    rnd.shuffle(docs)
    frame = spark.createDataFrame(docs, "id long, text string").repartition(3)
    asked = spark.createDataFrame(queries, "id string, text string")
    for k in (1, 7, 250):
        got = S.search(frame, asked, k)
        assert got.columns == ["query", "rank", "id", "score"]
        assert sorted(map(tuple, got.collect()), key=str) == _expected(docs, queries, k)


def test_blocks_of_queries_give_the_same(spark, monkeypatch):
    docs = [(f"d{i}", f"a{i % 5} b{i % 7} c") for i in range(90)]
    queries = [(i, f"a{i % 5} c b{i}") for i in range(9)]
    monkeypatch.setattr(S, "BLOCK_CHARS", 20)
    got = S.search(spark.createDataFrame(docs, "id string, text string"), spark.createDataFrame(queries, "id long, text string"), 4)
    assert sorted(map(tuple, got.collect()), key=str) == _expected(docs, queries, 4)


def test_search_ends_before_the_lists_do():
    n = 50_000
    impact = np.r_[np.arange(n, 0, -1), np.arange(n, 0, -1)]
    segment = S.Segment(n, np.repeat([0, 1], n), np.tile(np.arange(n), 2), impact, 2)
    reads = []
    segment.impact = type("Counted", (), {"__getitem__": lambda _, at: reads.append(np.size(at)) or impact[at]})()
    docs, scores = segment.best(np.array([0, 1]), 10)
    assert docs.tolist() == list(range(10)) and scores[0] == 2 * n and sum(reads) < 200


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a")], "id long, text string"), spark.createDataFrame([], "id long, text string")
    assert S.search(docs, none).count() == S.search(none, docs).count() == S.search(none, none).count() == 0
