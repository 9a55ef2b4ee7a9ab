"""Base scores against plain counts, and what the model makes of held-out texts."""

import math
from collections import Counter

import pytest

from parvis.llm import pitman_yor as M


def _expected(rows):
    tokens = [(t or "").encode().lower().split() + [None] for _, t, _ in rows]
    c = Counter(w for words, r in zip(tokens, rows) if not r[2] for w in words)
    total, size = sum(c.values()), len(c)
    return {r[0]: (len(w), sum(x in c for x in w), total, sum(math.log10((c[x] + 0.1) / (total + 0.1 * (size + 1))) for x in w))
            for r, w in zip(rows, tokens)}


@pytest.mark.parametrize("frequent", [2, 100_000])
def test_query_on_all_documents(spark, sf001, monkeypatch, frequent):
    monkeypatch.setattr(M, "FREQUENT_PAIRS", frequent)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    got = M.document_scores(spark, sf001).collect()
    held = {r.doc_id: r.held_out for r in got}
    want = _expected([(r.doc_id, r.text, held[r.doc_id]) for r in docs])
    assert len(got) == len(docs)
    for r in got:
        n, known, total, base = want[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total) and r.base_score == pytest.approx(base)
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert all(r.score < 0 for r in got)


def test_probabilities_of_a_context_sum_to_one(spark):
    # One held-out word stands for all unknown ones.
    rows = [("a b a c a b d " * 9, False), ("b b e", False), ("", False), ("new", True)]
    pairs, contexts, words = M.sample(M.pair_counts(spark.createDataFrame(rows, "text string, held_out boolean")))
    every = contexts.select("context").crossJoin(words.select("word")).join(pairs, ["context", "word"], "left").fillna(0)
    sums = M.pair_chances(every, contexts, words).groupBy("context").sum("chance").collect()
    assert len(sums) == 7 and all(r[1] == pytest.approx(1) for r in sums)


def test_every_preceding_word_is_a_context_of_its_own(spark):
    rows = [(i, f"u{i % 200} v{i % 200}", i >= 4000) for i in range(4200)] + [(5000 + i, f"u{i} v{(i + 1) % 200}", True) for i in range(200)]
    got = {r.id: r.score for r in M.score_texts(spark.createDataFrame(rows, "id long, text string, held_out boolean")).collect()}
    assert all(got[4000 + i] > got[5000 + i] + 2 for i in range(200))


def test_odd_rows(spark):
    schema = "id long, text string, held_out boolean"
    rows = [(1, None, False), (2, "", True), (3, "the cat " * 50_000, False), (4, "The dog", True), (None, "x", False), (4, "again", False)]
    got = M.score_texts(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.id or 0, r.n_tokens) for r in got) == [(0, 2), (1, 1), (2, 1), (3, 100_001), (4, 2), (4, 3)]
    assert M.score_texts(spark.createDataFrame([], schema)).count() == 0
    assert M.score_texts(spark.createDataFrame([(1, "a", True)], schema)).first().n_known == 0
