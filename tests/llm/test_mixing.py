"""Targets against repeated sharing, and what each source gives against its target."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parvis.llm import mixing


def _shared_out(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_match_repeated_sharing(spark):
    rnd = random.Random(1)
    for n in (1, 4, 13):
        sizes = {rnd.choice("abcdé") + str(i): rnd.choice([0, 1, 50, 1000, 9000]) for i in range(n)} | {None: 70}
        got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
        assert {r.source: r.target for r in got.collect()} == pytest.approx(_shared_out(sizes))


def test_each_source_comes_near_its_target(spark):
    rnd = random.Random(2)
    rows = [(i, "word " * rnd.randrange(1, 60), rnd.choice(["big"] * 12 + ["b", "c", "d", None]), 1.0, 0) for i in range(1500)]
    rows += [(2000, None, "b", 1.0, 0), (2001, "", "empty", 1.0, 0), (None, "one two", "c", None, 0), (5, "again", "c", 0.0, 0)]
    docs = spark.createDataFrame(rows, "id long, text string, source string, quality double, target int").withColumn("size", mixing.word_count("text"))
    got = mixing.mix(docs).join(docs.select("id", "source").distinct(), "id", "left").collect()
    first = sorted(mixing.mix(docs).collect(), key=str)
    assert first == sorted(mixing.mix(docs.repartition(5)).collect(), key=str) and len(first) == len(rows)
    sums = defaultdict(int)
    for _, text, source, _, _ in rows:
        sums[source] += len((text or "").split())
    want, taken = _shared_out(dict(sums)), defaultdict(int)
    for r in first:
        assert 0 <= r.copies <= 3
        taken[r.source_size, r.target] += r.size * r.copies
    for source, target in want.items():
        near = [v for (size, t), v in taken.items() if size == sums[source] and t == pytest.approx(target)]
        assert any(abs(v - target) <= 60 for v in near)
    assert got


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select("id", F.lit(3).alias("size"), F.lit("a").alias("source"),
                                    F.when(F.col("id") % 2 == 0, 4.0).otherwise(1.0).alias("quality"))
    other = spark.range(4000, 5500).select("id", F.lit(3).alias("size"), F.lit("b").alias("source"), F.lit(1.0).alias("quality"))
    got = mixing.mix(docs.unionByName(other), weights=(1, 1)).where("id < 4000").groupBy(
        F.col("id") % 2).agg(F.sum("copies")).collect()
    good, bad = (dict(map(tuple, got))[k] for k in (0, 1))
    assert good > 1.4 * bad > 0


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], "id long, size long, source string, quality double")).count() == 0
