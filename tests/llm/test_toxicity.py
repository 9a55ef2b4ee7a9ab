"""Toxicity scores on held-out documents."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from parvis.llm import toxicity


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = toxicity.document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where(
        "held_out AND toxic IS NOT NULL").groupBy("toxic", "predicted").count().collect()
    count = {(r.toxic, r.predicted): r["count"] for r in got}
    hits, missed, false = (count.get(k, 0) for k in ((1, 1), (1, 0), (0, 1)))
    assert hits / (hits + missed) > 0.9 and hits / (hits + false) > 0.9


def test_offending_sentence_is_located(spark):
    # Made-up rows: "blorf" stands for an insult.
    rows = [(i, f"A fine day it is {i}. " + ("You are a Blorf! " if i % 4 == 0 else "") + "Été again.", int(i % 4 == 0)) for i in range(200)]
    rows += [(900, None, 0), (901, "", 1), (902, "...", None)]
    docs = spark.createDataFrame([r[:2] for r in rows], "id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "id long, toxic int"))
    text = "Été à Paris. What a blorf he is. Bye."
    (start, end, score), = model.offending(text)
    assert text[start:end] == "What a blorf he is" and score > 0.5
    scores = model.scores(pa.array([text, "A fine day.", None, "", "fine " * 100_000], pa.string()))
    assert scores[0] > 0.5 and all(0 <= s < 0.5 for s in scores[1:])


@pytest.mark.parametrize("toxic_of_ten", [1, 5, 8])
def test_any_share_of_toxic_labels_teaches(spark, toxic_of_ten):
    # Made-up rows: "blorf" stands for an insult among random words.
    rnd = random.Random(5)
    plain = lambda: " ".join(f"{chr(97 + rnd.randrange(26))}{rnd.randrange(300)}z".translate(str.maketrans("0123456789", "klmnopqrst")) for _ in range(12))
    rows = [(i, f"{plain()}. " + ("You blorf! " if i % 10 < toxic_of_ten else "") + plain(), int(i % 10 < toxic_of_ten)) for i in range(1500)]
    model = toxicity.train(spark.createDataFrame([r[:2] for r in rows], "id long, text string"),
                           spark.createDataFrame([(r[0], r[2]) for r in rows], "id long, toxic int"))
    unseen = [plain() for _ in range(200)]
    assert (model.scores(pa.array([f"{t}. A blorf." for t in unseen])) > 0.5).all()
    assert (model.scores(pa.array(unseen)) < 0.5).mean() > 0.95


def test_scores_are_the_noisy_or_of_sentences():
    model = toxicity.NoisyOr(np.sort(np.array([toxicity.W.hash_of("bad"), toxicity.W.hash_of("awful")], np.uint64)), np.array([14.0, 14.0]))
    p = lambda n: 1 / (1 + math.exp(14 - 14 * n))
    got = model.scores(pa.array(["Bad day. Fine day!\n"]))[0]
    both = model.scores(pa.array(["awful day. A bad one", "awful bad day"]))
    assert abs(both[0] - 0.75) < 1e-5 and abs(both[1] - p(2)) < 1e-5
    assert abs(got - (1 - (1 - p(1)) * (1 - p(0)))) < 1e-12


def test_without_both_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "id long, text string")
    for labels in ([], [(1, 1)], [(1, 7), (None, 1)]):
        model = toxicity.train(docs, spark.createDataFrame(labels, "id long, toxic int"))
        assert docs.select(toxicity.score(model)("text").alias("s")).where(F.col("s") > 0.1).count() == 0
