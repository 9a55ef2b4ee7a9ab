"""Toxic documents and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: a document is toxic if any of its sentences is, so
its probability is the noisy-or of its sentences' logistic scores. Only documents
carry labels; the likelihood of those labels teaches the weights of the words and
word beginnings that sentences hold, and the same weights then point at the
offending sentences. Texts are scored whole and where they lie, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from parvis.llm import words as W

#: The model is fitted on so many labelled documents at most, picked by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
#: Words and word beginnings that tell toxic documents apart; the model has no more weights.
MAX_FEATURES = 4096
MIN_TOXIC_DOCUMENTS = 5
#: A feature multiplies the odds that a document is toxic by more than this.
MIN_ODDS_RATIO = 3
#: So many standard deviations more toxic documents hold it than if labels were dealt by chance.
MIN_DEVIATIONS = 4
#: As many documents of the usual toxic share are added to those seen with a feature.
EVIDENCE_DOCUMENTS = 5
#: Score of a sentence without any feature, as a logit: under one in a million, so that length alone condemns no text.
PLAIN = -14.0
PREFIX_BYTES = (4, 6, 7)
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".!?\n")] = True


def _features(w: W.Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """(places of words, hashes): the words themselves, then their beginnings where they are longer."""
    length, everywhere = w.end - w.start, np.arange(len(w.hash))
    beginnings = [(np.flatnonzero(length > n), W.prefix_hashes(w, n)) for n in PREFIX_BYTES]
    return [(everywhere, w.hash), *((at, hashes[at]) for at, hashes in beginnings)]


def _sentences(w: W.Words) -> np.ndarray:
    """The sentence of each word; ids ascend over the texts, and texts share none."""
    return np.searchsorted(np.flatnonzero(_BREAKS[w.data]), w.start) + w.doc


@dataclass
class NoisyOr:
    """Weights of sentence features. ``features`` ascends."""

    features: np.ndarray
    weights: np.ndarray

    def _found(self, w: W.Words) -> tuple[np.ndarray, np.ndarray]:
        """Places of words with a known feature, and which."""
        at, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(self.features):
            maybe = np.zeros(1 << 16, bool)
            maybe[self.features & np.uint64(0xFFFF)] = True
            for own, hashes in _features(w):
                some = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
                place = np.minimum(np.searchsorted(self.features, hashes[some]), len(self.features) - 1)
                same = self.features[place] == hashes[some]
                at.append(own[some[same]])
                which.append(place[same])
        return np.concatenate(at), np.concatenate(which)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text; one without words has the lowest."""
        out = [np.zeros(0)]
        for _, part in W.slices(texts):
            w = W.words(part, W.ALPHA)
            sentence, at, which = _sentences(w), *self._found(w)
            first = np.flatnonzero(np.diff(sentence, prepend=-1))
            z = np.full(len(first), PLAIN)
            np.add.at(z, np.searchsorted(sentence[first], sentence[at]), self.weights[which])
            clean = np.bincount(w.doc[first], -np.logaddexp(0, z), minlength=len(part))
            out.append(-np.expm1(clean))
        return np.concatenate(out)

    def offending(self, text: str, threshold: float = 0.5) -> list[tuple[int, int, float]]:
        """(start, end, score) of the sentences over the threshold, in characters."""
        w = W.words(pa.array([text]), W.ALPHA)
        sentence, at, which = _sentences(w), *self._found(w)
        found = []
        for s in np.unique(sentence[at]):
            own = np.flatnonzero(sentence == s)
            score = 1 / (1 + np.exp(-PLAIN - self.weights[which[sentence[at] == s]].sum()))
            if score >= threshold:
                start = len(w.data[:w.start[own[0]]].tobytes().decode())
                found.append((start, start + len(w.data[w.start[own[0]]:w.end[own[-1]]].tobytes().decode()), float(score)))
        return found


def _distinctive(rows: DataFrame) -> NoisyOr:
    """Features that toxic documents of (text, toxic) hold clearly more often than others.

    Toxic documents mostly hold several of them, so the likelihood alone can't
    tell how much one means by itself. Each weight therefore starts where a
    sentence with this feature only is as likely toxic as the documents with it.
    """
    def seen(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, texts in W.slices(batch.column(0)):
                w = W.words(texts, W.ALPHA)
                at, hashes = map(np.concatenate, zip(*_features(w)))
                pairs = np.unique(np.rec.fromarrays([hashes, w.doc[at]], names="feature,doc"))
                feature, place = np.unique(pairs.feature, return_inverse=True)
                label = toxic[first + pairs.doc]
                yield pa.record_batch([pa.array(feature.view(np.int64)), pa.array(np.bincount(place, label, len(feature)).astype(np.int64)),
                                       pa.array(np.bincount(place, minlength=len(feature)).astype(np.int64))], ["feature", "toxic", "seen"])

    totals = rows.agg(F.sum("toxic"), F.count("*")).first()
    if not totals[0] or totals[0] == totals[1]:
        return NoisyOr(np.zeros(0, np.uint64), np.zeros(0))
    rate = totals[0] / totals[1]
    # Both measures work at any share of toxic labels, also where most documents are toxic.
    lift = (F.col("toxic") - F.col("seen") * rate) / F.sqrt(F.col("seen") * rate * (1 - rate))
    raises_odds = F.col("toxic") * (1 - rate) > MIN_ODDS_RATIO * rate * (F.col("seen") - F.col("toxic"))
    found = rows.mapInArrow(seen, "feature long, toxic long, seen long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")).where(
        (F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & (lift >= MIN_DEVIATIONS) & raises_odds).orderBy(
        lift.desc(), "feature").limit(MAX_FEATURES).collect()
    feature, toxic, seen = np.array([tuple(r) for r in found], np.int64).reshape(-1, 3).T
    share = (toxic + EVIDENCE_DOCUMENTS * rate) / (seen + EVIDENCE_DOCUMENTS)
    feature = feature.astype(np.int64).view(np.uint64)
    order = np.argsort(feature)
    return NoisyOr(feature[order], (np.log(share / (1 - share)) - PLAIN)[order])


def _fit(model: NoisyOr, docs: list[tuple[float, int, list[int], list[int]]], steps: int = 200, penalty: float = 1e-2) -> NoisyOr:
    """Raise the likelihood of document labels; docs: (toxic, sentences, their sentence per feature, feature)."""
    label = np.array([d[0] for d in docs], float)
    base = np.cumsum([0] + [d[1] for d in docs])
    doc = np.repeat(np.arange(len(docs)), np.diff(base))
    at = np.concatenate([np.array(d[2], np.int64) + b for d, b in zip(docs, base)] + [np.zeros(0, np.int64)])
    which = np.concatenate([np.array(d[3], np.int64) for d in docs] + [np.zeros(0, np.int64)])
    # Sentences without a feature differ in nothing: each document's share one entry.
    plain = np.bincount(doc, minlength=len(docs)) - np.bincount(doc[np.unique(at)], minlength=len(docs))
    some, at = np.unique(at, return_inverse=True)
    doc = doc[some]
    x = model.weights.copy()
    # Only the gradient's signs count (resilient propagation): its size spans many orders here.
    pace, last = np.full_like(x, 0.1), np.zeros_like(x)
    for _ in range(steps):
        z = PLAIN + np.bincount(at, x[which], minlength=len(some))
        clean = -np.bincount(doc, np.logaddexp(0, z), minlength=len(docs)) - plain * np.logaddexp(0, PLAIN)
        clean = np.minimum(clean, -1e-12)
        pull = label * np.exp(clean) / -np.expm1(clean) - (1 - label)
        slope = -pull[doc] / (1 + np.exp(-z))
        grad = np.bincount(which, slope[at], minlength=len(x)) / len(docs) + penalty * (x - model.weights) / len(x)
        turned = grad * last < 0
        pace = np.clip(np.where(turned, 0.5, np.where(grad * last > 0, 1.2, 1)) * pace, 1e-6, 1)
        last = np.where(turned, 0, grad)
        x -= np.sign(last) * pace
    return NoisyOr(model.features, x)


def train(docs: DataFrame, labels: DataFrame) -> NoisyOr:
    """A model from ``docs`` (id, text) and ``labels`` (id, toxic: 0 or 1; other rows are left out).

    Without both labels among them, every text scores near 0.
    """
    judged = labels.where("id IS NOT NULL AND toxic IN (0, 1)").groupBy("id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = judged.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    rows = docs.join(F.broadcast(picked), "id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    rows = rows.persist()
    model = _distinctive(rows)

    def bags(batches):
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                w = W.words(pa.array([text]), W.ALPHA)
                at, which = model._found(w)
                distinct, sentence = np.unique(_sentences(w), return_inverse=True)
                held = np.unique(np.stack([sentence[at], which]), axis=1)
                yield pa.record_batch([pa.array([toxic.as_py()], pa.int32()), pa.array([len(distinct)], pa.int32()),
                                       pa.array([held[0]], pa.list_(pa.int64())), pa.array([held[1]], pa.list_(pa.int64()))],
                                      ["toxic", "sentences", "at", "feature"])

    if len(model.features):
        found = rows.mapInArrow(bags, "toxic int, sentences int, at array<long>, feature array<long>")
        model = _fit(model, [tuple(r) for r in found.toLocalIterator()])
    rows.unpersist()
    return model


def score(model: NoisyOr):
    """A column function: probability that a text is toxic."""
    @F.arrow_udf(DoubleType())
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return toxicity


def held_out(id_col: str, parts: int = 5):
    """Whether a document is kept from training: the remainder of its id's checksum is 0."""
    return F.crc32(F.col(id_col).cast("string")) % parts == 0


def train_on_folder(spark, sf_dir: str, docs: DataFrame | None = None) -> NoisyOr:
    """A model from the labelled documents of a folder that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet") if docs is None else docs
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out("doc_id"))
    return train(docs.select(F.col("doc_id").alias("id"), "text"), labels.select(F.col("doc_id").alias("id"), "toxic"))


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic, for rejecting it before training."""
    toxicity = score(train_on_folder(spark, sf_dir))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
