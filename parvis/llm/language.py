"""Language of texts by piece unigrams, summed over all ways to cut a word into pieces.

A fixed public vocabulary gives the pieces; every language has a probability for
each. A word's probability is the sum over all its segmentations, found by the
forward algorithm, and expectation-maximisation fits the piece probabilities to
the same sum. Distinct words of a slice of texts are scored once for all
languages together.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parvis.llm import words as W

#: The model is fitted on the whole texts of about so many documents of each language.
TRAINING_DOCUMENTS = 800
#: A longer word is scored as several.
WORD_BYTES = 40
UNKNOWN = "und"
_SLOT_BITS = 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _codes(rows: np.ndarray, longest: int) -> list[np.ndarray]:
    """Per length up to the ``longest``, the codes of the pieces that begin at each place of equally long words."""
    found, code = [], np.zeros(rows.shape, np.uint64)
    for size in range(1, min(longest, rows.shape[1]) + 1):
        n = rows.shape[1] - size + 1
        code = (code[:, :n] + rows[:, size - 1:].astype(np.uint64) + np.uint64(1)) * _FACTOR
        code ^= code >> np.uint64(29)
        found.append(code)
    return found


def pieces(file: str) -> tuple[np.ndarray, int]:
    """Sorted codes of a sentencepiece vocabulary's pieces of letters and of every single byte; the longest piece's bytes."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = {vocabulary.id_to_piece(i).replace("▁", "").encode().lower() for i in range(vocabulary.get_piece_size())}
    texts = {t for t in texts if len(t) > 1 and W.ALPHA[np.frombuffer(t, np.uint8)].all()} | {bytes([b]) for b in range(256)}
    with np.errstate(over="ignore"):
        codes = [_codes(np.frombuffer(t, np.uint8)[None], len(t))[-1][0, 0] for t in texts]
    return np.unique(np.array(codes)), max(map(len, texts))


@dataclass
class PieceUnigrams:
    """``chance``: per piece and language; its last row, for what isn't a piece, is 0."""

    languages: list[str]
    codes: np.ndarray
    longest: int
    chance: np.ndarray
    prior: np.ndarray

    def _lattice(self, rows: np.ndarray, table: np.ndarray) -> list[np.ndarray]:
        none = len(self.codes)
        shared = int(np.diff(np.append(table, none)).max())
        found = []
        for code in _codes(rows, self.longest):
            first, at = table[code >> np.uint64(64 - _SLOT_BITS)], np.full(code.shape, none)
            for k in range(shared):
                place = np.minimum(first + k, none - 1)
                np.copyto(at, place, where=self.codes[place] == code)
            found.append(at)
        return found

    def table(self) -> np.ndarray:
        """Where the codes of each slot begin; several may share one."""
        return np.searchsorted(self.codes >> np.uint64(64 - _SLOT_BITS), np.arange(1 << _SLOT_BITS, dtype=np.uint64)).astype(np.int32)

    def word_chances(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, counts: np.ndarray | None = None):
        """Log probability of each word in each language; with ``counts`` (words x languages), expected pieces too."""
        length, table = end - start, self.table()
        out = np.zeros((len(start), len(self.languages)))
        expected = np.zeros_like(self.chance)
        for n in np.unique(length):
            group = np.flatnonzero(length == n)
            for own in np.array_split(group, len(group) * int(n) // 200_000 + 1):
                rows = W._LOWER[data[start[own][:, None] + np.arange(n)]]
                lattice = self._lattice(rows, table)
                ahead = np.zeros((n + 1, len(own), out.shape[1]))
                ahead[0] = 1
                for j in range(1, n + 1):
                    for size in range(1, min(self.longest, j) + 1):
                        ahead[j] += ahead[j - size] * self.chance[lattice[size - 1][:, j - size]]
                out[own] = np.log(ahead[n])
                if counts is None:
                    continue
                back = np.zeros_like(ahead)
                back[n] = counts[own] / ahead[n]
                for i in range(n - 1, -1, -1):
                    for size in range(1, min(self.longest, n - i) + 1):
                        piece = lattice[size - 1][:, i]
                        step = self.chance[piece] * back[i + size]
                        back[i] += step
                        for k in range(out.shape[1]):
                            expected[:, k] += np.bincount(piece, step[:, k] * ahead[i, :, k], minlength=len(expected))
        return out if counts is None else (out, expected)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language and its probability for each text."""
        best, sure = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, part in W.slices(texts):
            data, start, end, doc, which = _distinct_words(part)
            chances = self.word_chances(data, start, end)
            total = np.stack([np.bincount(doc, c[which], minlength=len(part)) for c in chances.T], axis=1) + np.log(self.prior)
            best.append(total.argmax(axis=1))
            sure.append(1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1))
        return np.concatenate(best), np.concatenate(sure)


def _distinct_words(texts: pa.Array):
    """Distinct words as spans of bytes; per word of the texts its text and which distinct word it is."""
    with np.errstate(over="ignore"):
        w = W.words(texts, W.ALPHA)
        start, end, doc, hashes = w.start, w.end, w.doc, w.hash
        while (long := end - start > WORD_BYTES).any():
            cut = np.where(long, start + WORD_BYTES, end)
            start, end, doc = (np.concatenate(x) for x in ((start, cut[long]), (cut, end[long]), (doc, doc[long])))
            order = np.argsort(start, kind="stable")
            start, end, doc = start[order], end[order], doc[order]
            hashes = W._span_hashes(w.data, start, end)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return w.data, start[first], end[first], doc, which


def fit(samples: list[tuple[str, str, int]], vocabulary: tuple[np.ndarray, int], rounds: int = 4) -> PieceUnigrams:
    """A model from (language, text, how often it occurs)."""
    codes, longest = vocabulary
    languages = sorted({lang for lang, _, _ in samples})
    data, start, end, doc, which = _distinct_words(pa.array([t for _, t, _ in samples], pa.string()))
    lang, times = np.array([languages.index(s) for s, _, _ in samples], np.int64), np.array([n for _, _, n in samples], float)
    counts = np.zeros((len(start), len(languages)))
    np.add.at(counts, (which, lang[doc]), times[doc])
    chance = np.full((len(codes) + 1, len(languages)), 1 / len(codes))
    chance[-1] = 0
    model = PieceUnigrams(languages, codes, longest, chance, np.full(len(languages), 1 / max(1, len(languages))))
    for _ in range(rounds if len(start) else 0):
        _, expected = model.word_chances(data, start, end, counts)
        expected[:-1] += 0.01
        expected[-1] = 0
        model.chance = expected / expected.sum(axis=0)
    return model


def _word_counts(docs: DataFrame) -> DataFrame:
    """lang, word and n for ``docs`` (lang, text), so that no whole text leaves its task."""
    def count(batches):
        for batch in batches:
            lang = batch.column(0).dictionary_encode()
            for first, part in W.slices(batch.column(1)):
                data, start, end, doc, which = _distinct_words(part)
                own = lang.indices.to_numpy()[first + doc]
                pairs, n = np.unique(which * np.int64(len(lang.dictionary)) + own, return_counts=True)
                word, own = np.divmod(pairs, max(1, len(lang.dictionary)))
                texts = [data[start[i]:end[i]].tobytes().decode("utf-8", "ignore") for i in word]
                yield pa.record_batch([lang.dictionary.take(pa.array(own)), pa.array(texts, pa.string()), pa.array(n)], ["lang", "word", "n"])

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", F.lower("word").alias("word")).agg(F.sum("n").alias("n"))


def train(docs: DataFrame, file: str) -> PieceUnigrams:
    """A model from ``docs`` (id, text, lang); rows without a language are left out."""
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    shares = labelled.groupBy("lang").agg((F.lit(float(TRAINING_DOCUMENTS)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    picked = labelled.select("lang", "text", draw.alias("draw")).join(
        F.broadcast(shares), "lang").where("draw < share").select("lang", "text")
    return fit([tuple(r) for r in _word_counts(picked).orderBy("lang", "word").toArrow().to_pandas().itertuples(index=False)], pieces(file))


def predicted_language(model: PieceUnigrams):
    """A column function: struct of ``lang`` and ``score``; texts without a letter are undetermined."""
    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        best, sure = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(sure)], ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return lambda text: nothing
    return lambda text: F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), predict(F.col(text))).otherwise(nothing)


def document_language(spark, sf_dir: str) -> DataFrame:
    """The likeliest language of every document, for routing it to its language's filters."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
