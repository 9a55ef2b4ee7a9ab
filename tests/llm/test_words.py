"""Vectorised words against regular expressions."""

import re

import numpy as np
import pyarrow as pa

from parvis.llm import words as W

TEXTS = ["One two,  TWO\tthree\n", None, "", "end", "start again", "été ÉTÉ x9", " \x85 \xa0a", "a" * 300_000 + " b", "y"]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_words_match_a_regular_expression():
    for member, pattern in ((W.NOT_SPACE, r"[^\x20\x09-\x0D]+"), (W.ALNUM, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        got = W.words(pa.array(TEXTS, pa.string()), member)
        found = [(int(d), _lower(bytes(got.data[s:e]).decode())) for d, s, e in zip(got.doc, got.start, got.end)]
        want = [(i, m) for i, t in enumerate(TEXTS) for m in re.findall(pattern, _lower(t))]
        assert found == want
        assert W.word_counts(pa.array(TEXTS, pa.string()), member).to_pylist() == [len(re.findall(pattern, _lower(t))) for t in TEXTS]
        by_hash = {}
        for h, (_, word) in zip(got.hash.tolist(), found):
            assert by_hash.setdefault(h, word) == word
        assert len(by_hash) == len({w for _, w in want})
        assert W.hash_of("two") in by_hash


def test_slices_cover_every_text_once():
    texts = pa.array(["ab", None, "c" * 50, "", "d"] * 7, pa.string())
    parts = list(W.slices(texts, 40))
    assert [i for i, _ in parts] == list(np.cumsum([0] + [len(p) for _, p in parts])[:-1])
    assert pa.concat_arrays([p for _, p in parts]).equals(texts)
    assert list(W.slices(pa.array([], pa.string()))) == []


def test_prefix_hash_is_the_hash_of_the_prefix():
    w = W.words(pa.array(["Horrible odd"]))
    assert W.prefix_hashes(w, 5).tolist() == [W.hash_of("horri"), W.hash_of("odd")]
