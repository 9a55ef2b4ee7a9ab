"""Word-by-word encoding against the library on whole texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parvis.llm import encoding

PARTS = ["the", "The.", " ", "  ", "   ", "\n", "\t", "\r\n", "don't", "I'll", "12345", "x9.", "...", "a..", "été,", "ÉTÉ.",
         "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", " ", " ", "\x1c", "\x85", "é", "H̱", "ΣΑΣ.",
         "日本語", "​", "😀", "́", ",", ".", "'s", "Straße,", "İ."]
FILES = [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]


def _same(name, spaces, texts):
    e = encoding.encoder(encoding.read_tokenizer(name), spaces)
    got = [np.frombuffer(x, e.dtype).tolist() for x in e.encode(texts)]
    assert got == [x.ids for x in e._tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name,spaces", FILES)
def test_same_ids_as_the_library(name, spaces, monkeypatch):
    rnd = random.Random(4)
    texts = ["".join(rnd.choices(PARTS, k=rnd.randrange(12))) for _ in range(3000)]
    _same(name, spaces, texts)
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 50)
    for i in range(0, 600, 20):
        _same(name, spaces, texts[i:i + 20])


@pytest.mark.parametrize("name,spaces", FILES)
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(), max_size=3))
def test_same_ids_for_any_text(name, spaces, texts):
    _same(name, spaces, texts)


@pytest.mark.parametrize("name,spaces", FILES)
def test_folding_case_keeps_the_ids(name, spaces):
    rnd = random.Random(8)
    texts = ["".join(rnd.choices(PARTS + ["The", "AND"], k=rnd.randrange(12))) for _ in range(2000)]
    e = encoding.encoder(encoding.read_tokenizer(name), spaces)
    ids = lambda texts: [x.ids for x in e._tokenizer.encode_batch(texts, add_special_tokens=False)]
    folded = encoding.fold_case(e, pa.array(texts)).to_pylist()
    assert ids(folded) == ids(texts) and (folded != texts) == (name == "word_bpe_49k.json")


def test_words_are_looked_up_without_their_case_and_signs():
    e = encoding.WordEncoder(encoding.read_tokenizer("word_bpe_49k.json"), spaces_count=False)
    e.encode(["The the, THE.", "the? été, ÉTÉ"])
    looked_up = set(e._known)
    assert looked_up - {""} == {"the", ",", ".", "?", "été", "ÉtÉ"}


def test_texts_as_arrow_slices():
    e = encoding.encoder(encoding.read_tokenizer("word_bpe_49k.json"), spaces_count=False)
    texts = pa.array(["left out", None, "", " \n", "two words"])
    assert e.encode(texts.slice(1)) == [b"", b"", b"", *e.encode(["two words"])] and e.encode(texts.slice(1, 2)) == [b"", b""]
