"""Token ids of texts from a tokenizer file, encoding every distinct word once.

A tokenizer that splits texts at white space before it looks up pieces gives a
text the ids of its words one after the other. So Arrow finds the distinct words
of many texts at once, each Python worker keeps the ids of those it has met, up to
a bounded number, and only new ones go to the library. Texts with separators on
which the library and Python may disagree are encoded whole.
"""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections.abc import Sequence
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words that one worker remembers: about 100 MB.
REMEMBERED_WORDS = 500_000
#: Latin letters and the signs after them. Signs never join the letters before them; an apostrophe may.
_LETTERS_AND_SIGNS = r"^(?P<letters>\s*[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<signs>[%s]+)$" % re.escape(string.punctuation.replace("'", ""))
_UNSURE = re.compile("[\x1c-\x1f]")
_UNIT = re.compile(r"\s*\S+|\s+")
_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Ids of texts, as little-endian bytes of one fixed width each.

    ``spaces_count``: white space belongs to the word after it, as in byte-level
    vocabularies; otherwise it only separates words.
    """

    def __init__(self, file: str, spaces_count: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self._tokenizer = Tokenizer.from_str(file)
        self._spaces_count = spaces_count
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.ignores_case = self._encoded(list(string.ascii_uppercase)) == self._encoded(list(string.ascii_lowercase))
        self._known: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        data = np.fromiter(chain.from_iterable(ids), self.dtype).tobytes()
        ends = [0, *accumulate(len(x) * self.dtype.itemsize for x in ids)]
        return [data[i:j] for i, j in pairwise(ends)]

    def _split(self, texts: pa.Array) -> pa.ListArray:
        if not self._spaces_count:
            return pc.ascii_split_whitespace(texts)
        return pa.array([[t] if _UNSURE.search(t) else _UNIT.findall(t) for t in texts.to_pylist()], pa.list_(pa.string()))

    def _ids(self, words: pa.Array) -> pa.Array:
        """Ids of each of ``words``; distinct ones are looked up once, and new ones remembered."""
        words = words.dictionary_encode()
        distinct, known = words.dictionary.to_pylist(), self._known
        ids = list(map(known.get, distinct))
        places = [i for i, x in enumerate(ids) if x is None]
        new = [distinct[i] for i in places]
        encoded = self._encoded(new)
        for i, x in zip(places, encoded):
            ids[i] = x
        if len(known) + len(new) > REMEMBERED_WORDS:
            known.clear()
            new, encoded = distinct, ids  # words in use are likely to come again
        known.update(zip(new, encoded))
        return pa.array(ids, pa.large_binary()).take(words.indices)

    def _ids_by_parts(self, words: pa.Array) -> pa.Array:
        """Ids of each of ``words``; letters with signs after them are looked up apart."""
        words = fold_case(self, words)
        parts = pc.extract_regex(words, _LETTERS_AND_SIGNS)
        letters = pc.coalesce(pc.struct_field(parts, "letters"), words)
        signs = pc.fill_null(pc.struct_field(parts, "signs"), "")
        return pc.binary_join_element_wise(self._ids(letters), self._ids(signs), pa.scalar(b"", pa.large_binary()))

    def special_tokens(self) -> list[str]:
        return [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]

    def encode(self, texts: pa.Array | Sequence[str | None]) -> list[bytes]:
        """The ids of each text; null is empty."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = self._split(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        if not len(words):
            return [b""] * len(texts)
        # The ids of all words lie one after the other, so a text's are one stretch of them.
        ids = self._ids_by_parts(words.dictionary).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.r_[0, np.cumsum(pc.list_value_length(split))]].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[i:j]) for i, j in pairwise(ends)]


def encoder(file: str, spaces_count: bool) -> WordEncoder:
    """This worker's encoder for a tokenizer file's content."""
    key = tokenizer_digest(file)
    if key not in _encoders:
        _encoders[key] = WordEncoder(file, spaces_count)
    return _encoders[key]


def fold_case(encoder: WordEncoder, texts: pa.Array) -> pa.Array:
    """``texts`` with A-Z as a-z if that leaves their ids as they are, so that fewer distinct words are looked up."""
    if not encoder.ignores_case:
        return texts
    # Some small letters join an accent after them to one sign whose capital doesn't exist.
    small = pc.if_else(pc.match_substring_regex(texts, r"[\x{300}-\x{36f}]"), texts, pc.ascii_lower(texts))
    for special in encoder.special_tokens():  # their own strings keep their case
        small = pc.if_else(pc.match_substring(small, special.lower()), texts, small)
    return small


def tokenizer_digest(file: str) -> str:
    """Names a tokenizer's version by the content of its file."""
    return hashlib.sha256(file.encode()).hexdigest()


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
