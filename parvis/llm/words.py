"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A word is a longest run of bytes of one class within a text. Its 64-bit hash is
a polynomial of its bytes, taken from one running sum over the buffer, so no
Python code runs per word. A-Z counts as a-z. Work goes in slices of bounded
size; only a text longer than a slice makes a larger one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_CHUNK = 1 << 17
_MULTIPLIER = 0x9E3779B97F4A7C15


def byte_class(outside: bytes) -> np.ndarray:
    """Per byte value, whether it belongs to a word: all bytes but those given."""
    table = np.ones(256, bool)
    table[np.frombuffer(outside, np.uint8)] = False
    return table


NOT_SPACE = byte_class(b" \t\n\v\f\r")
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALNUM = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
#: ASCII letters, and every byte of a character beyond ASCII.
ALPHA = byte_class(bytes(b for b in range(128) if not chr(b).isalpha()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.r_[np.uint64(1), np.full(_CHUNK, base, np.uint64)])


_POWER, _INVERSE = _powers(_MULTIPLIER), _powers(pow(_MULTIPLIER, -1, 1 << 64))
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))[_LOWER]


class Words(NamedTuple):
    """start, end: byte places in ``data``; doc: index of the text; hash: of the lower-cased bytes."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the len + 1 places where they begin and end; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first index, texts) in runs of about ``size`` bytes, one text at least."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + size, "right")))
        yield i, texts.slice(i, j - i)
        i = j


def _span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span; spans ascend and do not overlap."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        at = int(start[i])
        j = int(np.searchsorted(end, at + _CHUNK, "right"))
        if j <= i:  # one word longer than a chunk
            total, power = np.uint64(0), np.uint64(1)
            for k in range(at, int(end[i]), _CHUNK):
                part = data[k:min(k + _CHUNK, int(end[i]))]
                total += np.sum(_VALUE[part] * _POWER[:len(part)], dtype=np.uint64) * power
                power *= _POWER[len(part)]
            out[i] = total
            i += 1
            continue
        part = data[at:int(end[j - 1])]
        sums = np.empty(len(part) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(_VALUE[part] * _POWER[:len(part)], out=sums[1:])
        s, e = start[i:j] - at, end[i:j] - at
        out[i:j] = (sums[e] - sums[s]) * _INVERSE[s]
        i = j
    return mix(out)


def _starts(inside: np.ndarray, edges: np.ndarray) -> np.ndarray:
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    return np.flatnonzero(begins)


def words(texts: pa.Array, member: np.ndarray = NOT_SPACE) -> Words:
    """All words of ``texts`` in order; give bounded slices of a column."""
    data, offsets = buffers(texts)
    inside = member[data]
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    start = _starts(inside, edges)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = edges[edges > 0] - 1
    stops[last] = inside[last]
    end = np.flatnonzero(stops) + 1
    doc = np.searchsorted(offsets, start, "right") - 1
    with np.errstate(over="ignore"):
        return Words(data, offsets, start, end, doc, _span_hashes(data, start, end))


def word_counts(texts: pa.Array, member: np.ndarray = NOT_SPACE) -> pa.Array:
    """Number of words of each text."""
    counts = [np.zeros(0, np.int64)]
    for _, part in slices(texts):
        data, offsets = buffers(part)
        start = _starts(member[data], offsets[1:-1][offsets[1:-1] < len(data)])
        counts.append(np.diff(np.searchsorted(start, offsets)))
    return pa.array(np.concatenate(counts), pa.int64())


def prefix_hashes(w: Words, size: int) -> np.ndarray:
    """Hash of each word's first ``size`` bytes; of the whole word if it is no longer."""
    with np.errstate(over="ignore"):
        return _span_hashes(w.data, w.start, np.minimum(w.end, w.start + size))


def hash_of(word: str) -> int:
    """The hash that ``words`` gives to this word."""
    raw = np.frombuffer(word.encode(), np.uint8)
    with np.errstate(over="ignore"):
        return int(_span_hashes(raw, np.array([0]), np.array([len(raw)]))[0])
