"""Vectorised scanning of Arrow text columns: words, their hashes, shingles.

A text column already lies in memory as one byte buffer with offsets, so
words are found, lower-cased and hashed for thousands of documents at once
with numpy, without making a Python string per word. Texts are taken in
slices of bounded size; a text longer than the bound forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4_000_000
#: For work that takes up to a hundred times the size of its text.
SMALL_SLICE = 1_000_000
#: Bytes whose words are hashed at a time, as hashing takes many times their size.
HASHED_BYTES = 500_000

_BYTES = np.arange(256, dtype=np.uint8)
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words that white space separates (space, tab to carriage return).
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Bytes of words made of ASCII letters, digits and anything beyond ASCII.
ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) \
    | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SYMBOL = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full((2, n), [[_BASE], [_INVERSE]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64, for ``n``
    places. Those for longer words than ``HASHED_BYTES`` are not kept."""
    up, down = _powers(HASHED_BYTES + 1) if n <= HASHED_BYTES + 1 else _powers.__wrapped__(n)
    return up[:n], down[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``symbols[start:end]`` for every span; equal spans have equal hashes."""
    up, down = powers(len(symbols) + 1)
    total = np.empty(len(symbols) + 1, np.uint64)
    total[0] = 0
    np.cumsum(symbols * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a slice of texts; word ``i`` is ``data[starts[i]:ends[i]]``
    and text ``t`` has the words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        out, a = np.empty(len(self.starts), np.uint64), 0
        while a < len(out):
            low = self.starts[a]
            b = max(a + 1, int(np.searchsorted(self.ends, low + HASHED_BYTES, "right")))
            out[a:b] = span_hashes(_SYMBOL[self.data[low:self.ends[b - 1]]], self.starts[a:b] - low, self.ends[a:b] - low)
            a = b
        return out

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, text bounds)`` of runs of rows of at most
    ``most`` bytes, or of one longer row. A null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, "right")) - 1)
        b = min(b, len(texts))
        yield a, b, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        a = b


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of true places that cross no bound."""
    cut = np.zeros(len(inside) + 1, bool)
    cut[bounds] = True
    before = np.empty(len(inside), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.empty(len(inside), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    return starts, np.flatnonzero(inside & (~after | cut[1:])) + 1


def scan_words(data: np.ndarray, bounds: np.ndarray, kind: np.ndarray) -> Words:
    """The lower-cased words of ``data``: maximal runs of the bytes ``kind`` marks."""
    starts, ends = runs(kind[data], bounds)
    return Words(LOWER[data], bounds, starts, ends, np.searchsorted(starts, bounds))


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every run of ``size`` words in each text, repeats
    included. A text with fewer words, but at least one, gives its whole
    sequence as one shingle."""
    n = np.diff(words.first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(words.first[:-1], count)
    last = words.first[1:][text]
    value = np.zeros(len(text), np.uint64)
    for k in range(size):
        at = place + k
        there = at < last
        word = hashes[np.minimum(at, max(len(hashes) - 1, 0))] if len(hashes) else value
        value = value * np.uint64(0xA24BAED4963EE407) + np.where(there, word, np.uint64(k + 1))
        value ^= value >> np.uint64(29)
    return text, mix(value)
