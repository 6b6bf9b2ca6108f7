"""Vectorised pre-tokenisation for byte-level BPE tokenizers.

Byte-level BPE merges bytes only within *pieces*: a word, number or run of
signs with the space before it, an English contraction ending, or white
space. This module cuts whole slices of texts into pieces with numpy and
numbers equal pieces alike, so an encoder works once on every different
piece and token ids are gathered per text with array operations.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm.wordscan import span_hashes

LETTER, NUMBER, SPACE, SIGN, SPECIAL = range(5)
#: The code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: A lone surrogate cannot occur in a text, so it can stand for the special token.
MARK = "\ud800"
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Different pieces an encoder remembers before it starts anew.
MOST_KNOWN = 300_000


@lru_cache(maxsize=4)
def byte_values() -> dict[str, int]:
    """The printable character that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def read_vocabulary(path: str) -> dict:
    """Tokens as bytes by id, merges as id pairs in order, special tokens, and
    the class of every code point, taken from the tokenizer's own splits
    because libraries differ in their Unicode version."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    value = byte_values()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = spec["model"]["vocab"]
    tokens = [b""] * (max([*vocab.values(), *special.values()]) + 1)
    for token, i in vocab.items():
        tokens[i] = token.encode() if token in special else bytes(value[c] for c in token)
    for token, i in special.items():
        tokens[i] = token.encode()
    pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
    return {"tokens": tokens, "merges": merges, "special": special, "classes": zlib.compress(_classes(path).tobytes())}


def _classes(path: str) -> np.ndarray:
    split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
    out = np.full(0x110000, SIGN, np.uint8)
    for low in range(0, 0x40000, 0x4000):  # no letters or numbers are assigned beyond
        points = [c for c in range(low, low + 0x4000) if not 0xD800 <= c < 0xE000]
        begins = np.zeros(3 * len(points) + 1, bool)
        begins[[a for _, (a, _) in split("".join(f"a{chr(c)}1" for c in points))]] = True
        joins_letter, joins_number = ~begins[1::3][:len(points)], ~begins[2::3][:len(points)]
        out[points] = np.where(joins_letter, LETTER, np.where(joins_number, NUMBER, SIGN))
    out[WHITE_SPACE] = SPACE
    out[ord(MARK)] = SPECIAL
    return out


def cut_pieces(points: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pieces start in the code points of texts with the given bounds."""
    n = len(points)
    kind = classes[points]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    start = edge[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    start |= kind == SPECIAL
    # White space before other text in the same text: its last character stands
    # alone, or joins the next piece if it is a plain space.
    last = np.zeros(n, bool)
    last[:-1] = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & (kind[1:] != SPECIAL) & ~edge[1:-1]
    start |= last
    joined = np.flatnonzero(last & (points == 32)) + 1
    start[joined] = False
    # Contractions: a lone apostrophe that starts a piece and letters after it.
    for p in np.flatnonzero((points == 39) & start).tolist():
        if p + 1 < n and kind[p + 1] == LETTER and not edge[p + 1]:
            end = int(bounds[np.searchsorted(bounds, p, "right")])
            after = "".join(map(chr, points[p + 1:min(p + 3, end)].tolist()))
            for ending in CONTRACTIONS:
                if after.startswith(ending):
                    start[p + 1] = False
                    if p + 1 + len(ending) < end and kind[p + 1 + len(ending)] == LETTER:
                        start[p + 1 + len(ending)] = True
                    break
    return np.flatnonzero(start)


class PieceEncoder:
    """Encodes slices of texts; ``encode`` gives the ids of one piece's bytes."""

    def __init__(self, vocabulary: dict, encode: Callable[[bytes], Sequence[int]]):
        self.classes = np.frombuffer(zlib.decompress(vocabulary["classes"]), np.uint8)
        if len(vocabulary["special"]) > 1:
            raise ValueError("vocabularies with several special tokens are not handled")
        self.special, self.special_id = next(iter(vocabulary["special"].items()), (None, None))
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids: list[Sequence[int]] = []

    def pieces(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each piece in ``self.ids``, and where each text's pieces start."""
        if len(self.ids) > MOST_KNOWN:
            self.forget()
        if self.special:
            texts = [t.replace(self.special, MARK) if self.special in t else t for t in texts]
        bounds = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(t) for t in texts], out=bounds[1:])
        whole = "".join(texts)
        if not whole:
            return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
        points = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        starts = cut_pieces(points, bounds, self.classes)
        ends = np.append(starts[1:], len(points))
        symbols = (points.astype(np.uint64) + np.uint64(7)) * np.uint64(0xC2B2AE3D27D4EB4F)
        symbols ^= symbols >> np.uint64(31)
        hashes, where, place = np.unique(span_hashes(symbols, starts, ends), return_index=True, return_inverse=True)
        number = np.empty(len(hashes), np.int64)
        get, known, ids = self.known.get, self.known, self.ids
        for i, (h, a, b) in enumerate(zip(hashes.tolist(), starts[where].tolist(), ends[where].tolist(), strict=True)):
            k = get(h)
            if k is None:
                k = known[h] = len(ids)
                piece = whole[a:b]
                ids.append((self.special_id,) if piece == MARK else self.encode(piece.encode()))
            number[i] = k
        return number[place], np.searchsorted(starts, bounds)

    def token_ids(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts as one array, and where each text's ids start."""
        # Piece numbers refer to the ids known after this call, which may have forgotten earlier ones.
        numbers, first = self.pieces(texts)
        return gather_ids(self.ids, numbers, first)


def text_slices(texts: Sequence[str | None], most: int = 400_000):
    """``(first row, texts)`` of runs of rows with about ``most`` characters; null counts as empty."""
    first, size, run = 0, 0, []
    for i, t in enumerate(texts):
        run.append(t or "")
        size += len(run[-1])
        if size >= most:
            yield first, run
            first, size, run = i + 1, 0, []
    if run:
        yield first, run


def gather_ids(ids: Sequence[Sequence[int]], numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of a slice as one array, and where each text's ids start."""
    marked = np.zeros(len(ids) + 1, bool)
    marked[numbers] = True
    used = np.flatnonzero(marked)
    place = (np.cumsum(marked) - 1)[numbers]
    chosen = [ids[k] for k in used.tolist()]
    length = np.fromiter(map(len, chosen), np.int64, len(chosen))
    flat = np.fromiter((i for piece in chosen for i in piece), np.uint32, int(length.sum()))
    begin = np.cumsum(length) - length
    n = length[place]
    total = np.zeros(len(place) + 1, np.int64)
    np.cumsum(n, out=total[1:])
    out = flat[np.repeat(begin[place] - total[:-1], n) + np.arange(total[-1])]
    return out, total[first]
