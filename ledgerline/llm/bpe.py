"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Greedy merging has a useful property: the encoding of a prefix is the
encoding of a shorter prefix plus one token, and that last token is unique.
So it is enough to store one last token per prefix. An automaton over the
vocabulary finds all tokens that end at a place; the right one is the one
that merging would keep apart from the last token of the prefix before it.
Following the stored tokens back from the end gives exactly the ids that the
merge procedure gives, in time linear in the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.pieces import PieceEncoder, read_vocabulary, text_slices

#: Token pairs whose compatibility a worker remembers before it starts anew.
MOST_PAIRS = 500_000


class PrefixEncoder:
    """Ids of one piece of text; built from a vocabulary's tokens and merges."""

    def __init__(self, vocabulary: dict):
        self.tokens = vocabulary["tokens"]
        self.rank = [-1] * len(self.tokens)
        self.parts: list[tuple[int, int] | None] = [None] * len(self.tokens)
        self.merged: dict[tuple[int, int], int] = {}
        for order, (left, right, token) in enumerate(vocabulary["merges"]):
            self.merged[left, right] = order
            if self.parts[token] is None:
                self.rank[token], self.parts[token] = order, (left, right)
        self.automaton = ahocorasick.Automaton()
        special = set(vocabulary["special"].values())
        for i, token in enumerate(self.tokens):
            if token and i not in special and self.reachable(i):
                self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.length = [len(token) for token in self.tokens]
        self.pairs: dict[int, bool] = {}

    def apart(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side, looking
        at merges ranked earlier than ``before``.

        Merges are undone at the border from the latest back to single bytes.
        At every point in that history the two tokens that touched must have
        had no merge of their own that came first. Of equal merges the one
        further left comes first."""
        rank, parts, merged = self.rank, self.parts, self.merged
        while True:
            if merged.get((left, right), before) < before:
                return False
            if rank[left] > rank[right]:
                before, left = rank[left], parts[left][1]
            elif rank[right] >= 0:
                before, right = rank[right] + 1, parts[right][0]
            else:
                return True

    def reachable(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this one token."""
        stack = [token]
        while stack:
            token = stack.pop()
            if self.parts[token]:
                if not self.apart(*self.parts[token], self.rank[token]):
                    return False
                stack += self.parts[token]
        return True

    def __call__(self, piece: bytes) -> list[int]:
        # last[e] is the last token of the prefix that ends with byte e; the
        # entry at -1 stands for the empty prefix.
        last = [-1] * (len(piece) + 1)
        pairs, length = self.pairs, self.length
        if len(pairs) > MOST_PAIRS:
            pairs.clear()
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            if last[end] >= 0:
                continue
            start = end - length[token]
            if start >= 0:
                left = last[start]
                if left < 0:
                    continue
                pair = left << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self.apart(left, token)
                if not fits:
                    continue
            last[end] = token
        ids, end = [], len(piece) - 1
        while end >= 0:
            ids.append(last[end])
            end -= length[last[end]]
        return ids[::-1]


def encode(text: Column, vocabulary_path: str) -> Column:
    """Token ids of a text column as ``array<int>``.

    Null text gives an empty array, as empty text does. The special token's
    own string in a text gives its id. Texts are encoded whole, whatever
    their length."""
    vocabulary = read_vocabulary(vocabulary_path)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(vocabulary, PrefixEncoder(vocabulary))
        for batch in batches:
            flat, bounds = [], [np.zeros(1, np.int64)]
            for _, texts in text_slices(batch.to_pylist()):
                ids, starts = encoder.token_ids(texts)
                flat.append(ids)
                bounds.append(starts[1:] + bounds[-1][-1])
            ids = np.concatenate(flat) if flat else np.zeros(0, np.uint32)
            yield pa.ListArray.from_arrays(pa.array(np.concatenate(bounds).astype(np.int32)),
                                           pa.array(ids.astype(np.int32)))

    return F.arrow_udf(run, "array<int>")(text)


class Speller:
    """The text that token ids stand for."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.begin = np.cumsum(self.length) - self.length
        self.spelled = np.frombuffer(b"".join(tokens), np.uint8)

    def __call__(self, ids: np.ndarray) -> str:
        n = self.length[ids]
        places = np.repeat(self.begin[ids] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return self.spelled[places].tobytes().decode("utf-8", "replace")


def decode(ids: Column, vocabulary_path: str) -> Column:
    """The text that ``array<int>`` token ids stand for. Bytes that are no
    valid UTF-8 become replacement characters; a null array gives null."""
    tokens = read_vocabulary(vocabulary_path)["tokens"]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spell = Speller(tokens)
        for batch in batches:
            bounds = batch.offsets.to_numpy()
            flat = batch.values.to_numpy(zero_copy_only=False)
            yield pa.array([spell(flat[bounds[i]:bounds[i + 1]]) if there else None
                            for i, there in enumerate(batch.is_valid().to_pylist())], pa.string())

    return F.arrow_udf(run, "string")(ids)


def token_digests(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: token count, digest of the ids, and digest of the text
    decoded from them, to compare tokenised copies of a corpus cheaply.

    One worker encodes, decodes and digests, so no ids leave it. Other columns
    are ignored; an empty table gives no rows."""
    vocabulary = read_vocabulary(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, spell = PieceEncoder(vocabulary, PrefixEncoder(vocabulary)), Speller(vocabulary["tokens"])
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            for row, texts in text_slices(batch.column(1).to_pylist()):
                ids, bounds = encoder.token_ids(texts)
                own = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(texts)), pa.array(np.diff(bounds)),
                    pa.array([sha(",".join(map(str, x.tolist()))) for x in own]), pa.array([sha(spell(x)) for x in own])],
                    schema.names)

    docs = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([docs.schema[0], *T.StructType.fromDDL(
        "n_tokens bigint, ids_sha256 string, decoded_sha256 string")])
    return docs.mapInArrow(run, schema)
