"""Aligns the tokens that two tokenizers make of the same text.

Both token lists spell the same bytes. Where a token of each list ends at the
same byte, both lists can be cut; between two such places lies a *group*: the
fewest tokens of either side that spell the same. Ends are found by
intersecting the byte ends of both lists, kept in dictionaries from end to
token index. Within a group, tokens whose bytes overlap are linked.

Where a space or line feed follows other text, no token of either tokenizer
lies on both sides. Both lists are therefore cut at every such place, and the
alignment of a word is made once and used wherever it occurs. For the same
reason many words can be encoded at once, one after another.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerline.llm.pieces import byte_values, text_slices
from ledgerline.session import new_run_dir

#: A space or line feed, and what follows up to the next one that comes after other text.
WORD = re.compile(r"[ \n]\s*\S*(?:[^\S \n]\s*\S*)*")
#: Stands before the words that are learnt together.
LEAD = " a"
SPACE_SIGN = "▁"
#: Links that a worker remembers, and characters of text that it takes at a time.
MOST_LINKS, SLICE = 3_000_000, 400_000
#: Words that are encoded at once.
LEARNT = 5_000
#: The most frequent pairs of ids, whose counts are broadcast; those of all others are joined.
BROADCAST_PAIRS = 200_000

FOUND = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<bigint>"


def common_groups(lengths_a: Sequence[int], lengths_b: Sequence[int]) -> Iterator[tuple[range, range]]:
    """Token indices of both sides between neighbouring places where both have
    a token end, given the byte lengths of tokens that spell the same bytes."""
    index_a = {end: i for i, end in enumerate(accumulate(lengths_a), 1)}
    index_b = {end: i for i, end in enumerate(accumulate(lengths_b), 1)}
    a = b = 0
    for end in sorted(index_a.keys() & index_b.keys()):
        yield range(a, index_a[end]), range(b, index_b[end])
        a, b = index_a[end], index_b[end]


def links(a: range, b: range, lengths_a: Sequence[int], lengths_b: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Index pairs of one group's tokens whose bytes overlap."""
    i, k = a.start, b.start
    end_a, end_b = lengths_a[i], lengths_b[k]
    while True:
        yield i, k
        if end_a == end_b:
            return  # Inside a group, ends only meet at its own end.
        if end_a < end_b:
            i += 1
            end_a += lengths_a[i]
        else:
            k += 1
            end_b += lengths_b[k]


class Aligner:
    """Aligns texts word by word, from the contents of both tokenizers' files."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        value = byte_values()
        self.bytes_a = {i: bytes(value.get(c, 0) for c in t) for t, i in self.a.get_vocab(False).items()}
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [self._spelled(i) for i in range(self.b.get_piece_size())]
        self.forget()

    def _spelled(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if SPACE_SIGN in piece.lstrip(SPACE_SIGN) or "\n" in piece:
            raise ValueError(f"token {piece!r} can span two words")
        return piece.replace(SPACE_SIGN, " ").encode()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        #: Words whose bytes a tokenizer does not give back.
        self.lost: set[int] = set()
        # By word: tokens of both sides and groups, the groups' text, and where its links end in ``linked``.
        self.sizes, self.groups, self.ends = array("q"), [], array("q", [0])
        # Links, as numbers of id pairs.
        self.linked = array("i")
        self.pairs = array("q")
        self.number: dict[int, int] = {}
        self.shown: list[str] = []

    def pair(self, a: int, b: int) -> int:
        """The number of an id pair in ``self.pairs``."""
        key = a << 32 | b
        k = self.number.get(key)
        if k is None:
            k = self.number[key] = len(self.pairs)
            self.pairs.append(key)
            self.shown.append(f"{a}|{b}")
        return k

    def learn(self, words: Sequence[str]) -> None:
        """Align words and keep the result."""
        text = LEAD + "".join(words)
        ids_a, ids_b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])
        spelled_a, spelled_b = [self.bytes_a[i] for i in ids_a], [self.bytes_b[i] for i in ids_b]
        if not b"".join(spelled_a) == b"".join(spelled_b) == text.encode():
            if len(words) > 1:
                self.learn(words[:len(words) // 2])
                self.learn(words[len(words) // 2:])
            else:
                self.lost.add(len(self.groups))
                self._keep(words[0], 0, 0, [])
            return
        length_a, length_b = list(map(len, spelled_a)), list(map(len, spelled_b))
        groups = common_groups(length_a, length_b)
        end = len(LEAD)
        while end:
            a, b = next(groups)
            end -= sum(length_a[i] for i in a)
        for word in words:
            end, n_a, n_b, shown = len(word.encode()), 0, 0, []
            while end:
                a, b = next(groups)
                if len(a) == len(b) == 1:
                    i = a.start
                    pair = self.pair(ids_a[i], ids_b[b.start])
                    shown.append(self.shown[pair])
                    self.linked.append(pair)
                    end -= length_a[i]
                else:
                    shown.append(",".join([str(ids_a[i]) for i in a]) + "|" + ",".join([str(ids_b[i]) for i in b]))
                    self.linked.extend([self.pair(ids_a[i], ids_b[k]) for i, k in links(a, b, length_a, length_b)])
                    end -= sum(length_a[a.start:a.stop])
                n_a += len(a)
                n_b += len(b)
            self._keep(word, n_a, n_b, shown)

    def _keep(self, word: str, n_a: int, n_b: int, shown: list[str]) -> None:
        self.known[word] = len(self.groups)
        self.sizes.extend((n_a, n_b, len(shown)))
        self.groups.append(";".join(shown))
        self.ends.append(len(self.linked))

    def __call__(self, texts: Sequence[str]) -> list[pa.Array]:
        """The columns of ``FOUND`` for some texts."""
        if len(self.linked) > MOST_LINKS:
            self.forget()
        words = [WORD.findall(" " + text) if text else [] for text in texts]
        new = set(chain.from_iterable(words)) - self.known.keys()
        # Texts that end in white space have a last word that nothing can follow.
        last = {x[-1] for x in words if x and x[-1][-1].isspace()} & new
        new = list(new - last)
        for part in [new[a:a + LEARNT] for a in range(0, len(new), LEARNT)] + [[word] for word in last]:
            self.learn(part)
        own = [list(map(self.known.__getitem__, x)) for x in words]
        if self.lost:
            own = [x if self.lost.isdisjoint(x) else [] for x in own]
        first = np.append(0, np.cumsum([len(x) for x in own]))
        numbers = np.fromiter(chain.from_iterable(own), np.int64, int(first[-1]))
        total = lambda x: np.diff(np.append(0, np.cumsum(x, axis=0))[first])
        sizes, ends = np.array(self.sizes).reshape(-1, 3), np.array(self.ends)
        n_links = np.diff(ends)[numbers]
        places = np.repeat(ends[numbers] - (np.cumsum(n_links) - n_links), n_links) + np.arange(n_links.sum())
        # Each text's different pairs, with how often it links them.
        per_text, n = total(n_links), max(len(self.pairs), 1)
        keys, times = np.unique(np.repeat(np.arange(len(texts)), per_text) * n + np.array(self.linked)[places],
                                return_counts=True)
        bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * n).astype(np.int32)
        return [
            *[pa.array(total(sizes[numbers, c])) for c in range(3)], pa.array(per_text),
            pa.array([";".join(map(self.groups.__getitem__, x)) for x in own]),
            pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.array(self.pairs)[keys % n])),
            pa.ListArray.from_arrays(pa.array(bounds), pa.array(times))]


def align(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """The aligned tokens of every document, beside its id.

    ``groups`` lists the ids of both sides, ``a1,a2|b1;a3|b2,b3``; ``pairs`` are
    the different linked ids (a * 2^32 + b) and ``times`` how often each is
    linked. Special tokens' own strings are plain text. A null or empty text has
    no tokens, nor has one that a tokenizer does not give back byte for byte."""
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        byte_level, pieces = a.read(), b.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        for batch in batches:
            for at, texts in text_slices(batch.column(1).to_pylist(), SLICE):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *aligner(texts)], schema.names)

    docs = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([docs.schema[0], *T.StructType.fromDDL(FOUND)])
    return docs.mapInArrow(run, schema)


def pair_counts(linked: DataFrame) -> DataFrame:
    """Per id pair, how many links of all texts hold it (``total``), and whether
    no other pair with the same id of the second tokenizer has more (``best``)."""
    totals = linked.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")) \
        .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("total"))
    folder = new_run_dir(linked.sparkSession, "pair_counts")
    totals.write.parquet(folder)
    totals = linked.sparkSession.read.parquet(folder)
    b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    # One row per id of the vocabulary at most.
    highest = totals.groupBy(b.alias("b")).agg(F.max("total").alias("highest"))
    return totals.join(F.broadcast(highest), b == F.col("b")) \
        .select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))


def alignment_strength(docs: DataFrame, byte_level_path: str, pieces_path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """How well two tokenizers agree on every document.

    Per row, besides its id: tokens of both sides, groups, links, a digest of
    the groups ('' without tokens), ``n_best`` links that are the most frequent
    of all documents for their second id, and ``count_sum``, the corpus-wide
    counts of the row's links added up. Ids may be null or repeated; other
    columns are ignored; an empty table gives no rows."""
    folder = new_run_dir(docs.sparkSession, "alignment")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    align(docs, byte_level_path, pieces_path, id_col, text_col).withColumn("groups", digest) \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    aligned = docs.sparkSession.read.parquet(folder)

    counts = pair_counts(aligned)
    # Frequent pairs make up most links; their counts go to where the texts are.
    frequent = F.broadcast(counts.orderBy(F.col("total").desc(), "pair").limit(BROADCAST_PAIRS))
    held = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")) \
        .select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    summed = lambda found: found.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("total")).alias("count_sum"))
    seldom = held.join(frequent, "pair", "left_anti").join(counts, "pair")
    sums = summed(held.join(frequent, "pair")).unionByName(summed(seldom)) \
        .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("bigint")
    return aligned.join(sums, "row", "left").select(
        id_col, "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), F.col("groups").alias("groups_sha256"))
