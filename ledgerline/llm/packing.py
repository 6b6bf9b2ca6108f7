"""Order-preserving packing of documents into training sequences.

Documents stay in their stored order and are cut into windows of at most
``length`` tokens. Where to cut is a trade: a window that ends early wastes
padding, one that ends inside a document truncates it. A dynamic programme
over all document and sentence ends finds the cuts with the least padding
plus truncation penalty; because padding is linear in the place of the cut,
a monotone queue gives each best transition in constant time.

Every task packs the documents of its own input partition as a stream, so
nothing is shuffled and memory stays bounded however long the partition is.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.pieces import PieceEncoder, read_vocabulary, text_slices

#: Penalties, in tokens of padding, for a window that ends at a sentence end
#: inside a document, and inside a sentence.
SENTENCE_CUT, INNER_CUT = 8, 24
#: Sentences longer than LONG tokens may be cut every STEP tokens.
LONG, STEP = 96, 32
#: Tokens gathered before windows are chosen; the last window is carried on.
STRETCH = 1_000_000

SCHEMA = ("doc_id bigint, start bigint, length bigint, tokens binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The window ends among ``places`` (ascending from 0, gaps of at most
    ``length``) with the least padding plus penalties; the last place is
    always one."""
    at, cost = places.tolist(), penalties.tolist()
    # A path's cost plus the place it has reached is its number of windows
    # times the length plus its penalties, which no later cut changes.
    total, back = [0] * len(at), [0] * len(at)
    queue = deque([0])
    for j in range(1, len(at)):
        while at[j] - at[queue[0]] > length:
            queue.popleft()
        i = queue[0]
        back[j] = i
        value = total[j] = total[i] + length + cost[j]
        while queue and total[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = back[j]
    return cuts[::-1]


def cut_places(n: int, doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where a window may end, with their penalties."""
    penalty = np.full(n + 1, -1, np.int16)
    penalty[sentence_ends] = SENTENCE_CUT
    penalty[doc_ends] = penalty[0] = penalty[n] = 0
    known = np.flatnonzero(penalty >= 0)
    gap = np.diff(known)
    more = np.where(gap > LONG, (gap - 1) // STEP, 0)
    step = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    penalty[np.repeat(known[:-1], more) + step * STEP] = INNER_CUT
    places = np.flatnonzero(penalty >= 0)
    return places, penalty[places]


def split_tail(cuts: list[int], length: int) -> list[int]:
    """A last window of a size that is no power of two is padded; cut it into
    powers of two where that costs less than its padding."""
    begin = cuts[-2] if len(cuts) > 1 else 0
    size = cuts[-1] - begin
    bits = [1 << k for k in range(size.bit_length()) if size >> k & 1][::-1]
    if len(bits) == 1 or (len(bits) - 1) * INNER_CUT >= length - size:
        return cuts
    return [*cuts[:-1], *(begin + np.cumsum(bits)).tolist()]


class Packer:
    """Packs one partition's documents, given as token arrays in order."""

    def __init__(self, length: int, sentence_end: np.ndarray, partition: int):
        self.length, self.sentence_end = length, sentence_end
        self.sequence = partition << 40
        self.tokens = np.zeros(0, np.uint32)
        # Of the documents in self.tokens: id, tokens in all, where they begin
        # (below 0 if a part is packed already).
        self.docs = np.zeros((0, 3), np.int64)

    def add(self, doc_ids: np.ndarray, tokens: np.ndarray, bounds: np.ndarray) -> None:
        rows = np.stack([doc_ids, np.diff(bounds), bounds[:-1] + len(self.tokens)], axis=1)
        self.docs = np.concatenate([self.docs, rows])
        self.tokens = np.concatenate([self.tokens, tokens])

    def take(self, last: bool) -> Iterator[pa.RecordBatch]:
        n = len(self.tokens)
        if not n:
            return
        ids, sizes, begins = self.docs.T
        places, penalties = cut_places(n, begins + sizes, np.flatnonzero(self.sentence_end[self.tokens]) + 1)
        cuts = choose_cuts(places, penalties, self.length)
        cuts = split_tail(cuts, self.length) if last else cuts[:-1]
        if not cuts:
            return
        ends = np.array(cuts)
        windows = np.append(0, ends)
        borders = np.unique(np.concatenate([windows, begins[(begins > 0) & (begins < ends[-1])]]))
        a, b = borders[:-1], borders[1:]
        doc, window = np.searchsorted(begins, a, "right") - 1, np.searchsorted(ends, a, "right")
        data = pa.py_buffer(self.tokens[:ends[-1]].astype("<u4").tobytes())
        spans = pa.py_buffer((borders * 4).astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays([
            pa.array(ids[doc]), pa.array(a - begins[doc]), pa.array(b - a),
            pa.Array.from_buffers(pa.binary(), len(a), [None, spans, data]), pa.array(sizes[doc]),
            pa.array(self.sequence + window), pa.array(a - windows[window])],
            ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(cuts)
        keep = begins + sizes > ends[-1]
        self.docs = self.docs[keep] - np.array([0, 0, ends[-1]])
        self.tokens = self.tokens[ends[-1]:]


def pack(docs: DataFrame, vocabulary_path: str, length: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Each document is its token ids and then ``end_id``; null text counts as
    empty, so it is one token. One row per piece of a document: where it
    starts in the document, its tokens (unsigned 32-bit, little-endian), and
    its place in its sequence. Every token lies in exactly one piece. An
    empty table gives no rows; other columns are ignored."""
    vocabulary = read_vocabulary(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {t: i for i, t in enumerate(vocabulary["tokens"]) if i not in vocabulary["special"].values()}
        merger = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        encoder = PieceEncoder(vocabulary, lambda piece: merger.encode_ordinary(piece.decode()))
        ends = np.array([t.rstrip(b" ").endswith((b".", b"!", b"?", b"\n")) for t in vocabulary["tokens"]])
        packer = Packer(length, ends, TaskContext.get().partitionId())
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, texts in text_slices(batch.column(1).to_pylist()):
                ids, bounds = encoder.token_ids(texts)
                packer.add(doc_ids[row:row + len(texts)], np.insert(ids, bounds[1:], end_id),
                           bounds + np.arange(len(bounds)))
                if len(packer.tokens) >= STRETCH:
                    yield from packer.take(last=False)
        yield from packer.take(last=True)

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .mapInArrow(run, SCHEMA)
