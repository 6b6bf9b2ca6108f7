"""Exact Jaccard join of documents on word shingles.

Two documents link when their shingle sets overlap enough. The work is cut
into *cells* of documents that could link, and each cell is searched with
T-occurrence queries over an inverted index:

1. Shingles are ordered by frequency, and each set's rarest few (its prefix)
   are looked up among all documents. A document that links with any other
   must share a given number of them; most documents do not and leave here.
2. All documents that share a prefix shingle join the cell of the smallest
   of them. Copies share most shingles and so meet in few cells.
3. In a cell, a document's short inverted lists are merged to count how often
   each candidate occurs, and candidates are looked up in its long lists by
   binary search only (DivideSkip). Candidates that are already connected
   need no look-up, so a large group of near copies costs little more than
   its size.

Documents with equal sets take part once. Nothing is capped: every pair that
reaches the threshold is connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.wordscan import NOT_SPACE, mix, scan_words, shingles, slices
from ledgerline.session import cut_lineage

#: Shingles in this share of documents or more count as frequent. At most
#: (shingles per document) / FREQUENT of them exist at any corpus size.
FREQUENT = 0.002
#: Shingles of the documents that one task searches at a time; larger cells are split.
CELL = 2_000_000


def text_shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a slice of texts, and where each text's begin."""
    words = scan_words(data, bounds, NOT_SPACE)
    text, hashes = shingles(words, words.hashes(), size)
    return hashes, np.searchsorted(text, np.arange(len(bounds)))


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document, the size of its set and a 128-bit fingerprint of it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in slices(batch.column(1)):
                hashes, first = text_shingles(data, bounds, size)
                n, marks = np.zeros(b - a, np.int64), np.zeros((2, b - a), np.uint64)
                for i in range(b - a):
                    own = np.unique(hashes[first[i]:first[i + 1]])
                    n[i] = len(own)
                    marks[0, i], marks[1, i] = own.sum(), mix(own + np.uint64(11)).sum()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(n), *[pa.array(m.view(np.int64)) for m in marks]],
                    ["doc_id", "n_shingles", "mark1", "mark2"])

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, mark1 bigint, mark2 bigint")


def frequent_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequent shingles (sorted hashes), their counts, and the smallest of
    the first documents that have them. A shingle that is frequent over all
    documents is so in at least one slice of them, so every slice reports
    only its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in slices(batch.column(1)):
                hashes, first = text_shingles(data, bounds, size)
                found, where, count = np.unique(hashes, return_index=True, return_counts=True)
                often = count >= max(3, FREQUENT * (b - a))
                doc = np.searchsorted(first, where[often], "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[often].view(np.int64)), pa.array(count[often]), batch.column(0)[a:b].take(pa.array(doc))],
                    ["shingle", "n", "hub"])

    least = FREQUENT * docs.count()
    table = docs.mapInArrow(run, "shingle bigint, n bigint, hub bigint").groupBy("shingle") \
        .agg(F.sum("n").alias("n"), F.min("hub").alias("hub")).where(F.col("n") >= least).toArrow()
    shingle = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], table["n"].to_numpy()[order], table["hub"].to_numpy()[order]


def prefix_entries(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The prefix of every set as rows ``doc_id``, ``need``, ``shingle``, and
    for frequent shingles ``hub``.

    A set may lack ``spare`` of its shingles in a partner. Prefixes of 2 spare
    + 1 shingles then have at least spare + 1 in common, where the smaller
    set counts; ``need`` is that number for the smallest possible partner.
    Shingles are cut to 48 bits; a clash only adds a candidate."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts, hubs = shared.value
        maybe = np.zeros(1 << 20, bool)
        maybe[frequent & np.uint64((1 << 20) - 1)] = True
        for batch in batches:
            for a, b, data, bounds in slices(batch.column(1)):
                hashes, first = text_shingles(data, bounds, size)
                chosen, need = [], np.zeros(b - a, np.int32)
                for i in range(b - a):
                    own = np.unique(hashes[first[i]:first[i + 1]])
                    least = (percent * len(own) + 99) // 100
                    spare = len(own) - least
                    need[i] = 1 + least - (percent * least + 99) // 100
                    rank = np.zeros(len(own), np.int64)
                    often = maybe[own & np.uint64((1 << 20) - 1)]
                    if often.any():
                        at = np.minimum(np.searchsorted(frequent, own[often]), len(frequent) - 1)
                        rank[often] = np.where(frequent[at] == own[often], counts[at], 0)
                    rare, often = own[rank == 0][:2 * spare + 1], own[rank > 0]
                    often = often[np.argsort(rank[rank > 0], kind="stable")][:2 * spare + 1 - len(rare)]
                    chosen += [rare, often]
                n = np.array([len(x) for x in chosen], np.int64)
                doc = np.repeat(np.repeat(np.arange(b - a), 2), n)
                often = np.repeat(np.arange(len(n)) % 2 > 0, n)
                chosen, hub = np.concatenate(chosen), np.zeros(len(doc), np.int64)
                hub[often] = hubs[np.searchsorted(frequent, chosen[often])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b].take(pa.array(doc)), pa.array(need[doc]),
                     pa.array((chosen >> np.uint64(16)).view(np.int64)), pa.array(hub, mask=~often)],
                    ["doc_id", "need", "shingle", "hub"])

    return docs.mapInArrow(run, "doc_id bigint, need int, shingle bigint, hub bigint")


def candidate_cells(entries: DataFrame, sets: DataFrame) -> DataFrame:
    """``hub``, ``doc_id`` and ``n_shingles`` of the documents that may link with others of their cell."""
    # Lists of rare shingles are short, so a window may hold one. Frequent
    # shingles know their hub, and their rows are spread by document.
    alike = Window.partitionBy("list")
    place = F.when(F.col("hub").isNull(), F.col("shingle")).otherwise(F.xxhash64("doc_id", "shingle"))
    shared = entries.withColumn("list", place).select(
        "doc_id", "need", "hub", F.min("doc_id").over(alike).alias("first"), F.max("doc_id").over(alike).alias("last")) \
        .where("hub is not null or first <> last") \
        .groupBy("doc_id", "need", F.coalesce("hub", "first").alias("hub")).agg(F.count("*").alias("n"))
    # If both partners leave out the hubs where they share least, each less
    # than half of ``need`` shingles, at least one common hub remains.
    own = Window.partitionBy("doc_id")
    enough = shared.withColumn("all", F.sum("n").over(own)) \
        .withColumn("so_far", F.sum("n").over(own.orderBy("n", "hub"))) \
        .where((F.col("all") >= F.col("need")) & (2 * F.col("so_far") > F.col("need") - 1))
    # Of equal sets the smallest id stands for all.
    firsts = sets.groupBy("n_shingles", "mark1", "mark2").agg(F.min("doc_id").alias("doc_id")) \
        .select("doc_id", "n_shingles")
    cells = enough.select("doc_id", "hub").join(firsts, "doc_id")
    sizes = cells.groupBy("hub").agg(F.count("*").alias("in_cell")).where("in_cell > 1")
    return cells.join(sizes, "hub").drop("in_cell")


class Search:
    """T-occurrence queries among the documents of some cells."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray, percent: int):
        sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
        self.percent, self.sets = percent, sets
        self.size = np.array([len(s) for s in sets])
        self.begin = np.append(0, np.cumsum(self.size))
        # The inverted index: which list each shingle of each document is in,
        # where lists begin, and the documents in them.
        _, self.lists, self.length = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.at = np.append(0, np.cumsum(self.length))
        self.entries = np.repeat(np.arange(len(sets)), self.size)[np.argsort(self.lists, kind="stable")]
        self.parent = np.arange(len(sets))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def connect(self) -> np.ndarray:
        """Find all links; the root of every document afterwards."""
        shared = np.add.reduceat(np.append(self.length[self.lists] > 1, False), self.begin[:-1]) * (self.size > 0)
        least = (self.percent * self.size + 99) // 100
        for i in np.flatnonzero((self.size > 0) & (shared >= least)).tolist():
            self.query(i, int(least[i]))
        return np.array([self.root(i) for i in range(len(self.sets))])

    def query(self, i: int, least: int) -> None:
        own = self.lists[self.begin[i]:self.begin[i + 1]]
        order = np.argsort(self.length[own], kind="stable")
        # All but a few of the required occurrences may come from long lists.
        n_long = least - max(1, least // 20)
        short, long = order[:len(own) - n_long], order[len(own) - n_long:]
        begin, n = self.at[own[short]], self.length[own[short]]
        places = np.repeat(begin - (np.cumsum(n) - n), n) + np.arange(n.sum())
        found, count = np.unique(self.entries[places], return_counts=True)
        # Each pair once, from its larger document; sizes must be near enough.
        fit = (count >= least - n_long) & (self.size[found] * 100 >= self.percent * self.size[i]) \
            & ((self.size[found] < self.size[i]) | ((self.size[found] == self.size[i]) & (found < i)))
        found, count = found[fit], count[fit]
        wanted = self.sets[i][long]
        for k in np.argsort(-count, kind="stable").tolist():
            other, mine = int(found[k]), self.root(i)
            theirs = self.root(other)
            if theirs == mine:
                continue
            there = self.sets[other]
            at = np.minimum(np.searchsorted(there, wanted), len(there) - 1)
            overlap = int(count[k] + (there[at] == wanted).sum())
            if 100 * overlap >= self.percent * (self.size[i] + self.size[other] - overlap):
                self.parent[max(mine, theirs)] = min(mine, theirs)


def search_cells(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the documents of each ``cell``; rows are
    ``cell``, ``doc_id``, ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(part: pa.Table) -> pa.RecordBatch:
            ids = part["doc_id"].to_numpy()
            _, where = np.unique(ids, return_index=True)  # cells searched together may share documents
            part, ids = part.take(where), ids[where]
            pieces = [text_shingles(data, bounds, size) for _, _, data, bounds in slices(part["text"])]
            first = np.append(0, np.cumsum(np.concatenate([np.diff(f) for _, f in pieces])))
            roots = Search(np.concatenate([h for h, _ in pieces]), first, percent).connect()
            linked = roots != np.arange(len(roots))
            return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["a", "b"])

        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            cells = waiting["cell"].to_numpy()
            whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            begin = 0
            weight = np.cumsum(waiting["n_shingles"].to_numpy())
            while begin < whole:  # whole cells, about CELL shingles at a time
                reach = int(np.searchsorted(weight, weight[begin] + CELL, "right"))
                end = int(np.searchsorted(cells, cells[min(reach, whole - 1)], "left")) if reach < whole else whole
                if end <= begin:
                    end = int(np.searchsorted(cells, cells[begin], "right"))
                yield search(waiting.slice(begin, end - begin))
                begin = end
            waiting = waiting.slice(whole)
        if waiting is not None and len(waiting):
            yield search(waiting)

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, size: int = 4, percent: int = 85,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` (different shingles of ``size``
    words) and ``component_id`` (smallest id that links reach).

    Documents link when ``100 * intersection >= percent * union``. A text of
    fewer words is one shingle. Null texts and texts without words have no
    shingles and link with nothing. Ids must be unique and not null; other
    columns are ignored; an empty table gives no rows."""
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    sets = cut_lineage(document_sets(docs, size))
    cells = cut_lineage(candidate_cells(prefix_entries(docs, size, percent), sets))
    # A cell too large for one task is dealt into parts, and every two parts meet in one task.
    parts = cells.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / F.lit(CELL)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.xxhash64("hub", F.least(part, other), F.greatest(part, other)))
    placed = cells.join(parts, "hub").select("doc_id", "n_shingles", F.explode(meets).alias("cell"))
    links = search_cells(placed.join(docs, "doc_id").select("cell", "doc_id", "n_shingles", "text"), size, percent)
    same = ["n_shingles", "mark1", "mark2"]
    joined = components(links).withColumnRenamed("node", "first")
    classes = sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")) \
        .join(joined, "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    return sets.select("doc_id", *same).join(classes, same, "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document, that of the smallest id, of every group that links connect."""
    groups = near_duplicates(docs, size, percent, id_col, text_col)
    others = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_other"))
    return docs.join(others, F.col(id_col) == F.col("_other"), "left_anti")
