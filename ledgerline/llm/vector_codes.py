"""Short codes for vectors: each part of a vector becomes the number of the
nearest entry in that part's codebook, learnt by ball k-means.

The parts that an entry has gathered form a ball around it. Two facts about
balls save most distances when entries have moved:

* only entries nearer to a ball's centre than twice its radius can take parts
  from it; these are its neighbours;
* a part at distance r from its centre can only go to neighbours nearer than
  2r to that centre. So the parts in the core of a ball stay without any
  further look, and those in each ring around the core are compared with the
  neighbours of that ring alone.

Components are whole numbers and all comparisons are exact, so the codes are
those that comparing every part with every entry would give, ties included.
Every round reads the vectors with the entries they belonged to and writes
them anew. Only codebooks, whose size is fixed, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import join_path, new_run_dir

#: A component becomes the whole number at or below SCALE times its value.
SCALE = 1024
#: Up to this size of components, sums of products are exact as doubles, which multiply faster.
EXACT = 1 << 22


def whole_components(vector: Column) -> Column:
    """The vector as ``array<bigint>``; null if it is null or has a null or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point from every entry."""
    small = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) < EXACT
    p, e = (x.astype(np.float64 if small else np.int64) for x in (points, entries))
    return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)


class Balls:
    """One part's codebook, with the entries around each entry in order of distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = distances(entries, entries)
        self.around = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.around, axis=1)

    def assign(self, points: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every point, of equals the first, and the
        squared distance; ``own`` is the entry whose ball each point lay in."""
        moved = points - self.entries[own]
        code, error = own.copy(), (moved * moved).sum(1)
        order = np.argsort(own, kind="stable")
        ends = np.cumsum(np.bincount(own, minlength=len(self.entries)))
        for ball in np.unique(own).tolist():
            members = order[ends[ball - 1] if ball else 0:ends[ball]]
            radius = error[members].max()
            n = int(np.searchsorted(self.gaps[ball], 4 * radius, "right"))
            neighbours, gaps = self.around[ball, :n], self.gaps[ball, :n]
            # An entry as far as twice the point's distance may be just as near, and come first.
            reach = np.searchsorted(gaps, 4 * error[members], "right")
            inner = 1
            while inner < n:
                outer = min(2 * inner, n)
                ring = members[(reach > inner) & (reach <= outer)]
                if len(ring):
                    near = np.sort(neighbours[:outer])
                    far = distances(points[ring], self.entries[near])
                    best = far.argmin(axis=1)
                    code[ring], error[ring] = near[best], far[np.arange(len(ring)), best]
                inner = outer
        return code, error


def _matrix(column: pa.Array, n_rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n_rows, -1)


def _lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(values.ravel()))


def assign(coded: DataFrame, books: np.ndarray) -> DataFrame:
    """``coded`` with ``codes`` and ``errors`` under the codebooks ``books`` (part, entry, component)."""
    shared = coded.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls = [Balls(entries) for entries in shared.value]
        for batch in batches:
            if not batch.num_rows:
                continue
            points = np.split(_matrix(batch["vector"], batch.num_rows), len(balls), axis=1)
            own = _matrix(batch["codes"], batch.num_rows)
            found = [b.assign(p, own[:, k]) for k, (b, p) in enumerate(zip(balls, points, strict=True))]
            codes, errors = (np.stack(x, axis=1) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["vector"], _lists(codes), _lists(errors)],
                                             ["row", "vector", "codes", "errors"])

    found = T.StructType.fromDDL("vector array<bigint>, codes array<bigint>, errors array<bigint>")
    return coded.select("row", "vector", "codes").mapInArrow(run, T.StructType([coded.schema["row"], *found]))


def centres(coded: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean of its parts, rounded
    down; an entry without parts stays."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One more component counts the parts.
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            points = _matrix(batch["vector"], batch.num_rows).reshape(-1, parts, width) if batch.num_rows else None
            for k in range(parts if batch.num_rows else 0):
                code = _matrix(batch["codes"], batch.num_rows)[:, k]
                np.add.at(sums[k], code, np.insert(points[:, k], width, 1, axis=1))
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    totals = coded.select("vector", "codes").mapInArrow(run, "place bigint, total bigint") \
        .groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros((parts, entries, width + 1), np.int64)
    sums.ravel()[totals["place"].to_numpy()] = totals["total"].to_numpy()
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_col: str = "vec_id",
             vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component).

    The rows come back without ``vector_col`` and with ``codes`` and ``errors``
    (squared distances from the entries), one value per part, in place of
    columns of these names. Codebooks start as the vectors with the smallest
    ids. Vectors that are null or hold null or non-finite components are left
    out; the others must all have the same number of components, a multiple of
    ``parts``, each below 2^28 in size once scaled. Without vectors the codebooks are empty."""
    spark = vectors.sparkSession
    others = [c for c in vectors.columns if c not in (vector_col, "codes", "errors")]
    rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
                          whole_components(F.col(f"`{vector_col}`")).alias("vector")).where("vector IS NOT NULL")
    first = rows.orderBy(f"row.`{id_col}`").limit(entries).select("vector").collect()
    books = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1 if first else 0).swapaxes(0, 1)
    # Before the first round all parts lie in the ball of the first entry.
    coded = rows.withColumn("codes", F.array_repeat(F.lit(0).cast("bigint"), parts)) \
        .withColumn("errors", F.col("codes"))
    folder = new_run_dir(spark, "vector_codes")
    for number in range(rounds + 1 if first else 0):
        path = join_path(folder, str(number))
        coded = assign(coded, books)
        (coded if number < rounds else coded.drop("vector")).write.parquet(path)
        coded = spark.read.parquet(path)
        if number < rounds:
            books = centres(coded, books)
    return coded.select("row.*", "codes", "errors"), books
