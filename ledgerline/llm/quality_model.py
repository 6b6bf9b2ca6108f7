"""A quality classifier learnt from trusted good documents and unlabelled text.

Positive-unlabelled learning needs no examples of bad text: the risk on bad
text is the risk of calling unlabelled text good, less the part that the
good documents among it explain. That difference cannot be negative in
truth, so training holds it at zero or above, which stops the model from
memorising the sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.gated_network import Adam, sigmoid
from ledgerline.llm.sampling import in_sample
from ledgerline.llm.wordscan import NOT_SPACE, SMALL_SLICE, runs, scan_words, slices, span_hashes

#: About how many trusted and unlabelled documents training reads at most.
MOST_TRUSTED, MOST_UNLABELLED = 20_000, 40_000
HIDDEN, STEPS, BATCH = 24, 1500, 1024


def text_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, how its characters, words and lines are made up: the share of
    every ASCII character, and how much is repeated."""
    n = len(bounds) - 1
    size = np.diff(bounds)
    text = np.repeat(np.arange(n), size)
    letters = np.minimum(data, 128).astype(np.int64)
    shares = np.bincount(text * 129 + letters, minlength=129 * n).reshape(n, 129) / np.maximum(size, 1)[:, None]
    words = scan_words(data, bounds, NOT_SPACE)
    hashes, of_word, count = words.hashes(), words.text_of_word(), np.diff(words.first)
    per_word = lambda x: np.bincount(of_word, x, n) / np.maximum(count, 1)
    length = words.ends - words.starts
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])) if len(hashes) else hashes > 0
    seen = np.unique(hashes ^ of_word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]
    new = np.zeros(len(hashes))
    new[seen] = 1
    starts, ends = runs(data != 10, bounds)
    of_line = np.searchsorted(bounds, starts, "right") - 1
    lines = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends) ^ of_line.astype(np.uint64)
    n_lines = np.bincount(of_line, minlength=n)
    new_lines = np.bincount(of_line[np.unique(lines, return_index=True)[1]], minlength=n)
    more = [np.log1p(count) / 10, per_word(length) / 10, per_word(length > 15), per_word(length == 1), per_word(again),
            per_word(new), 1 - new_lines / np.maximum(n_lines, 1), n_lines / np.maximum(count, 1), count == 0]
    # Square roots bring out characters that are rare but telling.
    return np.concatenate([np.sqrt(shares), np.stack(more, axis=1)], axis=1).astype(np.float32)


def features(text: Column) -> Column:
    """:func:`text_features` as ``array<float>``; null counts as empty."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [text_features(data, bounds) for _, _, data, bounds in slices(batch, SMALL_SLICE)]
            table = np.concatenate(rows) if rows else np.zeros((0, 1), np.float32)
            ends = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(table.ravel()))

    return F.arrow_udf(run, "array<float>")(text)


class QualityModel:
    """One hidden layer over standardised features."""

    def __init__(self, trusted: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0):
        """Learn from feature rows; ``prior`` is the share of good texts among the unlabelled."""
        rng = np.random.default_rng(seed)
        both = np.concatenate([trusted, unlabelled])
        self.mean, self.scale = both.mean(axis=0), both.std(axis=0) + 1e-3
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.p = {"in": draw(both.shape[1], HIDDEN), "in_bias": np.zeros(HIDDEN, np.float32), "out": draw(HIDDEN),
                  "out_bias": np.zeros(1, np.float32)}
        step = Adam(self.p, decay=0.01)
        for i in range(STEPS):
            step.rate = 0.01 * (1 - i / STEPS) + 1e-4
            p, u = (x[rng.integers(0, len(x), BATCH)] for x in (trusted, unlabelled))
            x = self.standard(np.concatenate([p, u]))
            h = np.tanh(x @ self.p["in"] + self.p["in_bias"])
            chance = sigmoid(h @ self.p["out"] + self.p["out_bias"][0])
            # Logistic losses; their gradients are chance - 1 for good and chance for bad.
            called_good = -np.log(np.maximum(1 - chance, 1e-7))
            bad_risk = called_good[BATCH:].mean() - prior * called_good[:BATCH].mean()
            on_bad = np.concatenate([-prior * chance[:BATCH], chance[BATCH:]])
            on_good = np.concatenate([prior * (chance[:BATCH] - 1), np.zeros(BATCH, np.float32)])
            error = ((on_good + on_bad if bad_risk >= 0 else -on_bad) / BATCH).astype(np.float32)
            to_h = error[:, None] * self.p["out"] * (1 - h * h)
            step.step({"in": x.T @ to_h, "in_bias": to_h.sum(axis=0), "out": h.T @ error,
                       "out_bias": error.sum(keepdims=True)})

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8).astype(np.float32)

    def chances(self, x: np.ndarray) -> np.ndarray:
        h = np.tanh(self.standard(x) @ self.p["in"] + self.p["in_bias"])
        return sigmoid((h @ self.p["out"] + self.p["out_bias"][0]).astype(float))


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Train on the texts of ``docs`` (``doc_id``, ``text``) that ``labels``
    (``doc_id``, ``quality``) marks good, about MOST_TRUSTED at most, and on
    about MOST_UNLABELLED documents whatever their label. The share of good
    text is estimated from the labels; null labels are left out. Without good
    documents there is no model."""
    good = F.col("quality") == 1
    prior, n_good = labels.agg(F.avg(F.col("quality").cast("double")), F.count_if(good)).first()
    if not n_good:
        return None
    trusted = labels.where(good & in_sample(n_good, MOST_TRUSTED)) \
        .select("doc_id", F.lit(True).alias("trusted")).distinct()
    unlabelled = in_sample(docs.count(), MOST_UNLABELLED)
    rows = docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left") \
        .withColumns({"trusted": F.coalesce("trusted", F.lit(False)), "unlabelled": unlabelled}) \
        .where("trusted or unlabelled") \
        .select("doc_id", "trusted", "unlabelled", features(F.col("text")).alias("features")).toArrow().sort_by("doc_id")
    if not len(rows):
        return None
    width = len(rows["features"][0])
    table = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    chosen = {k: table[rows[k].to_numpy()] for k in ("trusted", "unlabelled")}
    return QualityModel(chosen["trusted"], chosen["unlabelled"], min(prior, 0.99)) if all(map(len, chosen.values())) else None


def quality(text: Column, model: QualityModel | None) -> Column:
    """Probability that a text is good; 1 for all without a model. Null counts as empty."""
    if model is None:
        return F.lit(1.0)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chances = [model.chances(text_features(data, bounds)) for _, _, data, bounds in slices(batch, SMALL_SLICE)]
            yield pa.array(np.concatenate(chances) if chances else np.zeros(0))

    return F.arrow_udf(run, "double")(text)
