"""Toxicity of whole texts, as the highest score of any of their windows.

The network in :mod:`gated_network` is trained here on a bounded sample of
labelled documents. Labels are per document, but only a few words make a
document toxic, so training first finds the window of each document with the
most telling beginning of a word and learns from those, besides random windows
of documents that are not toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.gated_network import WINDOW, Adam, GatedNetwork, beginnings, letter_triples, sigmoid, windows
from ledgerline.llm.sampling import in_sample
from ledgerline.llm.wordscan import ALNUM, SMALL_SLICE, Words, mix, scan_words, slices

#: About how many labelled documents of each class training reads at most.
MOST_TOXIC, MOST_OTHER = 1000, 2000
#: Documents a word must be in to have a vector of its own.
LEAST_KNOWN = 5
#: Windows begin so many words apart, in training too; a passage of up to WINDOW - STRIDE words lies whole in one.
STRIDE = WINDOW // 2
STEPS, BATCH = 300, 192


class Corpus:
    """Labelled texts as words; different words are numbered."""

    def __init__(self, texts: pa.Array, label: np.ndarray):
        self.label, hashes = label, [np.zeros(0, np.uint64)]
        parts = [(np.zeros(0, np.uint8), *[np.zeros(0, np.int64)] * 3)]
        n_bytes = n_words = 0
        for _, _, data, bounds in slices(texts):
            words = scan_words(data, bounds, ALNUM)
            hashes.append(words.hashes())
            parts.append((words.data, words.starts + n_bytes, words.ends + n_bytes, words.first[1:] + n_words))
            n_bytes, n_words = n_bytes + len(data), n_words + len(words.starts)
        data, starts, ends, first = map(np.concatenate, zip(*parts, strict=True))
        self.words = Words(data, np.zeros(0, np.int64), starts, ends, np.append(0, first))
        self.different, self.where, self.word = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        self.triples, self.first = letter_triples(self.words, self.where)
        self.beginnings = beginnings(self.words, self.where)
        text = self.words.text_of_word()
        pairs = np.unique(text * max(len(self.different), 1) + self.word)
        self.in_text, self.in_word = np.divmod(pairs, max(len(self.different), 1))

    def frequent_words(self) -> np.ndarray:
        return self.different[np.bincount(self.in_word, minlength=len(self.different)) >= LEAST_KNOWN]

    def telling(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the texts that ``chosen`` marks, beginnings of words (see
        :func:`beginnings`) that are found more often in toxic ones: sorted
        keys and log odds, which shrink towards 0 for beginnings in few."""
        n1, n0 = (self.label[chosen] > 0).sum() + 1, (self.label[chosen] == 0).sum() + 1
        own = chosen[self.in_text]
        in_text, in_word = self.in_text[own], self.in_word[own]
        keys, odds = [], []
        for column in self.beginnings.T:
            key = column[in_word]
            once = np.unique(mix(key) ^ in_text.astype(np.uint64), return_index=True)[1]
            key, toxic = key[once], self.label[in_text[once]] > 0
            found, place = np.unique(key, return_inverse=True)
            c1, c0 = np.bincount(place[toxic], minlength=len(found)), np.bincount(place[~toxic], minlength=len(found))
            value = np.log((c1 + 0.5) / n1 * n0 / (c0 + 0.5)) * (c1 + c0) / (c1 + c0 + 3)
            strong = (c1 > 1) & (value > 0.5) & (found > 0)
            keys.append(found[strong])
            odds.append(value[strong])
        keys, where = np.unique(np.concatenate(keys), return_index=True)
        return keys, np.concatenate(odds)[where].astype(np.float32)


def train(texts: pa.Array, label: np.ndarray, seed: int = 0) -> GatedNetwork:
    """A network for the labelled texts; without both labels it calls nothing toxic."""
    corpus = Corpus(texts, label)
    if not len(corpus.different) or label.min() == label.max():
        network = GatedNetwork(np.zeros(0, np.uint64), (np.zeros(0, np.uint64), np.zeros(0, np.float32)), seed)
        network.p["out"][:] = 0
        network.p["bias"][:] = -10
        return network
    network = GatedNetwork(corpus.frequent_words(), corpus.telling(label >= 0), seed)
    # What is telling is counted in one half of the texts and learnt from in
    # the other, else every rare word would seem to decide its own text.
    half = np.arange(len(label)) % 2
    halves = [corpus.telling(half != k) for k in (0, 1)]
    rng = np.random.default_rng(seed)
    places, text = windows(corpus.words.first, STRIDE)
    rows, parts = network.known(corpus.different), []
    for k in (0, 1):
        strength = network.strength(corpus.beginnings, halves[k])
        own = half[text] == k
        highest = np.append(strength, 0)[np.where(places >= 0, corpus.word[places], -1)].max(axis=1)
        order = np.lexsort((highest, text))
        best = order[np.append(text[order][1:] != text[order][:-1], True)]
        best = best[own[best]]
        kinds = [best[label[text[best]] > 0], best[label[text[best]] == 0], np.flatnonzero(own & (label[text] == 0))]
        if all(map(len, kinds)):
            parts.append((strength, kinds))
    step = Adam(network.p)
    for i in range(STEPS if parts else 0):
        step.rate = 0.01 * (1 - i / STEPS) + 0.0005
        strength, kinds = parts[i % len(parts)]
        chosen = np.concatenate([rng.choice(kind, n) for kind, n in zip(kinds, (BATCH // 2, BATCH // 4, BATCH // 4),
                                                                       strict=True)])
        own = places[chosen]
        used, place = np.unique(corpus.word[own[own >= 0]], return_inverse=True)
        local = np.full(own.shape, -1)
        local[own >= 0] = place
        size = np.diff(corpus.first)[used]
        first = np.append(0, np.cumsum(size))
        at = np.repeat(corpus.first[used] - first[:-1], size) + np.arange(first[-1])
        # Half of the known words are read by their letters only, so that those are learnt as well.
        known = np.where(rng.random(len(used)) < 0.5, rows[used], 0)
        step.step(network.gradients(known, corpus.triples[at], first, strength[used], local, label[text[chosen]]))
    # Move the border between the classes to where it separates whole documents best.
    odds = np.where(half == 0, *[np.concatenate([
        document_odds(network, scan_words(data, bounds, ALNUM), halves[k])
        for _, _, data, bounds in slices(texts, SMALL_SLICE)])
        for k in (0, 1)])
    network.p["bias"] -= best_border(odds, label)
    return network


def best_border(odds: np.ndarray, label: np.ndarray) -> np.float32:
    """The log odds that split the labels with the fewest errors, in the middle
    of the gap there; classes weigh alike."""
    order = np.argsort(odds)
    y = label[order] > 0
    wrong = np.append(0, np.cumsum(y)) / y.sum() + np.append((~y).sum(), (~y).sum() - np.cumsum(~y)) / (~y).sum()
    k = np.flatnonzero(wrong == wrong.min())
    s = np.concatenate([odds[order][:1] - 1, odds[order], odds[order][-1:] + 1])
    gaps = s[k + 1] - s[k]
    k = k[np.argmax(gaps)]
    return np.float32((s[k] + s[k + 1]) / 2)


def document_odds(network: GatedNetwork, words: Words, telling: tuple | None = None) -> np.ndarray:
    """The highest log odds over all overlapping windows of each text;
    ``telling`` replaces the network's own table."""
    out = np.full(len(words.first) - 1, -30.0, np.float32)
    if not len(words.starts):
        return out
    different, where, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
    x = network.inputs(network.known(different), *letter_triples(words, where),
                       network.strength(beginnings(words, where), telling))
    places, text = windows(words.first, STRIDE)
    for i in range(0, len(places), 4096):
        part = places[i:i + 4096]
        odds = network.forward(x, np.where(part >= 0, word[part], -1))
        np.maximum.at(out, text[i:i + 4096], odds)
    return out


def toxicity(text: Column, network: GatedNetwork) -> Column:
    """Probability that a text is toxic; texts without words have about 0."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [sigmoid(document_odds(network, scan_words(data, bounds, ALNUM)).astype(float))
                      for _, _, data, bounds in slices(batch, SMALL_SLICE)]
            yield pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return F.arrow_udf(run, "double")(text)


def fit(docs: DataFrame, labels: DataFrame) -> GatedNetwork:
    """Train on a sample of ``labels`` (``doc_id``, ``toxic``) of about
    MOST_TOXIC and MOST_OTHER documents at most; null labels are left out."""
    toxic = F.col("toxic") == 1
    n_toxic, n_other = labels.agg(F.count_if(toxic), F.count_if(F.col("toxic") == 0)).first()
    chosen = labels.where((toxic & in_sample(n_toxic, MOST_TOXIC))
                          | ((F.col("toxic") == 0) & in_sample(n_other, MOST_OTHER))) \
        .select("doc_id", F.col("toxic").cast("int").alias("label"))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")) \
        .join(F.broadcast(chosen), "doc_id").toArrow().sort_by("doc_id")
    return train(rows["text"], rows["label"].to_numpy().astype(np.int64))
