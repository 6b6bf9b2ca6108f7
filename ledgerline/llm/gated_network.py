"""A bidirectional gated recurrent network with attention pooling, in numpy.

The input of a word is a learnt vector of the word itself, if training texts
have it often enough, next to the mean of learnt vectors of its letter
triples, so misspelt forms are understood too, and how telling its most
telling beginning is, so unseen forms of a known stem count. Two gated
recurrent layers read each window of words forwards and backwards, attention
weighs their states, and a logistic unit gives the window's log odds.
"""

from __future__ import annotations

import numpy as np

from ledgerline.llm.wordscan import Words, mix

WINDOW = 32
#: Length of word and letter vectors, and of each direction's state.
EMBED, STATE = 8, 8
TRIPLES = 1 << 13
BEGIN = range(4, 12)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def letter_triples(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter triples of the chosen words, each word taken with
    a border before and after it, and where each word's triples begin."""
    begin, size = words.starts[which], words.ends[which] - words.starts[which]
    first = np.append(0, np.cumsum(size))
    at = np.arange(first[-1]) - np.repeat(first[:-1], size) + np.repeat(begin, size)
    letter = words.data[at].astype(np.uint64)
    before, after = np.append(np.uint64(0), letter[:-1]), np.append(letter[1:], np.uint64(0))
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return (mix(before << np.uint64(16) | letter << np.uint64(8) | after) % np.uint64(TRIPLES)).astype(np.int64), first


def beginnings(words: Words, which: np.ndarray) -> np.ndarray:
    """Keys of the chosen words' beginnings of BEGIN bytes, and of each whole
    word; 0 where a word is shorter. One row per word."""
    begin, size = words.starts[which], words.ends[which] - words.starts[which]
    out, key = np.zeros((len(which), len(BEGIN) + 1), np.uint64), np.zeros(len(which), np.uint64)
    for k in range(int(min(size.max(initial=0), 64))):
        there = size > k
        letter = words.data[np.minimum(begin + k, len(words.data) - 1)].astype(np.uint64)
        key = np.where(there, mix(key + letter + np.uint64(1)), key)
        if k + 1 in BEGIN:
            out[:, k + 1 - BEGIN[0]] = np.where(there, key, 0)
    out[:, -1] = key ^ np.uint64(0x5DEECE66D)
    return out


def windows(first: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over all words of every text: word places, -1 where
    a text is shorter than a window, and each window's text."""
    n = np.diff(first)
    count = np.where(n > WINDOW, -(-(n - WINDOW) // stride) + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), count)
    k = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    # The last window ends with the text.
    begin = np.minimum(k * stride, np.maximum(n[text] - WINDOW, 0))
    place = begin[:, None] + np.arange(WINDOW)
    return np.where(place < n[text][:, None], place + first[text][:, None], -1), text


class GatedNetwork:
    def __init__(self, vocabulary: np.ndarray, telling: tuple[np.ndarray, np.ndarray], seed: int = 0):
        """``vocabulary``: sorted hashes of the words that have a vector of their
        own; ``telling``: sorted keys of beginnings with their log odds."""
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.3: rng.normal(0, scale, shape).astype(np.float32)
        self.vocabulary, self.telling = vocabulary, telling
        self.p = {"word": draw(len(vocabulary) + 1, EMBED, scale=0.1), "triple": draw(TRIPLES, EMBED, scale=0.1),
                  "attend": draw(2 * STATE), "out": draw(2 * STATE), "bias": np.zeros(1, np.float32)}
        for d in ("f", "b"):
            self.p |= {f"in_{d}": draw(2 * EMBED + 1, 3 * STATE), f"own_{d}": draw(STATE, 3 * STATE),
                       f"gate_{d}": np.zeros(3 * STATE, np.float32)}
        self.p["word"][0] = 0

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Rows of the word vectors; 0 for words without one."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def strength(self, keys: np.ndarray, telling: tuple | None = None) -> np.ndarray:
        """The log odds of each word's most telling beginning; 0 without one."""
        known, odds = telling or self.telling
        if not len(known) or not len(keys):
            return np.zeros(len(keys), np.float32)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, odds[at], 0).max(axis=1).astype(np.float32)

    def inputs(self, rows: np.ndarray, triples: np.ndarray, first: np.ndarray, strength: np.ndarray) -> np.ndarray:
        """Input vectors of different words, and a zero vector at the end for padding."""
        size = np.maximum(np.diff(first), 1)[:, None]
        letters = np.add.reduceat(self.p["triple"][triples], first[:-1], axis=0) / size
        x = np.concatenate([self.p["word"][rows], letters, strength[:, None]], axis=1)
        return np.concatenate([x, np.zeros((1, 2 * EMBED + 1), np.float32)]).astype(np.float32)

    def read(self, gates: np.ndarray, places: np.ndarray, d: str, keep: list | None = None) -> np.ndarray:
        """States after each word of every window, (window place, window, state)."""
        own, h = self.p[f"own_{d}"], np.zeros((len(places), STATE), np.float32)
        out = np.empty((WINDOW, len(places), STATE), np.float32)
        for t in range(WINDOW) if d == "f" else range(WINDOW - 1, -1, -1):
            x, u = gates[places[:, t]], h @ own
            rz = sigmoid(x[:, :2 * STATE] + u[:, :2 * STATE])
            r, z = rz[:, :STATE], rz[:, STATE:]
            n = np.tanh(x[:, 2 * STATE:] + r * u[:, 2 * STATE:])
            if keep is not None:
                keep.append((t, h, r, z, n, u[:, 2 * STATE:]))
            h = n + z * (h - n)
            out[t] = h
        return out

    def forward(self, x: np.ndarray, places: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Log odds of every window; ``places`` holds rows of ``x``, -1 for padding."""
        steps = {d: None if keep is None else [] for d in "fb"}
        h = np.concatenate([self.read(x @ self.p[f"in_{d}"] + self.p[f"gate_{d}"], places, d, steps[d])
                            for d in "fb"], axis=2)
        weight = h @ self.p["attend"]
        weight[places.T < 0] = -1e9
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", weight, h)
        if keep is not None:
            keep |= {"steps": steps, "h": h, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def gradients(self, rows: np.ndarray, triples: np.ndarray, first: np.ndarray, strength: np.ndarray,
                  places: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over labelled windows."""
        keep: dict = {}
        x = self.inputs(rows, triples, first, strength)
        error = ((sigmoid(self.forward(x, places, keep)) - label) / len(label)).astype(np.float32)
        h, weight, pooled = keep["h"], keep["weight"], keep["pooled"]
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_weight = weight * (np.einsum("tbs,bs->tb", h, to_pooled) - (pooled * to_pooled).sum(axis=1))
        g["attend"] = np.einsum("tb,tbs->s", to_weight, h)
        to_h = weight[:, :, None] * to_pooled + to_weight[:, :, None] * self.p["attend"]
        to_x = np.zeros_like(x)
        for k, d in enumerate("fb"):
            own, back = self.p[f"own_{d}"], np.zeros((len(places), STATE), np.float32)
            to_gates = np.zeros((len(x), 3 * STATE), np.float32)
            g[f"own_{d}"] = np.zeros_like(own)
            for t, before, r, z, n, u in reversed(keep["steps"][d]):
                back = back + to_h[t, :, k * STATE:(k + 1) * STATE]
                dn = back * (1 - z) * (1 - n * n)
                dz = back * (before - n) * z * (1 - z)
                dr = dn * u * r * (1 - r)
                np.add.at(to_gates, places[:, t], np.concatenate([dr, dz, dn], axis=1))
                inner = np.concatenate([dr, dz, dn * r], axis=1)
                g[f"own_{d}"] += before.T @ inner
                back = back * z + inner @ own.T
            g[f"in_{d}"], g[f"gate_{d}"] = x.T @ to_gates, to_gates.sum(axis=0)
            to_x += to_gates @ self.p[f"in_{d}"].T
        g["word"], g["triple"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["triple"])
        np.add.at(g["word"], rows, to_x[:-1, :EMBED])
        size = np.diff(first)
        np.add.at(g["triple"], triples, np.repeat(to_x[:-1, EMBED:-1] / np.maximum(size, 1)[:, None], size, axis=0))
        g["word"][0] = 0
        return g


class Adam:
    """Adaptive gradient steps with a little weight decay."""

    def __init__(self, parameters: dict[str, np.ndarray], rate: float = 0.01, decay: float = 1e-4):
        self.p, self.rate, self.decay, self.t = parameters, rate, decay, 0
        self.m = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.v = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, g in gradients.items():
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.001 * (g * g - self.v[k])
            change = self.m[k] / (1 - 0.9 ** self.t) / (np.sqrt(self.v[k] / (1 - 0.999 ** self.t)) + 1e-8)
            self.p[k] -= (self.rate * (change + self.decay * self.p[k])).astype(np.float32)
