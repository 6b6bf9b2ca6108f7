"""Licence notices in texts, found by an exact set-similarity join.

A template matches a block of text that holds at least a given share of the
template's words. A block is a run of words, across line feeds, no longer than
a text in which the template makes up that share. Words are ordered by how many
documents have them, over the whole corpus. A block that meets the threshold
must hold one of a template's rarest words (its prefix), so only the
surroundings of those are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.wordscan import ALNUM, Words, scan_words, slices

#: Words that stand one after another, and the label they give.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices by label; a block that holds most of a notice's words gives its label.
TEMPLATES = {
    "all-rights-reserved": ["all rights reserved"],
    "mit": ["licensed under the mit license", "released under the terms of the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "apache": ["licensed under the apache license version 2 0",
               "you may not use this file except in compliance with the license"],
    "gpl": ["this work is licensed under the gnu general public license version 3",
            "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    # All short forms begin with "cc by": cc by sa, cc by nc, cc by nd, cc by nc sa, cc by nc nd.
    "creative-commons": ["this work is licensed under a creative commons attribution license",
                         "licensed under creative commons attribution sharealike 4 0 international", "cc by"],
    "public-domain": ["this work is dedicated to the public domain"],
}
THRESHOLD = 0.9


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words as :func:`scan_words` finds them."""
    for _, _, data, bounds in slices(pa.array([text])):
        return scan_words(data, bounds, ALNUM).hashes()
    return np.zeros(0, np.uint64)


def document_frequencies(docs: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """In how many documents each of the ``wanted`` word hashes occurs."""
    wanted = np.sort(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0)):
                words = scan_words(data, bounds, ALNUM)
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                hit = wanted[at] == hashes
                pairs = np.unique(words.text_of_word()[hit] * len(wanted) + at[hit])
                found, n = np.unique(pairs % len(wanted), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(wanted[found].view(np.int64)), pa.array(n)], ["word", "n"])

    rows = docs.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect()
    return {int(np.int64(word).view(np.uint64)): n for word, n in rows}


class BlockJoin:
    """Finds the templates whose words a block of words holds."""

    def __init__(self, templates: dict[str, list[str]], frequency: dict[int, int], threshold: float):
        self.labels, self.texts, self.sets, self.least, self.most, self.by_word = [], [], [], [], [], {}
        for label, texts in templates.items():
            for text in texts:
                hashes = word_hashes(text).tolist()
                order = sorted(set(hashes), key=lambda w: (frequency.get(w, 0), w))
                least = math.ceil(threshold * len(order) - 1e-9)
                for word in order[:len(order) - least + 1]:
                    self.by_word.setdefault(word, []).append(len(self.sets))
                self.labels.append(label)
                self.texts.append(hashes)
                self.sets.append(set(order))
                self.least.append(least)
                self.most.append(int(len(hashes) / threshold + 1e-9))
        self.prefixes = np.array(sorted(self.by_word), np.uint64)

    def containment(self, template: int, near: list[int]) -> float:
        """The largest share of a template's words in any block of ``near``; 0 below the threshold."""
        text, words, least, most = (x[template] for x in (self.texts, self.sets, self.least, self.most))
        if len(words.intersection(near)) < least:
            return 0.0
        blocks = (near[i:i + most] for i in range(max(1, len(near) - most + 1)))
        if most == len(text) and least == len(words):
            # No word may be missing or added, so their order counts as well.
            return float(any(block == text for block in blocks))
        found = max(len(words.intersection(block)) for block in blocks)
        return found / len(words) if found >= least else 0.0

    def matches(self, words: Words, hashes: np.ndarray) -> dict[int, dict[str, float]]:
        """Per text, the labels of its blocks with their best containment."""
        out: dict[int, dict[str, float]] = {}
        at = np.minimum(np.searchsorted(self.prefixes, hashes), len(self.prefixes) - 1)
        hits = np.flatnonzero(self.prefixes[at] == hashes)
        text = np.searchsorted(words.first, hits, "right") - 1
        for t, a, b, h in zip(text.tolist(), words.first[text].tolist(), words.first[text + 1].tolist(), hits.tolist(),
                              strict=True):
            for template in self.by_word[int(hashes[h])]:
                label, most = self.labels[template], self.most[template]
                best = out.get(t, {}).get(label, 0.0)
                if best < 1:
                    share = self.containment(template, hashes[max(a, h - most + 1):min(b, h + most)].tolist())
                    if share > best:
                        out.setdefault(t, {})[label] = share
        return out


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, threshold: float = THRESHOLD,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_base`` (places of the phrases),
    ``first_word`` and ``last_word`` (first and last such place, or null),
    ``base_labels``, ``labels`` (with those of matching notices) and
    ``score`` (1 with a phrase, else the best containment, else 0).

    Words are lower-cased runs of ASCII letters, digits and characters beyond
    ASCII. Null texts are empty; other columns are ignored; an empty table
    gives no rows."""
    templates = TEMPLATES if templates is None else templates
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    used = np.unique(np.concatenate([word_hashes(t) for texts in templates.values() for t in texts]))
    join = BlockJoin(templates, document_frequencies(docs, used), threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = [(word_hashes(p), label) for p, label in PHRASES.items()]
        for batch in batches:
            for a, b, data, bounds in slices(batch.column(1)):
                words = scan_words(data, bounds, ALNUM)
                hashes = words.hashes()
                of_word = words.text_of_word()
                rows = b - a
                n_base, first, last = np.zeros(rows, np.int64), np.full(rows, 1 << 60), np.full(rows, -1)
                base: list[set[str]] = [set() for _ in range(rows)]
                for phrase, label in phrases:
                    at = np.flatnonzero(hashes == phrase[0])
                    at = at[at + len(phrase) <= len(hashes)]
                    for k, word in enumerate(phrase):
                        at = at[(hashes[at + k] == word) & (of_word[at + k] == of_word[at])]
                    text, place = of_word[at], at - words.first[of_word[at]]
                    np.add.at(n_base, text, 1)
                    np.minimum.at(first, text, place)
                    np.maximum.at(last, text, place)
                    for t in set(text.tolist()):
                        base[t].add(label)
                more = join.matches(words, hashes)
                none = n_base == 0
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[a:b], pa.array(np.diff(words.first)), pa.array(n_base),
                    pa.array(first, mask=none), pa.array(last, mask=none), pa.array([",".join(sorted(x)) for x in base]),
                    pa.array([",".join(sorted(x | more.get(i, {}).keys())) for i, x in enumerate(base)]),
                    pa.array([1.0 if x else max(more.get(i, {0: 0.0}).values()) for i, x in enumerate(base)])],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
                                "base_labels string, labels string, score double")
