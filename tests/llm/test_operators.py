"""Every text operator against plain Python on small made-up documents:
nulls, empty and long texts, ties, repeated texts, other columns whose names
clash with results, and empty tables."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import (bpe, exact_dedup, jaccard, licenses, lm_bloom, packing, quality_model, quality_rules,
                            sharding, toxicity)
from ledgerline.llm.gated_network import windows
from ledgerline.llm.sampling import in_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Clashes with columns that operators return or use inside.
SCHEMA = "doc_id bigint, text string, score double, shard int, shingle string, run int, n_words string, key string"


def lower(text):
    return text.encode().lower().decode()


def made_up_texts():
    rng = random.Random(5)
    words = ["the", "of", "Sea", "é", "日本", "it's", "42", "x!!", "end.", *(f"w{i}" for i in range(200))]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base = text(120)
    near = base.split()
    texts = [None, "", " \n\t ", "one", "one", text(9000), base, base, base.replace(" ", "  ", 3), base + " more",
             " ".join([*near[:60], "changed", *near[61:]]), "a\r\n\r\nb  c <|endoftext|> d", "MIT License", "mit\nlicense",
             "This work is licensed under the GNU General Public License, version 3.", "All rights reserved.",
             "go go go go go go go go", "same line\nsame line\n\n \nother"]
    return texts + [text(rng.randint(1, 90)) for _ in range(40)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0.5, 3, "s", 1, "n", None) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_encoding_equals_the_library_and_decodes(docs, none, texts, ids):
    rows = docs.select("doc_id", bpe.encode(F.col("text"), VOCABULARY).alias("ids")) \
        .withColumn("back", bpe.decode(F.col("ids"), VOCABULARY)).collect()
    assert {r.doc_id: r.ids for r in rows} == ids
    assert {r.doc_id: r.back for r in rows} == {i: t or "" for i, t in texts.items()}
    assert bpe.token_digests(none, VOCABULARY).count() == 0


def test_digests_stay_right_after_many_different_words(spark):
    # Made-up words, more than an encoder remembers, then ordinary text in the same task.
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(w) for w in itertools.islice(itertools.product(letters, repeat=4), 320_000)]
    texts = [" ".join(words[i:i + 80_000]) for i in range(0, len(words), 80_000)] + ["The sea is calm, isn't it?"] * 2
    tokenizer, sha = Tokenizer.from_file(VOCABULARY), lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = bpe.token_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1),
                             VOCABULARY).collect()
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in rows} == \
        {i: (len(x), sha(",".join(map(str, x))), sha(texts[i])) for i, x in enumerate(expected)}


def test_packing_keeps_every_token_once(docs, none, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, VOCABULARY, length=256).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.tokens, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.tokens) // 4 and r.doc_tokens == len(ids[r.doc_id]) + 1
    assert {i: [t for _, part in sorted(p) for t in part] for i, p in pieces.items()} == \
        {i: [*x, 1] for i, x in ids.items()}
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 256
    assert packing.pack(none, VOCABULARY).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(50):
        places = np.append(0, np.cumsum(rng.integers(1, 7, 12)))
        cost = rng.integers(0, 9, 13)
        best = {0: 0}
        for j in range(1, 13):
            best[j] = min(best[i] + 10 - (places[j] - places[i]) + cost[j] for i in range(j) if places[j] - places[i] <= 10)
        cuts = [0, *packing.choose_cuts(places, cost, 10)]
        at = {p: c for p, c in zip(places.tolist(), cost.tolist(), strict=True)}
        assert sum(10 - (b - a) + at[b] for a, b in zip(cuts, cuts[1:], strict=False)) == best[12]


def test_exact_copies(docs, none, texts):
    groups = defaultdict(list)
    norm = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    for i, t in norm.items():
        groups[t].append(i)
    for r in exact_dedup.duplicate_groups(docs).collect():
        own = groups[norm[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(own), len(own), r.doc_id == min(own))
        assert r.text_sha256 == hashlib.sha256(norm[r.doc_id].encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.duplicate_groups(none).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates_equal_all_pairs(docs, none, texts, size, percent):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(lower(t or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    rows = jaccard.near_duplicates(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in texts}
    assert jaccard.near_duplicates(none, size, percent).count() == 0


def test_cells_that_are_split_lose_no_link(docs, monkeypatch):
    whole = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs, 4, 85).collect()}
    monkeypatch.setattr(jaccard, "CELL", 150)
    assert {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs, 4, 85).collect()} == whole


def test_shards_are_even_and_gapless(docs, none, texts):
    size, places = Counter(), defaultdict(list)
    for r in sharding.assign_shards(docs, shards=3, slots=64).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        size[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.assign_shards(none).count() == 0


def test_rebalancing_moves_few_slots():
    rng = random.Random(2)
    weights = [rng.randint(90, 110) for _ in range(1000)]
    even = [i % 10 for i in range(1000)]
    after = sharding.rebalance(even, weights, 10)
    load = [sum(w for w, s in zip(weights, after, strict=True) if s == k) for k in range(10)]
    assert max(load) - min(load) < 110 and sum(a != b for a, b in zip(even, after, strict=True)) < 100


def test_quality_measures(spark, docs, none, texts):
    labels = spark.createDataFrame([(i, i % 2) for i in texts] + [(10 ** 6, None)], "doc_id bigint, quality int")
    for r in quality_rules.judge(docs, labels).collect():
        t = texts[r.doc_id] or ""
        w = WORD.findall(t)
        seen = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == \
            (len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
        assert r.kept == (not r.base_failed)  # too few labels to prove any cutoff
    assert quality_rules.judge(none, labels).count() == 0


def test_binomial_tail(spark):
    rows = [(200, k) for k in (0, 1, 5)]
    tail = spark.createDataFrame(rows, "n bigint, k bigint") \
        .select("n", "k", quality_rules.log_binomial_tail(F.col("n"), F.col("k"), 0.03).alias("p")).collect()
    for n, k, p in tail:
        assert math.isclose(math.exp(p), sum(math.comb(n, j) * 0.03 ** j * 0.97 ** (n - j) for j in range(k + 1)))


def test_language_model_base_score(docs, none, texts, tmp_path):
    tokens = {i: [*WORD.findall(lower(t or "")), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(counts.values())
    model = lm_bloom.train(docs.where("doc_id % 3 <> 0"), str(tmp_path / "model"))
    for r in lm_bloom.score(docs, model).collect():
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert lm_bloom.score(none, model).count() == 0
    nothing = lm_bloom.train(none, str(tmp_path / "nothing"))
    assert {r.n_known for r in lm_bloom.score(docs, nothing).collect()} == {0}


def test_saved_language_model_scores_other_texts(spark, docs, tmp_path):
    model = lm_bloom.train(docs, str(tmp_path / "model"))
    others = spark.createDataFrame([("x", "the Sea of w1"), ("x", "the Sea of w1"), (None, None)], "name string, text string")
    scored = lambda m: sorted(map(str, lm_bloom.score(others, m, id_col="name").collect()))
    assert len(scored(model)) == 3 and scored(model) == scored(lm_bloom.load(spark, str(tmp_path / "model")))


@pytest.mark.parametrize("share", [1e-6, 0.004, 1])
def test_language_model_learns_every_pair(docs, texts, monkeypatch, tmp_path, share):
    monkeypatch.setattr(lm_bloom, "SHARE", share)
    monkeypatch.setattr(lm_bloom, "PAIR_SHARE", share)
    monkeypatch.setattr(lm_bloom, "PART_BYTES", 9_000)
    tokens = {i: [None, *WORD.findall(lower(t or "")), None] for i, t in texts.items()}
    pairs = Counter(p for i, ws in tokens.items() if i % 3 for p in zip(ws, ws[1:], strict=False))
    counts = Counter()
    for (_, word), n in pairs.items():
        counts[word] += n
    total, prior = sum(counts.values()) + len(counts) + 1, lm_bloom.PRIOR
    near = 0
    model = lm_bloom.train(docs.where("doc_id % 3 <> 0"), str(tmp_path / "model"))
    for r in lm_bloom.score(docs, model).collect():
        own = tokens[r.doc_id]
        least, most = (sum(math.log10((pairs[a, b] * part + prior * (counts[b] + 1) / total) / (counts[a] + prior))
                           for a, b in zip(own, own[1:], strict=False)) for part in (1 / lm_bloom.STEP, 1))
        assert r.score >= least - 1e-3
        near += r.score <= most + 1e-3
    assert near > 0.6 * len(texts)  # a filter can take a pair for one it has


def test_count_filter_rounds_down():
    rng = np.random.default_rng(3)
    keys, counts = rng.integers(0, 1 << 63, 5000).astype(np.uint64), rng.integers(2, 5000, 5000)
    made = lm_bloom.CountFilter.of(keys, counts)
    found = made.counts(keys)
    assert (found >= counts / lm_bloom.STEP - 1e-6).all() and (found <= counts * 1.0001).mean() > 0.95
    assert (made.counts(keys + np.uint64(1)) == 0).mean() > 0.95


def test_licences(docs, none, texts):
    found = {texts[r.doc_id]: (r.n_base, r.first_word, r.labels) for r in licenses.scan_licenses(docs).collect()}
    assert found["MIT License"] == found["mit\nlicense"] == (1, 0, "mit")
    assert found["This work is licensed under the GNU General Public License, version 3."] == (1, 7, "gpl")
    assert found["All rights reserved."] == (0, None, "all-rights-reserved")
    assert found[None] == (0, None, "")
    assert licenses.scan_licenses(none).count() == 0


def test_licence_notices_across_lines(spark):
    notices = {
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted "
               "provided that the following conditions are met:",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and",
        "": "all the people have rights and a table was reserved",
    }
    rows = spark.createDataFrame([(k, f"before it\n{t}\nafter it") for k, t in notices.items()], "doc_id string, text string")
    assert {r.doc_id: r.labels for r in licenses.scan_licenses(rows).collect()} == {k: k for k in notices}


def test_short_creative_commons_forms(spark):
    forms = ["CC BY 4.0", "CC BY-SA 3.0", "CC-BY-NC", "CC BY-ND", "cc by-nc-sa", "CC BY-NC-ND 4.0"]
    rows = spark.createDataFrame([(f"Licensed under {x}.",) for x in forms] + [("sent by cc",)], "text string")
    found = licenses.scan_licenses(rows, id_col="text").collect()
    assert {r.doc_id for r in found if r.labels == "creative-commons"} == {f"Licensed under {x}." for x in forms}


def labelled(spark, bad):
    """Made-up documents, of which every fifth holds what ``bad`` puts into it."""
    rng = random.Random(7)
    rows = []
    for i in range(600):
        words = [f"{rng.choice('abcdefgh')}{rng.choice(['on', 'er', 'ing'])}{rng.choice('xyz')}" for _ in range(80)]
        rows.append((i, " ".join(bad(words, rng) if i % 5 == 0 else words), int(i % 5 == 0)))
    return spark.createDataFrame([*rows, (600, None, None), (601, "", None)], "doc_id bigint, text string, label int")


def accuracy(rows):
    return np.mean([(r.score >= 0.5) == bool(r.label) for r in rows if r.label is not None and r.doc_id % 3 == 0])


def test_half_a_window_is_always_read_whole():
    places, _ = windows(np.array([0, 150]), toxicity.STRIDE)
    read = [set(row.tolist()) for row in places]
    half = toxicity.WINDOW // 2
    assert all(any(row.issuperset(range(i, i + half)) for row in read) for i in range(150 - half + 1))


def test_toxicity_on_held_out_texts(spark):
    table = labelled(spark, lambda w, rng: [*w[:40], "grumblefish" + rng.choice(["es", "y", ""]), *w[40:]])
    network = toxicity.fit(table, table.where("doc_id % 3 <> 0").select("doc_id", F.col("label").alias("toxic")))
    rows = table.withColumn("score", toxicity.toxicity(F.col("text"), network)).collect()
    assert accuracy(rows) > 0.95
    assert all(r.score < 0.5 for r in rows if not r.text)


def test_quality_model_on_held_out_texts(spark):
    table = labelled(spark, lambda w, rng: [f"{x}%%" for x in w])
    good = table.where("doc_id % 3 <> 0").select("doc_id", (1 - F.col("label")).alias("quality"))
    model = quality_model.fit(table, good)
    rows = table.withColumn("score", 1 - quality_model.quality(F.col("text"), model)).collect()
    assert accuracy(rows) > 0.95
    assert quality_model.fit(table, good.where("quality = 0")) is None
    assert quality_model.fit(table.limit(0), good) is None


def test_samples_are_bounded_and_stable(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    chosen = [{r.doc_id for r in t.where(in_sample(20_000, 2_000)).collect()} for t in (rows, rows.repartition(7))]
    assert chosen[0] == chosen[1] and 1_800 < len(chosen[0]) < 2_200
    assert rows.where(in_sample(20_000, 20_000)).count() == 20_000
