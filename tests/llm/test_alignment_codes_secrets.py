"""Token alignment, vector codes and the secret scan against plain Python on
small made-up rows: nulls, empty and long values, ties, repeated rows, other
columns whose names clash with results, and empty tables. All credentials here
are invented for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import alignment, jobs, secret_scan, vector_codes

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# -- alignment ---------------------------------------------------------------------

def made_up_texts():
    rng = random.Random(3)
    signs = ["a", "the", "Straße", "日本語", " ", "  ", "\n", "\t", "\n  ", " ", "  ", "\x1c ", "'s", "!", "…", "123", "😀",
             "<|endoftext|>", "<0x41>", "</s>", "unbelievable", ".", "\r\n", "\x00"]
    texts = [None, "", " ", "   ", "a ", " a  ", "one▁two", "same text", "same text", "x" * 3000, "é" * 50]
    return texts + ["".join(rng.choice(signs) for _ in range(rng.randint(1, 60))) for _ in range(150)]


def expected_alignment(texts):
    """Whole texts encoded at once, and every pair of tokens compared."""
    a = Tokenizer.from_file(BYTE_LEVEL)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}

    def spelled_b(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    def spans(spelled):
        end, out = 0, []
        for s in spelled:
            out.append((end, end := end + len(s)))
        return out

    rows, corpus = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        sa, sb = [bytes(value[c] for c in a.id_to_token(i)) for i in ids_a], [spelled_b(i) for i in ids_b]
        if not text or not b"".join(sa) == b"".join(sb) == (" " + text).encode():
            rows.append(((0, 0, 0), "", []))
            continue
        sa, sb = spans(sa), spans(sb)
        ends = sorted({e for _, e in sa} & {e for _, e in sb})
        groups = [("|".join(",".join(str(i) for i, (_, e) in zip(ids, s, strict=True) if low < e <= high)
                            for ids, s in ((ids_a, sa), (ids_b, sb)))) for low, high in zip([0, *ends], ends, strict=False)]
        links = [(i, k) for i, (p, q) in zip(ids_a, sa, strict=True) for k, (r, s) in zip(ids_b, sb, strict=True)
                 if p < s and r < q] if len(ids_a) < 400 else None
        rows.append(((len(ids_a), len(ids_b), len(groups)), ";".join(groups), links))
        corpus.update(links or [])
    return rows, corpus


def test_aligned_tokens_equal_those_of_whole_texts(spark, monkeypatch):
    texts = made_up_texts()
    rows, corpus = expected_alignment(texts)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, pairs int")
    highest = Counter()
    for (_, b), n in corpus.items():
        highest[b] = max(highest[b], n)
    for broadcast in (alignment.BROADCAST_PAIRS, 5):
        monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast)
        got = {r.doc_id: r for r in alignment.alignment_strength(docs.repartition(3), BYTE_LEVEL, PIECES).collect()}
        assert len(got) == len(texts)
        for i, (sizes, groups, links) in enumerate(rows):
            r = got[i]
            assert (r.n_a, r.n_b, r.n_groups) == sizes, texts[i]
            assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            assert r.n_links == len(links)
            assert r.count_sum == sum(corpus[x] for x in links)
            assert r.n_best == sum(corpus[x] == highest[x[1]] for x in links)


def test_alignment_of_repeated_and_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (1, None)], "doc_id bigint, text string")
    got = alignment.alignment_strength(docs, BYTE_LEVEL, PIECES).collect()
    assert Counter((r.doc_id, r.n_links, r.count_sum) for r in got) == {(None, 2, 6): 1, (1, 2, 6): 2, (1, 0, 0): 1}
    assert alignment.alignment_strength(docs.limit(0), BYTE_LEVEL, PIECES).count() == 0


def test_links_inside_a_group():
    a, b = [3, 1, 4], [2, 4, 2]
    groups = list(alignment.common_groups(a, b))
    assert groups == [(range(0, 3), range(0, 3))]
    assert list(alignment.links(*groups[0], a, b)) == [(0, 0), (0, 1), (1, 1), (2, 1), (2, 2)]


# -- vector codes ------------------------------------------------------------------

def expected_codes(vectors, parts, entries, rounds):
    """Every part compared with every entry."""
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in sorted(vectors.items())
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [tuple(v[k * width:(k + 1) * width]) for k in range(parts)] for i, v in kept.items()}
    books = [[cut[i][k] for i in list(cut)[:entries]] for k in range(parts)]
    nearest = lambda k, p: min((sum((x - y) ** 2 for x, y in zip(p, e, strict=True)), j) for j, e in enumerate(books[k]))
    for _ in range(rounds):
        for k in range(parts):
            members = {}
            for c in cut.values():
                members.setdefault(nearest(k, c[k])[1], []).append(c[k])
            books[k] = [tuple(sum(x) // len(members[j]) for x in zip(*members[j], strict=True)) if j in members else e
                        for j, e in enumerate(books[k])]
    found = {i: [nearest(k, c[k]) for k in range(parts)] for i, c in cut.items()}
    return {i: ([j for _, j in f], [d for d, _ in f]) for i, f in found.items()}, books


@pytest.mark.parametrize("spread", [0.003, 1.0, 30000.0])
def test_codes_equal_a_comparison_with_every_entry(spark, spread):
    rng = random.Random(8)
    # A narrow spread makes many ties and equal entries.
    vectors = {i: [rng.gauss(i % 5, 1) * spread for _ in range(8)] for i in range(300)}
    vectors |= {300: None, 301: [None] * 8, 302: [math.nan, *[0.0] * 7], 303: [math.inf, *[0.0] * 7], 304: vectors[7], -5: vectors[8]}
    rows = spark.createDataFrame([(i, v, "x", 1.5) for i, v in vectors.items()],
                                 "vec_id bigint, embedding array<double>, codes string, vector double").repartition(3)
    expected, books = expected_codes(vectors, 4, 20, 3)
    coded, got_books = vector_codes.compress(rows, entries=20, rounds=3)
    assert {r.vec_id: (r.codes, r.errors) for r in coded.collect()} == expected
    assert coded.columns == ["vec_id", "vector", "codes", "errors"]
    assert got_books.tolist() == [[list(e) for e in book] for book in books]


def test_few_vectors_and_none(spark):
    rows = spark.createDataFrame([(1, [0.5] * 4), (2, None)], "vec_id bigint, embedding array<float>")
    coded, books = vector_codes.compress(rows)
    assert [tuple(r) for r in coded.collect()] == [(1, [0] * 4, [0] * 4)] and books.tolist() == [[[512]]] * 4
    coded, books = vector_codes.compress(rows.where("vec_id = 2"))
    assert coded.count() == 0 and books.size == 0


def test_vector_errors_add_up_by_label(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(400)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.compress_vectors(spark, str(tmp_path)).collect()
    label, total = {i: x for i, _, x in rows}, Counter()
    for r in got:
        total[label[r.vec_id]] += r.error
    assert len(got) == 400 and all(r.label_error == total[label[r.vec_id]] and len(r.code) == 8 for r in got)


# -- secrets -----------------------------------------------------------------------

def base_secrets(text):
    """The plain expressions over the whole text."""
    found = [("assign", m) for m in re.finditer(
        r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    found += [("access", m) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", m) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    order = ["assign", "access", "hex"]
    return [(k, m.start(), m.end()) for k, m in sorted(found, key=lambda f: (f[1].start(), order.index(f[0])))]


def crc_token(body):
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        digits, value = secret_scan.BASE62[value % 62] + digits, value // 62
    return f"ghp_{body}{digits}"


def wallet_key(payload):
    data = payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    value, digits = int.from_bytes(data, "big"), ""
    while value:
        digits, value = secret_scan.BASE58[value % 58] + digits, value // 58
    return digits


def spans_of(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, found string")
    rows = docs.repartition(2).select("doc_id", "text", secret_scan.find_secrets(F.col("text")).alias("found")) \
        .withColumn("masked", secret_scan.mask(F.col("text"), F.col("found"))).collect()
    return {r.doc_id: [tuple(s) for s in r.found] for r in rows}, {r.doc_id: r.masked for r in rows}


def test_base_secrets_equal_the_plain_expressions(spark):
    rng = random.Random(4)
    signs = ["password", "PassWD", "secret", "ſecret", "toKen", "api_key", "apikey", "API-key", "AKIA", "akia", "=", ":", " ", "  ",
             "'", '"', "é", "日", "hunter2hunter2", "A1B2C3D4E5F6G7", "0123456789abcdef", "deadbeef", "f" * 31, "\n", "z", "==", "short"]
    texts = [None, "", "token" + " " * 5000 + "= abcdefgh", "a" * 70000, "0" * 31, "0" * 32, "é" + "0" * 33 + "é",
             "password = token : abcdefghij"]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randint(1, 50))) for _ in range(400)]
    found, masked = spans_of(spark, texts)
    for i, text in enumerate(texts):
        assert found[i] == base_secrets(text or ""), text
        places = {p for _, a, b in found[i] for p in range(a, b)}
        assert masked[i] == (None if text is None else "".join("*" if p in places else c for p, c in enumerate(text)))


def test_tokens_with_a_checksum_count_only_if_it_is_right(spark):
    good = crc_token("abcDEF0123456789abcDEF01234567")
    # The version bytes of an extended private key, then made-up content.
    key = wallet_key(bytes.fromhex("0488ade4") + bytes(range(74)))
    # The published example of the format's own documentation.
    age = "AGE-SECRET-KEY-1GFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPYYSJZGFPQ4EGAEX"
    texts = [f"é {good}.", good[:-1] + ("a" if good[-1] != "a" else "b"), good + "x", f"<{key}>", key[:60] + "11" + key[62:], age, age[:-1] + "Q"]
    found, _ = spans_of(spark, texts)
    assert found == {0: [("crc_token", 2, 42)], 1: [], 2: [], 3: [("wallet_key", 1, 112)], 4: [], 5: [("age_key", 0, 74)], 6: []}
