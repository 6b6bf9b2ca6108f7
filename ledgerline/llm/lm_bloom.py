"""Language-model scoring with n-gram counts in Bloom filters.

A token's probability is the count of its pair with the token before it, plus
``PRIOR`` times the token's own add-one probability, relative to the count of
the token before plus ``PRIOR``. Every pair of the training texts counts,
however rare it is.

Training writes a model that lasts; any texts can be scored with it later.
Pairs are dealt out by hash, and each part has a Bloom filter of its own, so
filters grow in number with the corpus, not in size. Counts are rounded down to
powers of ``STEP``. A pair of level q enters its filter q times, once per
level, so frequent pairs cost a little more, and a count is read back by
probing levels until one is missing. To score texts, their pairs are sent to
the filters, a block of texts at a time, and each filter answers with one sum per text.

Only words and pairs so frequent that their part would be much larger than
others are broadcast, with exact counts: at most 1 / ``SHARE`` words and about
1 / ``PAIR_SHARE`` pairs. That decides where a count is looked up, not whether.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.wordscan import NOT_SPACE, mix, scan_words, slices
from ledgerline.session import cut_lineage, join_path

#: Shares of all tokens from which on words and pairs are broadcast. The words
#: of such a pair are broadcast too, as PAIR_SHARE is not below SHARE.
SHARE, PAIR_SHARE = 1e-6, 1e-5
#: Pairs to broadcast are looked for in one of so many documents, then counted in all.
SAMPLED = 16
#: Bytes of training text whose pairs make up one part. Within its part, 32
#: bits tell a pair from others; about one in a thousand unknown pairs is taken for a known one.
PART_BYTES = 24_000_000
STEP = 2 ** 0.5
#: How many tokens a word's own probability weighs as much as.
PRIOR = 100.0
BITS_PER_ENTRY, PROBES = 10, 7
#: Stands for the end of a text, which counts as a token and comes before the next text's first.
END = np.uint64(0x5851F42D4C957F2D)
#: Keys that a filter takes at a time.
CHUNK = 250_000


class Table:
    """Exact counts by 64-bit key, in sorted arrays."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], counts[order]

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands, if it is there."""
        return np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The counts, 0 where absent."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = self.place(keys)
        return np.where(self.keys[at] == keys, self.counts[at], 0)


class CountFilter:
    """A log-frequency Bloom filter, as packed bits."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.size = bits, np.uint64(8 * len(bits))

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> CountFilter:
        """A filter that holds ``counts``, all above 0."""
        levels = 1 + np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int8)
        size = max(1024, int(levels.sum(dtype=np.int64)) * BITS_PER_ENTRY)
        made = cls(np.zeros(size // 8 + 1, np.uint8))
        bits = np.zeros(int(made.size), bool)
        for level in range(int(levels.max(initial=0))):
            own = keys[levels > level]
            for a in range(0, len(own), CHUNK):
                for k in range(PROBES):
                    bits[made.place(own[a:a + CHUNK], level, k)] = True
        made.bits = np.packbits(bits)
        return made

    def place(self, keys: np.ndarray, level: int, probe: int) -> np.ndarray:
        first = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
        return (first + np.uint64(probe) * (mix(first) | np.uint64(1))) % self.size

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The rounded-down counts; 0 for almost all n-grams that never entered."""
        out, left, level = np.zeros(len(keys)), np.arange(len(keys)), 0
        while len(left):
            for k in range(PROBES):
                at = self.place(keys[left], level, k)
                left = left[(self.bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 > 0]
            out[left] = STEP ** level
            level += 1
        return out


def tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of a slice of texts with ``END`` after
    each text, and where each text's tokens begin."""
    words = scan_words(data, bounds, NOT_SPACE)
    return np.insert(words.hashes(), words.first[1:], END), words.first + np.arange(len(bounds))


def pair_keys(token: np.ndarray) -> np.ndarray:
    """A key for each token together with the one before it."""
    before = np.append(END, token[:-1])
    return mix(before * np.uint64(0xA24BAED4963EE407) + token)


@dataclass
class Model:
    """What every worker needs: totals, and exact counts of frequent words and
    pairs. The filters of all other pairs lie under ``folder``."""

    folder: str
    n_tokens: int
    n_words: int
    n_parts: int
    n_bytes: int
    words: Table
    pairs: Table

    def chance(self, count: np.ndarray) -> np.ndarray:
        """Add-one probability of a word by its count."""
        return (count + 1) / (self.n_tokens + self.n_words + 1)

    def split(self, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of every token: the counts of its word and its pair as far as they
        are broadcast (else 0), the pair's part, and its key there."""
        count, keys = self.words.look_up(token), pair_keys(token)
        # All pairs of a rare word go to one part, which also has the word's own count.
        part = (np.where(count > 0, keys & np.uint64(0xFFFFFFFF), mix(token)) % np.uint64(self.n_parts)).astype(np.int32)
        return count, self.pairs.look_up(keys), part, (keys >> np.uint64(32)).astype(np.uint32)


def counted(docs: DataFrame, find) -> DataFrame:
    """``key`` and ``n``: how often each key occurs that ``find(token)`` gives for the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0)):
                keys, n = np.unique(find(tokens(data, bounds)[0]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def table_of(counts: DataFrame) -> Table:
    table = counts.toArrow()
    return Table(table["key"].to_numpy().view(np.uint64), table["n"].to_numpy())


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(values))


def _flat(table: pa.Table, name: str, kind: type) -> np.ndarray:
    column = table[name].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).view(kind)


def build_part(table: pa.Table) -> pa.Table:
    """The filter of one part's pairs, and the counts of its rare words."""
    keys, pairs = _flat(table, "pairs", np.uint32), _flat(table, "times", np.int32)
    order = np.argsort(keys, kind="stable")
    keys, pairs = keys[order], pairs[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    counts = np.add.reduceat(pairs, begins, dtype=np.int64) if len(keys) else pairs
    bits = CountFilter.of(keys[begins].astype(np.uint64), counts).bits
    return pa.table([table["part"][:1], pa.array([bits.tobytes()]), *[
        pa.array([_flat(table, name, np.int64)]) for name in ("words", "counts")]], ["part", "bits", "words", "counts"])


def train(docs: DataFrame, folder: str) -> Model:
    """Learn from the ``text`` of ``docs`` and write the model to ``folder``."""
    spark = docs.sparkSession
    counts = cut_lineage(counted(docs, lambda token: token))
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    often = F.col("n") >= SHARE * n_tokens
    counts.where(often).write.parquet(join_path(folder, "words"))
    least = PAIR_SHARE * n_tokens
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    shared = spark.sparkContext.broadcast(table_of(counted(sample, pair_keys).where(F.col("n") >= least / SAMPLED)))

    def likely(token: np.ndarray) -> np.ndarray:
        keys = pair_keys(token)
        return keys[shared.value.look_up(keys) > 0]

    counted(docs, likely).where(F.col("n") >= least).write.parquet(join_path(folder, "pairs"))
    n_bytes = text_bytes(docs)
    spark.createDataFrame([(n_tokens, n_words, n_bytes // PART_BYTES + 1, n_bytes)],
                          "n_tokens bigint, n_words bigint, n_parts bigint, n_bytes bigint") \
        .coalesce(1).write.parquet(join_path(folder, "totals"))
    model = load(spark, folder)
    shared = spark.sparkContext.broadcast(model)
    schema = "part int, pairs array<int>, times array<int>, words array<bigint>, counts array<bigint>"

    def deal_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in slices(batch.column(0)):
                _, known, part, key = shared.value.split(tokens(data, bounds)[0])
                left = known == 0
                found, times = np.unique(part[left].astype(np.uint64) << np.uint64(32) | key[left], return_counts=True)
                parts, at = np.unique((found >> np.uint64(32)).astype(np.int32), return_index=True)
                ends, none = np.append(at[1:], len(found)), np.zeros(len(parts), np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(parts), _lists(found.astype(np.uint32).view(np.int32), ends), _lists(times.astype(np.int32), ends),
                    *[_lists(np.zeros(0, np.int64), none)] * 2], ["part", "pairs", "times", "words", "counts"])

    def deal_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, n = batch["key"].to_numpy(), batch["n"].to_numpy()
            part = (mix(word.view(np.uint64)) % np.uint64(shared.value.n_parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            parts, at = np.unique(part[order], return_index=True)
            ends, none = np.append(at[1:], len(word)), np.zeros(len(parts), np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(parts), *[_lists(np.zeros(0, np.int32), none)] * 2, _lists(word[order], ends), _lists(n[order], ends)],
                ["part", "pairs", "times", "words", "counts"])

    docs.select("text").mapInArrow(deal_pairs, schema).unionByName(counts.where(~often).mapInArrow(deal_words, schema)) \
        .groupBy("part").applyInArrow(build_part, "part int, bits binary, words array<bigint>, counts array<bigint>") \
        .write.parquet(join_path(folder, "filters"))
    return model


def load(spark: SparkSession, folder: str) -> Model:
    """The model that :func:`train` has written to ``folder``."""
    totals = spark.read.parquet(join_path(folder, "totals")).first()
    words, pairs = (table_of(spark.read.parquet(join_path(folder, name))) for name in ("words", "pairs"))
    return Model(folder, **totals.asDict(), words=words, pairs=pairs)


#: Weights of words travel as whole numbers, 1 + (3 - log10) * FINE; 0 marks a rare word.
FINE = 2000
SUMS = "n_tokens array<bigint>, n_known array<bigint>, base array<double>, score array<double>"


def deal(block: int, ids: pa.Array, token: np.ndarray, first: np.ndarray, model: Model) -> pa.RecordBatch:
    """What is known of some texts from the broadcast counts, in a first row
    with their ids, and the pairs left, one row per part: ``sizes`` has how
    many of them each text of ``docs`` has, ``own`` the weight of each pair's
    word, and ``rare`` the rare words among them."""
    count, both, part, key = model.split(token)
    often = count > 0
    own = np.where(often, PRIOR * model.chance(count), 1)
    summed = lambda x: np.add.reduceat(x, first[:-1])
    score = np.log10(np.where(both > 0, both + own, 1)) - np.where(often, np.log10(count + PRIOR), 0)
    whole = [np.diff(first), summed(often.astype(np.int64)),
             summed(np.log10(np.where(often, model.chance(count), 1))), summed(score)]

    left = np.flatnonzero(both == 0)
    left = left[np.argsort(part[left], kind="stable")]
    part, text = part[left], np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(first))[left]
    begins = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (text[1:] != text[:-1]))[:len(left)])
    parts, at = np.unique(part, return_index=True)
    weight = np.where(often, 1 + np.round((3 - np.log10(own)) * FINE), 0).astype(np.uint16)[left]
    # The first row has the sums of all texts, the others pairs.
    pair_ends = np.append(at, len(left))
    run_ends = np.searchsorted(begins, pair_ends)
    rare_ends = np.append(0, np.cumsum(~often[left]))[pair_ends]
    all_first = np.full(len(parts) + 1, len(ids))
    return pa.RecordBatch.from_arrays([
        pa.array(np.append(block % model.n_parts, parts).astype(np.int32)), pa.array(np.full(len(parts) + 1, block)),
        pa.ListArray.from_arrays(pa.array(np.append(0, all_first).astype(np.int32)), ids),
        _lists(text[begins], run_ends), _lists(np.diff(np.append(begins, len(left))).astype(np.int32), run_ends),
        *[_lists(x, all_first) for x in whole], _lists(key[left].view(np.int32), pair_ends),
        _lists(weight.view(np.int16), pair_ends), _lists(token[left][~often[left]].view(np.int64), rare_ends)],
        ["part", "block", "ids", "docs", "sizes", "n_tokens", "n_known", "base", "score", "pairs", "own", "rare"])


def ask_part(dealt: pa.Table, part: pa.Table, model: Model) -> pa.Table:
    """Sums per text over the pairs of one part, from its filter; first rows pass as they are."""
    bits = part["bits"][0].as_buffer() if len(part) else bytes(1024)
    pairs = CountFilter(np.frombuffer(bits, np.uint8))
    words = Table(_flat(part, "words", np.uint64), _flat(part, "counts", np.int64)) if len(part) else Table(*np.zeros((2, 0), np.uint64))
    answers = {name: [] for name in ("n_tokens", "n_known", "base", "score")}
    for i in range(len(dealt)):
        value = lambda name: dealt[name][i].values.to_numpy(zero_copy_only=False)
        if len(dealt["ids"][i]):
            for name, sums in answers.items():
                sums.append(value(name))
            continue
        weight, sizes = value("own").view(np.uint16), value("sizes")
        own, seldom = 10.0 ** (3 - (weight - 1.0) / FINE), weight == 0
        known, base, score = np.zeros(len(own), np.int64), np.zeros(len(own)), np.zeros(len(own))
        count = words.look_up(value("rare").view(np.uint64))
        known[seldom], base[seldom], score[seldom] = count > 0, np.log10(model.chance(count)), -np.log10(count + PRIOR)
        own[seldom] = PRIOR * model.chance(count)
        score += np.log10(pairs.counts(value("pairs").view(np.uint32).astype(np.uint64)) + own)
        begins = np.cumsum(sizes) - sizes
        for name, x in zip(answers, (np.zeros(len(own), np.int64), known, base, score), strict=True):
            answers[name].append(np.add.reduceat(x, begins))
    kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
    return pa.table([dealt["block"], dealt["ids"], dealt["docs"], *[
        pa.array(x, pa.list_(kind)) for x, kind in zip(answers.values(), kinds, strict=True)]], ["block", "ids", "docs", *answers])


def add_up(block: pa.Table) -> pa.Table:
    """The sums of a block's texts over all parts."""
    ids = block["ids"].combine_chunks().flatten()
    # The first row lists no places, as it has all texts.
    docs = [x.values.to_numpy() if len(x) else np.arange(len(ids)) for x in block["docs"]]
    places = np.concatenate(docs)
    total = lambda name: np.bincount(places, np.concatenate([x.values.to_numpy() for x in block[name]]), len(ids))
    return pa.table([ids, *[pa.array(total(name).astype(np.int64)) for name in ("n_tokens", "n_known")],
                     *[pa.array(total(name)) for name in ("base", "score")]], ["id", "n_tokens", "n_known", "base", "score"])


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, beside its id: ``n_tokens``, ``n_known`` (tokens that
    training texts have), ``train_tokens``, ``base_score`` (log10 probability
    under add-one word counts) and ``score`` (under the model of pairs).

    Tokens are lower-cased words and one end per text; a null text is empty and
    so one token. Ids may be null or repeated; other columns are ignored; an
    empty table gives no rows."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = spark.sparkContext.broadcast(model)
    # Many more texts than the model was trained on meet several copies of each filter.
    copies = text_bytes(docs) // (2 * model.n_bytes + PART_BYTES) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b, data, bounds in slices(batch.column(1)):
                yield deal(block, batch.column(0)[a:b], *tokens(data, bounds), shared.value)
                block += 1

    kind = docs.schema["id"].dataType.simpleString()
    dealt = docs.mapInArrow(run, f"part int, block bigint, ids array<{kind}>, docs array<int>, sizes array<int>, {SUMS}, "
                                 "pairs array<int>, own array<smallint>, rare array<bigint>")
    filters = spark.read.parquet(join_path(model.folder, "filters")) \
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    answers = dealt.withColumn("copy", F.pmod("block", F.lit(copies)).cast("int")).groupBy("part", "copy") \
        .cogroup(filters.groupBy("part", "copy")) \
        .applyInArrow(lambda texts, part: ask_part(texts, part, shared.value), f"block bigint, ids array<{kind}>, docs array<int>, {SUMS}")
    return answers.groupBy("block").applyInArrow(add_up, f"id {kind}, n_tokens bigint, n_known bigint, base double, score double") \
        .select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
                F.col("base").alias("base_score"), "score")
