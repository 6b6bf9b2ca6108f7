"""The operators applied to the landed ``documents`` table.

Each job is ``fn(spark, root) -> DataFrame`` over the whole table. Tokenizer
files are found through the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (alignment, bpe, exact_dedup, jaccard, licenses, lm_bloom, packing, quality_model,
                            quality_rules, secret_scan, sharding, toxicity, vector_codes)
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "labels"))


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of 2048 tokens: one row per piece of a document,
    with a checksum of its token ids in place of the ids."""
    packed = packing.pack(documents(spark, root), vocabulary_path())
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def tokenise_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.token_digests(documents(spark, root), vocabulary_path())


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id of the copy that stays."""
    return exact_dedup.duplicate_groups(documents(spark, root))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = sharding.assign_shards(documents(spark, root), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.judge(documents(spark, root), labels(spark, root))


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group that near duplicates connect it to: at
    least 85 % of the four-word shingles of both texts in common."""
    return jaccard.near_duplicates(documents(spark, root), size=4, percent=85)


def remainder(divisor: int) -> Column:
    """A number from 0 to ``divisor`` - 1 that a document's id decides, to hold rows out."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a language model of six
    sevenths of them; the others are held out."""
    docs = documents(spark, root)
    model = lm_bloom.train(docs.where(remainder(7) != 2), new_run_dir(spark, "language_model"))
    scored = lm_bloom.score(docs, model)
    return scored.select("doc_id", (remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(documents(spark, root))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Four fifths of the labels; classifiers never see the others."""
    return labels(spark, root).where(remainder(5) != 0)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = documents(spark, root).select("doc_id", "text")
    network = toxicity.fit(docs, training_labels(spark, root))
    return docs.select("doc_id", (remainder(5) == 0).alias("held_out"),
                       toxicity.toxicity(F.col("text"), network).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = documents(spark, root).select("doc_id", "text")
    model = quality_model.fit(docs, training_labels(spark, root))
    return docs.select("doc_id", (remainder(5) == 0).alias("held_out"),
                       quality_model.quality(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return alignment.alignment_strength(documents(spark, root), vocabulary_path(),
                                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as four bytes, with the squared distance from what they
    stand for, alone and added up over its label."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding", "label")
    coded, books = vector_codes.compress(vectors)
    coded = coded.select(
        "vec_id", "label", F.aggregate("errors", F.lit(0).cast("bigint"), lambda total, x: total + x).alias("error"),
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"))
    per_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    found = documents(spark, root).select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(secret_scan.describe(base), 256).alias("base_sha256"), secret_scan.describe(F.col("found")).alias("spans"))
