"""Makes packed training sequences from raw documents, in five stages.

Toxic documents go, then documents of poor quality, exact copies and near
duplicates; what stays is packed. Every stage reads what the one before it
wrote, so a failed run can start again at the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, jaccard, packing, quality_model, toxicity
from ledgerline.session import join_path, new_run_dir
from ledgerline.sources.tables import table_path


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose probability of being toxic is below a half."""
    network = toxicity.fit(spark.read.parquet(table_path(root, "documents")), _labels(spark, root))
    return docs.where(toxicity.toxicity(F.col("text"), network) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose probability of being good is at least 0.3."""
    model = quality_model.fit(spark.read.parquet(table_path(root, "documents")), _labels(spark, root))
    return docs.where(quality_model.quality(F.col("text"), model) >= 0.3)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every text."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group that shares 80 % of its five-word shingles."""
    return jaccard.drop_near_duplicates(docs, size=5, percent=80)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of at most 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("exact_copies", drop_exact_copies),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; every stage's output stays
    in the session's shared work folder."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        path = join_path(folder, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
