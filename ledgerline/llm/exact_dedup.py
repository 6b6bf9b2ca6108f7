"""Exact duplicates by merging sorted runs of digests in a tree.

Every input partition forms a run: its different text digests with the
smallest document id and the number of rows of each. Runs are then merged in
rounds, ``FAN_IN`` at a time, each round keeping one row per digest with the
smallest id of all runs below it. A group of copies, however large, is thus
one row per run before anything moves, and at most ``FAN_IN`` rows meet per
digest in any later round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

FAN_IN = 8
SPACES = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def merge_runs(runs: DataFrame, n_runs: int) -> DataFrame:
    """One row per ``(digest, n_bytes)`` with the smallest ``keep_id`` and the
    summed ``group_size`` of ``n_runs`` runs numbered by column ``run``."""
    while n_runs > 1:
        n_runs = -(-n_runs // FAN_IN)
        runs = runs.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int")) \
            .repartition("run", "digest").sortWithinPartitions("run", "digest") \
            .groupBy("run", "digest", "n_bytes") \
            .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    return runs.drop("run")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id`` (smallest id of an equal
    text), ``group_size``, ``kept`` and the hex digest ``text_sha256``.

    Texts are equal when they are identical after :func:`normalised`; equal
    digests must also agree in length. Null and empty texts form one group.
    An id that is null never wins over one that is not. Other columns are
    ignored; an empty table gives no rows."""
    text = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"), F.spark_partition_id().alias("run")) \
        .select("doc_id", F.unhex(F.sha2("_text", 256)).alias("digest"), F.octet_length("_text").alias("n_bytes"),
                "run")
    # Read twice below: the digests are kept, the texts are read once.
    rows = cut_lineage(rows)
    first = rows.groupBy("run", "digest", "n_bytes") \
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    last = rows.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0]
    groups = merge_runs(first, last + 1)
    return rows.drop("run").join(groups, ["digest", "n_bytes"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text equals that of a smaller id. Ids
    must be unique; rows that share an id stay or go together."""
    copies = duplicate_groups(docs, id_col, text_col).where(~F.col("kept")).select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, F.col(id_col) == F.col("_copy"), "left_anti")
