"""Unparsed text lines of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per physical line: ``file_path`` and ``line``. Blank lines are
    kept (the CSV reader would skip them), so line counts stay physical.
    Lines of one file may be split across tasks and carry no number."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per physical line with its 1-based number: ``file_path``,
    ``line_no``, ``line`` (without the newline; a carriage return stays).

    Each file is read whole by one task, which is what gives the numbers:
    meant for delivered files of bounded size, such as one partner's daily
    file. A zero-byte file gives no rows; a final newline ends the last
    line rather than starting an empty one.
    """
    whole = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text"))
    parts = F.split(F.col("text"), "\n", -1)
    # Drop the empty piece after a final newline (and the one piece of an empty file).
    trimmed = F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return whole.select("file_path", F.posexplode(trimmed).alias("pos", "line")) \
        .select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
