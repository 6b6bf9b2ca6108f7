"""Outputs partitioned by date or archive name, safe to re-run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Write ``df`` partitioned by ``partition_by`` with dynamic overwrite:
    the partitions present in ``df`` are replaced, all others are kept, so
    re-running one date rewrites that date only.

    Rows are rebalanced on the partition columns: once their sizes are known,
    Spark merges small output folders into one task and splits a large one
    over several. Rows are sorted by the partition columns, then
    ``sort_by``, so Parquet statistics let readers skip row groups.
    """
    df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *sort_by).write \
        .mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by).parquet(path)
