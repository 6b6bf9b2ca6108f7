"""Table constraints checked as data: key and reference violations.

Parquet tables accept primary-key, not-null and foreign-key declarations
without enforcing them, so the checks run as queries over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that are null or repeated: one row per offending key value with
    ``rows`` and ``problem`` ('null_key' or 'repeated_key'). One aggregation,
    combined map-side."""
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(any_null | (F.col("rows") > 1)).withColumn(
        "problem", F.when(any_null, F.lit("null_key")).otherwise(F.lit("repeated_key")))


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null ``fk`` has no parent row with that ``pk``."""
    parents = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    return child.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti")
