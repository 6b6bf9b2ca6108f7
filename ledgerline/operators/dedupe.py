"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is greatest by ``order``.

    Written as a ``max_by`` aggregate rather than a ranking window: the
    aggregate combines map-side, so a key repeated across a third of the
    input is reduced to one row per task before the shuffle.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]),
                 F.struct(*[F.col(c) for c in order])).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.`{c}`").alias(c) for c in values])


def one_copy_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop repeated landings: rows equal in ``keys`` are copies, keep one."""
    return df.dropDuplicates(list(keys))
