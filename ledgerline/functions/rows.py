"""Whole-row column functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_json(cols: Sequence[str]) -> Column:
    """The row as a JSON object in column order, nulls written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def null_safe_row_hash(cols: Sequence[str], seed: int = 0) -> Column:
    """64-bit hash of the whole row where null is a value of its own.

    Spark's hash functions skip null inputs, so ``(null, 'Y')`` and
    ``('Y', null)`` would collide; a null flag before each column keeps them
    apart. ``seed`` selects an independent hash.
    """
    args: list[Column] = [F.lit(seed)]
    for c in cols:
        args.append(F.col(c).isNull())
        args.append(F.col(c))
    return F.xxhash64(*args)
