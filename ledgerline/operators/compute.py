"""Evaluate costly per-row columns exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """``df`` with every column computed once per row, before later filters.

    The optimizer pushes a filter below the projection that defines the
    column it tests by copying the column's expression into the filter. For
    a costly expression (a regex over a long line, a JSON parse) that means
    running it twice, and below any exchange meant to spread the work over
    more tasks. Passing the row through a one-element ``inline`` turns the
    columns into generator output, which filters are not pushed past.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
