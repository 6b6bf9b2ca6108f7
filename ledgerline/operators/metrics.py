"""Scalar metrics and their long-format stacking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numeric import percent


def share(cond: Column, digits: int = 2) -> Column:
    """Aggregate: percentage of rows for which ``cond`` is true; rows where it
    is null stay in the denominator; no rows gives null."""
    return percent(F.count_if(F.coalesce(cond, F.lit(False))), F.count(F.lit(1)), digits)


def mean_rounded(c: Column, digits: int = 2) -> Column:
    """Aggregate: mean ignoring nulls, rounded half away from zero."""
    return F.round(F.avg(c), digits)


def stack_metrics(df: DataFrame, names: list[str], name_col: str = "nm_indicador",
                  value_col: str = "vlr_indicador") -> DataFrame:
    """One-row frame of metric columns to ``(name, value)`` rows, keeping nulls."""
    return df.select(*[F.col(n).cast("double").alias(n) for n in names]).unpivot(
        [], names, name_col, value_col)


def count_by_type(df: DataFrame, type_col: str, count_col: str, weight: str | None = None) -> DataFrame:
    """Rows per type, most frequent first, ties by type. Types with no rows
    are absent."""
    total = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    return df.groupBy(type_col).agg(total.alias(count_col)) \
        .orderBy(F.col(count_col).desc(), F.col(type_col).asc())
