"""Bounded samples of a table, drawn by hash of the document id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_sample(total: int, most: int) -> Column:
    """True for about ``most`` of ``total`` documents, always the same ones,
    and for all if there are no more. A filter, so no task or sort sees more
    than its own rows."""
    if total <= most:
        return F.lit(True)
    return F.xxhash64("doc_id") < F.lit(most * 2 ** 64 // total - 2 ** 63)
