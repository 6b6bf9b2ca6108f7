"""Numeric column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """``round(part / whole * 100, digits)``: divide first, then multiply,
    round half away from zero; an empty ``whole`` gives null."""
    return F.round(F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), digits)


def is_plain_decimal(text: Column) -> Column:
    """Optional minus sign, digits, optional fraction; nothing else."""
    return text.rlike(PLAIN_DECIMAL)


def decimal_total(text: Column, times: Column | None = None) -> Column:
    """Aggregate: the sum of the plain decimals in ``text`` as a double, each
    counted ``times`` times; null if there are none.

    Amounts of up to 15 whole digits are added as decimals, so the total does
    not depend on the order of rows; longer ones are added as doubles."""
    times = F.lit(1) if times is None else times
    plain = F.when(is_plain_decimal(text), text)
    exact = plain.try_cast("decimal(27,12)")
    long = F.when(exact.isNull(), plain.cast("double"))
    total = F.coalesce(F.sum(exact * times.cast("decimal(10,0)")).cast("double"), F.lit(0.0)) \
        + F.coalesce(F.sum(long * times), F.lit(0.0))
    return F.when(F.count(plain) > 0, total)
