"""Text column functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column, placeholder: str = "None") -> Column:
    """First and last name joined by one space, untrimmed; a null part is
    written as ``placeholder``."""
    return F.concat(F.coalesce(first, F.lit(placeholder)), F.lit(" "),
                    F.coalesce(last, F.lit(placeholder)))


def fold_case(c: Column) -> Column:
    return F.lower(c)


def contains_any(c: Column, words: Sequence[str]) -> Column:
    """True when the lower-cased text contains any of ``words`` as a
    substring; null text never matches (the result is then false)."""
    folded = F.lower(c)
    cond = F.lit(False)
    for w in words:
        cond = cond | F.coalesce(folded.contains(w.lower()), F.lit(False))
    return cond


def fill_null(c: Column, value: str) -> Column:
    return F.coalesce(c, F.lit(value))


def pipe_payload(*cols: Column) -> Column:
    """Fields joined with ``|``. Doubles print in shortest round-trip form.
    Any null field makes the whole payload null (``concat`` semantics)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("|"))
        parts.append(c.cast("string"))
    return F.concat(*parts)


def plain_double(c: Column) -> Column:
    """A double in its shortest form with a fraction, such as ``12345678.0``,
    where a cast would write large and very small numbers with an exponent."""
    plain = F.regexp_replace(c.cast("string").try_cast("decimal(38,10)").cast("string"), r"(\.[0-9]+?)0+\z", "$1")
    # A small number's first digits and exponent give its places after the point.
    mantissa = F.regexp_replace(F.substring_index(F.abs(c).cast("string"), "E", 1), r"\.0\z|\.", "")
    zeros = -F.substring_index(c.cast("string"), "E", -1).try_cast("int") - 1
    small = F.concat(F.when(c < 0, "-").otherwise(""), F.lit("0."), F.repeat(F.lit("0"), zeros), mantissa)
    return F.when(F.abs(c).between(1e7, 1e26), F.coalesce(plain, c.cast("string"))) \
        .when((F.abs(c) < 1e-3) & (c != 0), small).otherwise(c.cast("string"))
