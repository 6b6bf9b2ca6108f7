"""Delimited-line functions: count and split fields of one CSV line.

Double quotes enclose a field that may hold the separator; a doubled quote
inside stands for one quote. Both functions work on one line at a time and
run in linear time, also for lines of several kilobytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


# One field after a separator: a quoted part if it starts with a quote (in
# which quotes are doubled, and which the line's end may cut off), then
# everything up to the next separator. The line is matched with one separator
# in front, so no match is empty. Possessive quantifiers keep matching linear
# and the regex engine's stack flat on fields of several kilobytes.
_FIELD = r',((?:"(?:[^"]++|"")*+(?:"|\z))?+[^,]*+)'
_QUOTED = r'^"((?:[^"]++|"")*+)"?+'


def csv_field_count(line: Column, sep: str = ",") -> Column:
    """Number of fields that :func:`csv_fields` gives."""
    return F.size(csv_fields(line, sep))


def csv_fields(line: Column, sep: str = ",") -> Column:
    """The line's fields as ``ARRAY<STRING>``, quotes removed, no trimming.

    A line without quotes is split on the separator; a quoted line is cut
    into fields by one linear regex. A field that starts with a quote loses
    its enclosing quotes and has doubled quotes halved; text after the closing
    quote is kept. Both branches give an array, so the whole line is split
    once however many fields are read."""
    pattern = _FIELD if sep == "," else _FIELD.replace(",", sep)
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(pattern), 1),
        lambda f: F.when(f.startswith('"'), F.replace(F.regexp_replace(f, _QUOTED, "$1"), F.lit('""'), F.lit('"')))
        .otherwise(f))
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, _literal(sep), -1))


def field_struct(fields: Column, names: Sequence[str]) -> Column:
    """Struct of ``names`` from an array of fields; an empty field is null."""
    return F.struct(*[F.nullif(F.get(fields, i), F.lit("")).alias(n) for i, n in enumerate(names)])


def parse_csv_fields(line: Column, names: Sequence[str], sep: str = ",") -> Column:
    """Struct of ``names`` string fields of one line (see :func:`csv_fields`).
    Use on lines whose :func:`csv_field_count` equals ``len(names)``."""
    return field_struct(csv_fields(line, sep), names)


def _literal(sep: str) -> str:
    return "\\" + sep if sep in ".$|()[]{}^?*+\\" else sep
