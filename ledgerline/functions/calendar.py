"""Calendar column functions for routing by logical date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def weekday_index(d: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(d)


def weekday_name(d: Column) -> Column:
    """Full English day name, 'Monday' to 'Sunday'."""
    return F.date_format(d, "EEEE")


def is_weekday(d: Column) -> Column:
    """Monday to Friday; there is no holiday calendar."""
    return F.weekday(d) <= 4


def route_of(d: Column, weekday_route: str = "load", weekend_route: str = "archive") -> Column:
    return F.when(is_weekday(d), F.lit(weekday_route)).otherwise(F.lit(weekend_route))


def file_stem(path: Column) -> Column:
    """File name of ``path`` without directories and without '.csv'."""
    name = F.substring_index(path, "/", -1)
    return F.regexp_replace(name, r"\.csv$", "")


def archive_name(path: Column, d: Column) -> Column:
    """``<file name without .csv>_<yyyyMMdd>.csv`` for logical date ``d``."""
    return F.concat(file_stem(path), F.lit("_"), F.date_format(d, "yyyyMMdd"), F.lit(".csv"))
