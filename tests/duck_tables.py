"""The landed tables as DuckDB views, and rows compared without their order."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> Counter:
    """Rows as an order-insensitive multiset, doubles rounded to 6 places."""
    return Counter(tuple(_norm(x) for x in r) for r in rows)
