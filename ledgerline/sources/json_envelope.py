"""JSON envelopes: a response body holding one array of records.

The body is parsed once, with an explicit schema that reads each record as
a map of key to JSON text. A map keeps the difference between a missing key
(absent from the map) and a JSON null (present, null value), which a typed
struct read would lose. Scalar values come back as their text, nested
objects as their JSON text. Bodies that are not JSON objects land in a
corrupt-record column, so a truncated body is told apart from a valid one
without a second parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def envelope_schema(field: str) -> str:
    """Explicit schema of an envelope whose records sit in array ``field``."""
    return f"`{field}` ARRAY<MAP<STRING,STRING>>, `{CORRUPT}` STRING"


def parse_envelope(df: DataFrame, body: str = "body", field: str = "users",
                   out: str = "env") -> DataFrame:
    """Add struct column ``out`` with ``records`` and ``is_object``.

    ``records`` is the array of record maps, null when the body has no
    ``field`` key or is not a JSON object. ``is_object`` is true when the
    body parses as a JSON object.
    """
    parsed = F.from_json(F.col(body), envelope_schema(field),
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    return df.withColumn("_env", parsed).withColumn(
        out,
        F.struct(
            F.col(f"_env.`{field}`").alias("records"),
            (F.col("_env").isNotNull() & F.col(f"_env.`{CORRUPT}`").isNull()).alias("is_object"),
        ),
    ).drop("_env")


def parse_object(text: Column) -> Column:
    """Parse a JSON object held as text into a map of key to JSON text."""
    return F.from_json(text, "MAP<STRING,STRING>")


def has_key(record: Column, key: str) -> Column:
    return F.map_contains_key(record, F.lit(key))
