"""Headed delimited files with a per-source separator."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_delimited(spark: SparkSession, path: str, sep: str = ",", schema: str | None = None,
                   null_tokens: Sequence[str] = ()) -> DataFrame:
    """Read a headed CSV file.

    Pass one ``schema`` for both copies of a table that will be compared, so
    each side gets the same types (without it, types are inferred, which
    costs an extra pass and may differ per copy). An empty field is null;
    ``null_tokens`` lists further texts that mean null (such as ``NA``).
    Those are read as text first and turned into nulls before the typed
    cast, so a token in a numeric column does not spoil its row.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("quote", '"') \
        .option("escape", '"').option("mode", "PERMISSIVE")
    if not null_tokens:
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.csv(path)
    if schema is None:
        raise ValueError("null_tokens needs a schema")
    typed = spark.createDataFrame([], schema)
    as_text = ", ".join(f"`{f.name}` STRING" for f in typed.schema.fields)
    raw = reader.schema(as_text).csv(path)
    tokens = [F.lit(t) for t in null_tokens]
    return raw.select(*[
        F.when(F.col(f"`{f.name}`").isin(*tokens), F.lit(None)).otherwise(F.col(f"`{f.name}`"))
        .cast(f.dataType).alias(f.name)
        for f in typed.schema.fields])


REJECTED = "_rejected"


def scan_records(spark: SparkSession, path: str, sep: str, schema: str, null_tokens: Sequence[str] = ()) -> DataFrame:
    """The records of headed delimited files, typed by ``schema``, with the text
    of malformed ones in column ``_rejected``.

    A record is malformed if it has more or fewer fields than the schema, or a
    value that is not of its column's type. Quoted fields may hold line breaks,
    so each file is read by one task. A field is null if it is empty or, quoted
    or not, one of ``null_tokens``."""
    fields = spark.createDataFrame([], schema).schema.fields
    # Without pruning, fields are counted whatever columns a query takes.
    raw = spark.read.schema(", ".join(f"`{f.name}` STRING" for f in fields) + f", {REJECTED} STRING").csv(
        path, header=True, sep=sep, quote='"', escape='"', multiLine=True, emptyValue="",
        columnNameOfCorruptRecord=REJECTED, enforceSchema=True)
    text = {f.name: F.when(~F.col(f"`{f.name}`").isin("", *null_tokens), F.col(f"`{f.name}`")) for f in fields}
    typed = {f.name: text[f.name].try_cast(f.dataType) for f in fields}
    unread = reduce(lambda a, b: a | b, [text[n].isNotNull() & typed[n].isNull() for n in typed])
    whole = F.to_csv(F.struct(*[f"`{f.name}`" for f in fields]), {"sep": sep})
    return raw.select(*[value.alias(name) for name, value in typed.items()],
                      F.coalesce(F.col(REJECTED), F.when(unread, whole)).alias(REJECTED))
