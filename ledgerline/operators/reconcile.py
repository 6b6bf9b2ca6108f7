"""Reconcile two copies of one table keyed by an id.

One aggregation per key tells which keys agree; those end there, and so do
keys that have one different row on each side. Only keys with several
different rows are joined. Their identical rows collapse into one row with a
multiplicity first, and every (left variant, right variant) pair of a key
stands for ``left_n * right_n`` row pairs; Spark can split a hot key in that
join. Counting findings needs no expansion at all; listing them expands
multiplicities at the very end, spreading very large ones over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.findings import DIVERGENT, MISSING_LOCAL, MISSING_REMOTE, finding_message
from ledgerline.session import cut_lineage, new_run_dir

KEY_MAX = 9223372036854775807

FINDING_COLUMNS = ["tipo_inconsistencia", "id_registro", "descricao", "dados_local",
                   "dados_gcp", "data_validacao", "data_processamento"]

# Multiplicities above this are expanded in chunks spread across tasks.
EXPAND_CHUNK = 1 << 16


def aligned_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """The shared column list, in the left copy's order. Raises when the
    copies do not have the same column names."""
    lcols, rcols = list(left.columns), list(right.columns)
    if sorted(c.lower() for c in lcols) != sorted(c.lower() for c in rcols):
        raise ValueError(f"copies have different columns: {lcols} vs {rcols}")
    return lcols


def key_range(df: DataFrame, key: str, lo: int, hi: int) -> DataFrame:
    """Inclusive key range; null keys never pass."""
    return df.where(F.col(key).between(F.lit(lo).cast("bigint"), F.lit(hi).cast("bigint")))


def compact(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Identical rows (null equal to null) as one row with multiplicity ``_n``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))


def per_key(left: DataFrame, right: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row per key of either copy: how many rows each has (``l_n``,
    ``r_n``), and its smallest and largest row (``l`` and ``l_last``, ``r`` and
    ``r_last``). A single aggregation, combined map-side."""
    one_side = lambda df, side: df.select(F.col(key), F.struct(*cols).alias(side))
    both = one_side(left, "l").unionByName(one_side(right, "r"), allowMissingColumns=True)
    return both.groupBy(key).agg(*[f for side in ("l", "r") for f in (
        F.count(side).alias(f"{side}_n"), F.min(side).alias(side), F.max(side).alias(f"{side}_last"))])


def paired(left: DataFrame, right: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """All pairs of different rows that share a key, and all rows whose key the other copy lacks.

    Columns: ``key``, ``l`` and ``r`` (the row as a struct, null on the
    absent side) and ``l_n``, ``r_n`` (how often each copy has it).

    A key whose rows are all alike on each side is decided by
    :func:`per_key` alone, and if both sides agree it ends there. Only keys with
    several different rows on a side are read again and joined.
    """
    spark = left.sparkSession
    alike = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    single = alike("l", "l_last") & alike("r", "r_last")
    folder = new_run_dir(spark, "differing_keys")
    per_key(left, right, key, cols).where(~(single & alike("l", "r"))).write.parquet(folder)
    differing = spark.read.parquet(folder)

    several = differing.where(~single).select(key, (F.col("l_n") > 0).alias("in_l"), (F.col("r_n") > 0).alias("in_r"))
    one_side = lambda df, is_left: df.select(*cols, F.lit(is_left).alias("_left"))
    rows = cut_lineage(compact(one_side(left, True).unionByName(one_side(right, False)).join(several, key),
                               ["_left", "in_l", "in_r", *cols]))
    side = lambda name, is_left: rows.where(F.col("_left") == is_left) \
        .select(F.col(key), "in_l", "in_r", F.struct(*cols).alias(name), F.col("_n").alias(f"{name}_n"))
    of_left, of_right = side("l", True), side("r", False)
    matched = of_left.where("in_r").drop("in_l", "in_r").join(of_right.where("in_l").drop("in_l", "in_r"), key) \
        .where(~alike("l", "r"))
    return differing.where(single).select(key, "l", "l_n", "r", "r_n") \
        .unionByName(matched) \
        .unionByName(of_left.where("not in_r").drop("in_l", "in_r"), allowMissingColumns=True) \
        .unionByName(of_right.where("not in_l").drop("in_l", "in_r"), allowMissingColumns=True)


# -- divergence tests over the paired structs ``l`` and ``r`` ------------------

def rows_differ(cols: Sequence[str]) -> Column:
    """Any column differs; null equals null, values compare exactly."""
    return _any([~F.col(f"l.`{c}`").eqNullSafe(F.col(f"r.`{c}`")) for c in cols])


def columns_differ(plain: Sequence[str], filled: dict[str, str]) -> Column:
    """Plain ``!=`` on ``plain`` columns (null against a value is no
    difference), and ``!=`` after null becomes the fill value on ``filled``."""
    tests = [F.coalesce(F.col(f"l.`{c}`") != F.col(f"r.`{c}`"), F.lit(False)) for c in plain]
    tests += [F.coalesce(F.col(f"l.`{c}`"), F.lit(v)) != F.coalesce(F.col(f"r.`{c}`"), F.lit(v))
              for c, v in filled.items()]
    return _any(tests)


def columns_differ_null_safe(cols: Sequence[str]) -> Column:
    """Any listed column differs, null differing from every value."""
    return rows_differ(cols)


def _any(tests: list[Column]) -> Column:
    out = F.lit(False)
    for t in tests:
        out = out | t
    return out


def classify(pairs: DataFrame, differ: Column) -> DataFrame:
    """Finding type and multiplicity of each compacted pair; pairs that agree
    are dropped. Columns: ``kind``, ``key`` columns, ``l``, ``r``, ``mult``."""
    kind = F.when(F.col("r").isNull(), F.lit(MISSING_REMOTE)) \
        .when(F.col("l").isNull(), F.lit(MISSING_LOCAL)) \
        .when(differ, F.lit(DIVERGENT))
    mult = F.when(F.col("r").isNull(), F.col("l_n")) \
        .when(F.col("l").isNull(), F.col("r_n")) \
        .otherwise(F.col("l_n") * F.col("r_n"))
    return pairs.withColumn("kind", kind).withColumn("mult", mult).where(F.col("kind").isNotNull())


def shape_findings(classified: DataFrame, key: str,
                   missing_payload: Callable[[str], Column],
                   divergent_payload: Callable[[str], Column],
                   run_ts: datetime) -> DataFrame:
    """The seven report columns plus ``mult``, still compacted."""
    is_div = F.col("kind") == F.lit(DIVERGENT)
    local_payload = F.when(F.col("l").isNull(), F.lit(None).cast("string")) \
        .when(is_div, divergent_payload("l")).otherwise(missing_payload("l"))
    remote_payload = F.when(F.col("r").isNull(), F.lit(None).cast("string")) \
        .when(is_div, divergent_payload("r")).otherwise(missing_payload("r"))
    ts = F.lit(run_ts).cast("timestamp")
    # The run's date in UTC, whatever the session time zone.
    run_date = F.lit((run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=timezone.utc))
                     .astimezone(timezone.utc).date())
    return classified.select(
        F.col("kind").alias("tipo_inconsistencia"),
        F.col(key).cast("bigint").alias("id_registro"),
        finding_message(F.col("kind"), F.col(key)).alias("descricao"),
        local_payload.alias("dados_local"),
        remote_payload.alias("dados_gcp"),
        run_date.alias("data_validacao"),
        ts.alias("data_processamento"),
        F.col("mult"),
    )


def expand(df: DataFrame, mult: str = "mult", chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeat each row ``mult`` times and drop ``mult``.

    Each row is first cut into chunks of at most ``chunk`` repetitions, and
    the chunk rows (about as many as distinct findings) are hash-spread over
    the shuffle partitions on the row and chunk number; the repetitions are
    generated after that exchange. A finding repeated a billion times thus
    becomes thousands of chunks on every task, not one huge task, and the
    join that produced the findings runs once.
    """
    cols = [c for c in df.columns if c != mult]
    spread = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = df.select(*cols, F.col(mult),
                       F.explode(F.sequence(F.lit(0).cast("bigint"),
                                            F.ceil(F.col(mult) / F.lit(chunk)).cast("bigint") - 1)).alias("_c")) \
        .withColumn("_size", F.least(F.lit(chunk).cast("bigint"), F.col(mult) - F.col("_c") * chunk))
    spread_keys = [F.col(c) for c in cols] + [F.col("_c")]
    return chunks.repartition(spread, *spread_keys) \
        .select(*cols, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_size"))).alias("_i")) \
        .drop("_i")


def whole_row_payload(side: str) -> Column:
    """The side's whole row as a JSON object, nulls written as null."""
    return F.to_json(F.col(side), {"ignoreNullFields": "false"})


def now_utc() -> datetime:
    """The run stamp: taken once, so every finding of a run carries the same one."""
    return datetime.now(timezone.utc)


__all__ = [
    "KEY_MAX", "FINDING_COLUMNS", "aligned_columns", "key_range", "compact", "per_key", "paired",
    "rows_differ", "columns_differ", "columns_differ_null_safe", "classify",
    "shape_findings", "expand", "whole_row_payload", "now_utc",
]
