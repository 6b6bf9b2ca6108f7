"""Reconciliation of the two application-record copies.

``local`` and ``remote`` are two copies of one table that drifted apart.
The jobs report rows missing on either side and rows whose values differ,
over an inclusive id range, in two flavours:

* whole-row mode compares all columns, null equal to null, and reports
  each side's row as JSON (``reconcile_rows``);
* column mode compares a fixed column list with plain ``!=`` and reports
  pipe-joined payloads, as the local validation script does
  (``reconcile_columns``), with a null-safe variant.

All of them run on the comparison in :mod:`ledgerline.operators.reconcile`; profile jobs (counts, null profile,
key issues, fan-out, per-column divergence, bucket digest) are single
aggregations with map-side combine.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.findings import DIVERGENT
from ledgerline.functions.rows import null_safe_row_hash
from ledgerline.functions.text import pipe_payload, plain_double
from ledgerline.operators import reconcile as rc
from ledgerline.operators.metrics import count_by_type
from ledgerline.operators.sequence import preceding_weight
from ledgerline.session import join_path, new_run_dir
from ledgerline.sinks.store import TableStore
from ledgerline.sources.delimited import REJECTED, scan_records
from ledgerline.sources.tables import TABLE_SCHEMAS, read_table

KEY = "id"
# Default validation range: from the first application id to the largest key.
RANGE_LO = 5008804
RANGE_HI = rc.KEY_MAX

COLUMNS = ["id", "code_gender", "flag_own_car", "flag_own_realty", "amt_income_total",
           "name_income_type", "days_birth", "occupation_type"]
# Column mode: compared with plain != (null against a value is no difference) ...
PLAIN_COMPARED = ["code_gender", "amt_income_total", "days_birth", "flag_own_car", "flag_own_realty"]
# ... and compared after null becomes the fill value.
FILLED_COMPARED = {"occupation_type": ""}
NULL_SAFE_COMPARED = PLAIN_COMPARED + ["occupation_type"]
PROFILED = ["code_gender", "flag_own_car", "flag_own_realty", "amt_income_total",
            "name_income_type", "days_birth", "occupation_type"]

FINDINGS_TABLE = "tb_inconsistencias_aplicacoes"


def load_copies(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    local = read_table(spark, root, "application_local")
    remote = read_table(spark, root, "application_remote")
    return local, remote


# -- payloads ------------------------------------------------------------------

def _column_missing_payload(side: str) -> Column:
    return pipe_payload(F.col(f"{side}.code_gender"), plain_double(F.col(f"{side}.amt_income_total")),
                        F.col(f"{side}.name_income_type"))


def _column_divergent_payload(side: str) -> Column:
    return pipe_payload(F.col(f"{side}.code_gender"), plain_double(F.col(f"{side}.amt_income_total")),
                        F.col(f"{side}.days_birth"),
                        F.coalesce(F.col(f"{side}.occupation_type"), F.lit("NULL")))


# -- compacted findings ----------------------------------------------------------

def compact_findings(local: DataFrame, remote: DataFrame, mode: str = "rows",
                     lo: int = RANGE_LO, hi: int = RANGE_HI,
                     run_ts: datetime | None = None) -> DataFrame:
    """Findings with a multiplicity column ``mult``, before expansion.

    ``mode`` is ``rows`` (whole row, null-safe), ``columns`` (fixed list,
    plain ``!=``) or ``columns_null_safe``.
    """
    cols = rc.aligned_columns(local, remote)
    local = rc.key_range(local.select(*cols), KEY, lo, hi)
    remote = rc.key_range(remote.select(*cols), KEY, lo, hi)
    pairs = rc.paired(local, remote, KEY, cols)
    if mode == "rows":
        differ = rc.rows_differ([c for c in cols if c != KEY])
        missing, divergent = rc.whole_row_payload, rc.whole_row_payload
    elif mode == "columns":
        differ = rc.columns_differ(PLAIN_COMPARED, FILLED_COMPARED)
        missing, divergent = _column_missing_payload, _column_divergent_payload
    elif mode == "columns_null_safe":
        differ = rc.columns_differ_null_safe(NULL_SAFE_COMPARED)
        missing, divergent = _column_missing_payload, _column_divergent_payload
    else:
        raise ValueError(f"unknown mode {mode!r}")
    classified = rc.classify(pairs, differ)
    return rc.shape_findings(classified, KEY, missing, divergent, run_ts or rc.now_utc())


def findings(local: DataFrame, remote: DataFrame, mode: str = "rows", lo: int = RANGE_LO,
             hi: int = RANGE_HI, run_ts: datetime | None = None) -> DataFrame:
    """One row per finding (m by n for repeated ids), the seven report columns."""
    return rc.expand(compact_findings(local, remote, mode, lo, hi, run_ts))


def run_validation(spark: SparkSession, local: DataFrame, remote: DataFrame, store: TableStore,
                   mode: str = "rows", lo: int = RANGE_LO, hi: int = RANGE_HI,
                   count_col: str = "total_inconsistencias",
                   run_ts: datetime | None = None) -> DataFrame:
    """Reconcile a key range, replace the findings table with the result
    (findings of earlier ranges are lost) and return counts per type, most
    frequent first."""
    store.replace(FINDINGS_TABLE, findings(local, remote, mode, lo, hi, run_ts))
    return count_by_type(store.read(FINDINGS_TABLE), "tipo_inconsistencia", count_col)


PREVIEW_ORDER = ["tipo_inconsistencia", "id_registro", "dados_local", "dados_gcp"]


def sort_findings(df: DataFrame) -> DataFrame:
    """Findings by type, then id."""
    return df.orderBy(F.col("tipo_inconsistencia").asc_nulls_first(), F.col("id_registro").asc_nulls_first())


def findings_report(findings_table: DataFrame, n: int = 10,
                    count_col: str = "total") -> tuple[DataFrame, DataFrame]:
    """What a stored findings table says: counts per type (most frequent
    first; empty when there are no findings) and its first ``n`` findings
    by type, id and payloads, without the stamps, ranked."""
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    summary = count_by_type(findings_table, "tipo_inconsistencia", count_col)
    # A top-n: each task keeps its n best rows; at most n rows reach the window.
    preview = findings_table.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "tipo_inconsistencia", "id_registro", "descricao", "dados_local", "dados_gcp")
    return summary, preview


def _store(spark: SparkSession, job: str, folder: str | None = None) -> TableStore:
    """The caller's store, or a fresh one for this run."""
    return TableStore(spark, folder or new_run_dir(spark, job))


# -- queries over a folder of landed tables ------------------------------------

def reconcile_rows(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row reconciliation over the default range; stored, then read back."""
    local, remote = load_copies(spark, root)
    store = _store(spark, "reconcile_rows")
    run_validation(spark, local, remote, store, "rows")
    return store.read(FINDINGS_TABLE)


def reconcile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column-list reconciliation over the default range; stored, then read back."""
    local, remote = load_copies(spark, root)
    store = _store(spark, "reconcile_columns")
    run_validation(spark, local, remote, store, "columns", count_col="total")
    return store.read(FINDINGS_TABLE)


def reconcile_columns_null_safe(spark: SparkSession, root: str) -> DataFrame:
    """Column-list reconciliation where null against a value is a difference."""
    local, remote = load_copies(spark, root)
    return findings(local, remote, "columns_null_safe")


def validation_summary(spark: SparkSession, root: str, lo: int = RANGE_LO, hi: int = RANGE_HI,
                       store: str | None = None) -> DataFrame:
    """Counts per finding type of the whole-row validation of ids ``lo`` to
    ``hi``, after storing its findings (in folder ``store``, in place of
    those of an earlier range)."""
    local, remote = load_copies(spark, root)
    return run_validation(spark, local, remote, _store(spark, "validation_summary", store), "rows", lo, hi)


# A narrow range of ids, then the rest; both hold the id where they meet.
FOLLOWING_RANGES = ((RANGE_LO, 5009178), (5009178, RANGE_HI))


def reconcile_rows_range(spark: SparkSession, root: str,
                         ranges: tuple[tuple[int, int], ...] = FOLLOWING_RANGES) -> DataFrame:
    """Whole-row reconciliation of the caller's id ranges, one after another
    in one store: the findings table as it stood after each call. Every call
    replaces the findings of the one before."""
    local, remote = load_copies(spark, root)
    return validate_ranges(spark, local, remote, _store(spark, "reconcile_rows_range"), ranges)[0]


def validate_ranges(spark: SparkSession, local: DataFrame, remote: DataFrame, store: TableStore,
                    ranges: Sequence[tuple[int, int]]) -> tuple[DataFrame, DataFrame]:
    """The findings table as it stood after validating each range, and the
    counts per type of each call; ``call_no`` numbers the calls from 1."""
    findings_after, summaries = [], []
    for call_no, (lo, hi) in enumerate(ranges, 1):
        number = F.lit(call_no).alias("call_no")
        summaries.append(run_validation(spark, local, remote, store, "rows", lo, hi).select(number, "*"))
        findings_after.append(store.read(FINDINGS_TABLE).select(number, "*"))
    return reduce(DataFrame.unionByName, findings_after), \
        reduce(DataFrame.unionByName, summaries).orderBy("call_no", F.desc("total_inconsistencias"), "tipo_inconsistencia")


# The delimited exports of both copies and their separators.
EXPORTS = {"application_local": ";", "application_remote": ","}
# Words that stand for a missing value in exports.
NULL_WORDS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
              "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def load_exports(spark: SparkSession, folder: str, store: TableStore) -> None:
    """Load ``<table>.csv`` of both copies under ``folder`` into the store's
    tables of these names, in place of what they held; malformed records go to
    ``<table>_rejected`` with their text."""
    for name, sep in EXPORTS.items():
        records = scan_records(spark, join_path(folder, f"{name}.csv"), sep, TABLE_SCHEMAS[name], NULL_WORDS)
        store.replace(f"{name}_rejected", records.where(F.col(REJECTED).isNotNull()).select(F.col(REJECTED).alias("record")))
        store.replace(name, records.where(F.col(REJECTED).isNull()).drop(REJECTED))
    store.remove_replaced()


def validate_exports(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the delimited exports of both copies under ``root`` and reconcile
    them on the column list; counts per finding type. Tables, rejected records
    and findings are kept in folder ``store``."""
    tables = _store(spark, "validate_exports", store)
    load_exports(spark, root, tables)
    return run_validation(spark, *[tables.read(name) for name in EXPORTS], tables, "columns", count_col="total")


def register_findings(findings_table: DataFrame, name: str = "findings_between") -> None:
    """Give SQL users of this session the findings of an id range:
    ``SELECT * FROM findings_between(5008804, 5008900)``."""
    findings_table.createOrReplaceTempView(f"{name}_source")
    columns = ", ".join(f"{c} {t}" for c, t in findings_table.dtypes)
    findings_table.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(lo BIGINT, hi BIGINT) RETURNS TABLE({columns}) "
        f"RETURN SELECT * FROM {name}_source WHERE id_registro BETWEEN {name}.lo AND {name}.hi")


def findings_by_type(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    """The stored findings of the whole-row reconciliation by type, then id,
    numbered in that order; those of one type only if ``kind`` names it.

    The number of a stored row breaks ties, so an id with very many findings
    is still numbered by several tasks.
    """
    stored = reconcile_rows(spark, root)
    if kind is not None:
        stored = stored.where(F.col("tipo_inconsistencia") == kind)
    rows = stored.withColumn("_row", F.monotonically_increasing_id()).withColumn("_one", F.lit(1))
    numbered = preceding_weight(rows, ["tipo_inconsistencia", "id_registro", "_row"], "_one", "_before")
    return numbered.select((F.col("_before") + 1).alias("position"), *stored.columns).orderBy("position")


def application_sync_changes(spark: SparkSession, root: str) -> DataFrame:
    """The row changes that turn the remote copy into the local one: each
    different row that one copy holds more often, and by how many.

    One aggregation over both copies, combined map-side; nothing is joined.
    """
    local, remote = load_copies(spark, root)
    sign = F.when(F.col("side") == "local", 1).otherwise(-1)
    surplus = _both_sides(local, remote, COLUMNS).groupBy(*COLUMNS).agg(F.sum(sign).alias("n")).where("n != 0")
    return surplus.select(*COLUMNS, F.when(F.col("n") > 0, "insert").otherwise("delete").alias("change"),
                          F.abs("n").alias("copies"))


def validation_summary_columns(spark: SparkSession, root: str) -> DataFrame:
    """Counts per finding type of the column-list validation, after storing it."""
    local, remote = load_copies(spark, root)
    return run_validation(spark, local, remote, _store(spark, "validation_summary_columns"),
                          "columns", count_col="total")


def findings_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` column-mode findings by type, id and payloads (nulls
    first), without stamps, with their rank.

    The top ``n`` is taken on the compacted findings (each stands for at
    least one row, so the first ``n`` compacted rows cover the first ``n``
    rows), and only those are expanded.
    """
    local, remote = load_copies(spark, root)
    order = [F.col("tipo_inconsistencia").asc_nulls_first(), F.col("id_registro").asc_nulls_first(),
             F.col("dados_local").asc_nulls_first(), F.col("dados_gcp").asc_nulls_first()]
    top = compact_findings(local, remote, "columns") \
        .drop("data_validacao", "data_processamento") \
        .orderBy(*order).limit(n) \
        .withColumn("mult", F.least(F.col("mult"), F.lit(n).cast("bigint")))
    expanded = rc.expand(top)
    # At most n rows reach this unpartitioned window.
    return expanded.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "tipo_inconsistencia", "id_registro", "descricao", "dados_local", "dados_gcp")


def application_source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each copy as read, before any range filter."""
    local, remote = load_copies(spark, root)
    # Counted without grouping, so an empty copy has a row too.
    count = lambda df, side: df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(side).alias("side"), "rows")
    return count(local, "local").unionByName(count(remote, "remote"))


def _both_sides(local: DataFrame, remote: DataFrame, cols: list[str]) -> DataFrame:
    return local.select(F.lit("local").alias("side"), *cols) \
        .unionByName(remote.select(F.lit("remote").alias("side"), *cols))


def application_key_issues(spark: SparkSession, root: str) -> DataFrame:
    """Repeated ids and null ids per copy, with how many distinct rows they hold."""
    local, remote = load_copies(spark, root)
    both = _both_sides(local, remote, COLUMNS)
    per_row = both.groupBy("side", *COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("side", "id").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")) \
        .where((F.col("rows") >= 2) | F.col("id").isNull())


def application_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls and blank texts per column of each copy, in one pass per copy."""
    local, remote = load_copies(spark, root)
    types = dict(local.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nulls__{c}"))
        blank = F.count_if(F.col(c).rlike(r"(?U)^\s*$")) \
            if types[c] == "string" else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"blanks__{c}"))
    # Counted without grouping, so an empty copy has its rows too.
    profile = lambda df, side: df.agg(*aggs).withColumn("side", F.lit(side))
    wide = profile(local, "local").unionByName(profile(remote, "remote"))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"nulls__{c}").alias("nulls"),
                 F.col(f"blanks__{c}").alias("blanks")) for c in COLUMNS]))
    return wide.select("side", "rows", stacked.alias("p")).select(
        "side", F.col("p.column_name").alias("column_name"), F.col("rows"),
        F.col("p.nulls").cast("bigint").alias("nulls"), F.col("p.blanks").cast("bigint").alias("blanks"))


def divergence_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Per column, how many id-matched row pairs differ in it (null-safe) and
    how many of those are null against a value. Computed on the pairs of
    different rows, weighting each by the number of row pairs it stands for."""
    local, remote = load_copies(spark, root)
    cols = rc.aligned_columns(local, remote)
    in_range = lambda df: rc.key_range(df.select(*cols), KEY, RANGE_LO, RANGE_HI)
    both = rc.paired(in_range(local), in_range(remote), KEY, cols).where("l is not null and r is not null") \
        .withColumn("w", F.col("l_n") * F.col("r_n"))
    aggs = []
    for c in PROFILED:
        lv, rv = F.col(f"l.{c}"), F.col(f"r.{c}")
        aggs.append(F.sum(F.when(~lv.eqNullSafe(rv), F.col("w")).otherwise(0)).alias(f"d__{c}"))
        aggs.append(F.sum(F.when(lv.isNull() != rv.isNull(), F.col("w")).otherwise(0)).alias(f"n__{c}"))
    wide = both.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"d__{c}"), F.lit(0)).alias("d"),
                 F.coalesce(F.col(f"n__{c}"), F.lit(0)).alias("n")) for c in PROFILED]))
    return wide.select(stacked.alias("p")).select(
        F.col("p.column_name").alias("column_name"),
        F.col("p.d").cast("bigint").alias("differing_pairs"),
        F.col("p.n").cast("bigint").alias("null_mismatches"))


def pair_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Ids present on both sides whose repeats pair rows m by n (m*n > 1),
    with how many of those pairs differ.

    Every different row is counted on both sides at once; per id, the sums of
    these counts give m and n, and the sum of their products the equal pairs.
    No row pair is materialised and nothing is joined.
    """
    local, remote = load_copies(spark, root)
    cols = rc.aligned_columns(local, remote)
    is_local = F.col("side") == "local"
    per_row = rc.key_range(_both_sides(local, remote, cols), KEY, RANGE_LO, RANGE_HI).groupBy(*cols) \
        .agg(F.count_if(is_local).alias("l"), F.count_if(~is_local).alias("r"))
    per_id = per_row.groupBy(F.col(KEY).alias("id")).agg(
        F.sum("l").alias("local_rows"), F.sum("r").alias("remote_rows"), F.sum(F.col("l") * F.col("r")).alias("equal"))
    pairs = F.col("local_rows") * F.col("remote_rows")
    return per_id.where(pairs > 1).select("id", "local_rows", "remote_rows", pairs.alias("pairs"),
                                          (pairs - F.col("equal")).alias("divergent_pairs"))


BUCKET_WIDTH = 10000


def reconcile_range_digest(spark: SparkSession, root: str) -> DataFrame:
    """Per id bucket, row counts of each copy and whether their row multisets differ.

    Each row gets two independent 64-bit null-safe hashes; a bucket's
    multiset is summarised by the exact (decimal) sums of those hashes. Equal
    multisets always give equal sums; different multisets give equal sums
    with probability about 2^-128. One aggregation, combined map-side.
    """
    local, remote = load_copies(spark, root)
    cols = rc.aligned_columns(local, remote)
    both = _both_sides(local, remote, cols).where(F.col(KEY).isNotNull())
    h1 = null_safe_row_hash(cols, seed=1).cast("decimal(20,0)")
    h2 = null_safe_row_hash(cols, seed=2).cast("decimal(20,0)")
    is_local = F.col("side") == "local"
    signed = F.when(is_local, F.lit(1)).otherwise(F.lit(-1))
    digest = both.select(F.expr(f"({KEY} - pmod({KEY}, {BUCKET_WIDTH})) div {BUCKET_WIDTH}").alias("bucket"),
                         is_local.alias("is_local"), (h1 * signed).alias("h1"), (h2 * signed).alias("h2"))
    return digest.groupBy("bucket").agg(
        F.count_if(F.col("is_local")).alias("local_rows"),
        F.count_if(~F.col("is_local")).alias("remote_rows"),
        F.sum("h1").alias("s1"), F.sum("h2").alias("s2"),
    ).select("bucket", "local_rows", "remote_rows",
             ((F.col("local_rows") != F.col("remote_rows")) | (F.col("s1") != 0) | (F.col("s2") != 0))
             .alias("differs"))


__all__ = [
    "RANGE_LO", "RANGE_HI", "COLUMNS", "FINDINGS_TABLE", "load_copies", "compact_findings",
    "findings", "run_validation", "reconcile_rows", "reconcile_columns",
    "reconcile_columns_null_safe", "validation_summary", "validation_summary_columns",
    "findings_preview", "application_source_counts", "application_key_issues",
    "application_null_profile", "divergence_by_column", "pair_fanout", "reconcile_range_digest",
    "DIVERGENT",
]


# The jobs of this module: each takes (spark, root) and returns a DataFrame.
JOBS = (
    "reconcile_rows",
    "reconcile_columns",
    "reconcile_columns_null_safe",
    "validation_summary",
    "validation_summary_columns",
    "findings_preview",
    "application_source_counts",
    "application_key_issues",
    "application_null_profile",
    "divergence_by_column",
    "pair_fanout",
    "reconcile_range_digest",
    "reconcile_rows_range",
    "findings_by_type",
    "application_sync_changes",
    "validate_exports",
)
