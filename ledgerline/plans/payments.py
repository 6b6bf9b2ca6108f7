"""Daily payment files: route by calendar, load weekdays, archive weekends.

Each delivered file is one ``payment_files`` row; its physical lines are
``payment_lines`` rows (line 1 is the header). A file is routed by its
logical date alone: Monday to Friday to the production load, Saturday and
Sunday to the archive, untouched. When one path is delivered more than
once, the latest delivery (greatest ``arrived_at``, then ``file_id``) is the
current one and replaces the earlier one's output.

Lines are never brought to the driver: they are joined to the (much
smaller) file table, counted and parsed with built-in expressions, and
written partitioned by logical date (the archive by archive name) with
dynamic overwrite, so re-running a date replaces exactly that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import archive_name, is_weekday, route_of, weekday_name
from ledgerline.functions.csv import csv_fields, field_struct, strip_one_cr
from ledgerline.functions.numeric import decimal_total, is_plain_decimal
from ledgerline.operators.compute import evaluate_once
from ledgerline.operators.dedupe import latest_per_key
from ledgerline.session import join_path, new_run_dir
from ledgerline.sinks.partitioned import write_partitions
from ledgerline.sources.tables import read_table

# Field names of a payments file, in header order.
PAYMENT_FIELDS = ["payment_id", "customer_id", "installment", "due_date", "paid_at", "amount",
                  "channel", "note"]
RECORDS_SCHEMA = (
    "file_id BIGINT, partner_code STRING, line_no INT, payment_id STRING, customer_id STRING, "
    "installment STRING, due_date STRING, paid_at STRING, amount STRING, channel STRING, "
    "note STRING, line STRING, field_count INT, row_kind STRING, logical_date DATE")
ARCHIVE_SCHEMA = ("partner_code STRING, logical_date DATE, file_id BIGINT, line_no INT, line STRING, "
                  "row_kind STRING, archive_name STRING")
RECORDS_DIR = "records"
# The daily wait for a file ends this long after midnight following its logical date.
WAIT_SECONDS = 7200
# Lines whose payment ids one task compares; keeps its memory the same however many lines there are.
LINES_PER_TASK = 200_000

MANIFEST_COLUMNS = ["file_id", "partner_code", "logical_date", "path", "weekday_name", "route",
                    "record_count", "archive_name"]
ARCHIVE_COLUMNS = ["partner_code", "archive_name", "logical_date", "file_id", "line_no", "line"]
LOAD_COLUMNS = ["file_id", "partner_code", "logical_date", "line_no", *PAYMENT_FIELDS]


def load_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "payment_files"), read_table(spark, root, "payment_lines")


# -- building blocks -----------------------------------------------------------

def current_deliveries(files: DataFrame) -> DataFrame:
    """Per path, the latest delivery: greatest ``arrived_at``, then ``file_id``."""
    return latest_per_key(files, ["path"], ["arrived_at", "file_id"])


def line_counts(lines: DataFrame) -> DataFrame:
    """Physical lines per file (combined map-side: one row per file)."""
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))


def _line_keys(lines: DataFrame) -> list[str]:
    """Join keys from lines to their files: the file id, plus the logical
    date when the lines carry it (lines landed in date folders), so a scan
    of date-partitioned lines is pruned to the files' dates."""
    return ["file_id", "logical_date"] if "logical_date" in lines.columns else ["file_id"]


def lines_of(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The lines of ``files`` only (a semi join on the line keys)."""
    keys = _line_keys(lines)
    return lines.join(files.select(*keys), keys, "left_semi")


def manifest(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per delivery: day name, route, record count (lines minus the
    header, blank and malformed lines included, 0 for a file without lines)
    and, for archived files, the dated archive name."""
    d = F.col("logical_date")
    route = route_of(d)
    return files.join(line_counts(lines_of(files, lines).select("file_id")), "file_id", "left").select(
        "file_id", "partner_code", "logical_date", "path",
        weekday_name(d).alias("weekday_name"),
        route.alias("route"),
        F.greatest(F.coalesce(F.col("n_lines"), F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("record_count"),
        F.when(route == "archive", archive_name(F.col("path"), d)).alias("archive_name"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the line's fields, split once and without one trailing carriage
    return, their number, and flags for header and blank."""
    text = strip_one_cr(F.col("line"))
    return evaluate_once(lines.withColumn("fields", csv_fields(text))) \
        .withColumn("n_fields", F.size("fields")) \
        .withColumn("is_header", F.col("line_no") == 1) \
        .withColumn("is_blank", F.col("line").isin("", "\r"))


def classified_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of ``files`` with their file's partner and date, classified."""
    keys = _line_keys(lines)
    return classify_lines(lines.select("file_id", "line_no", "line", *keys[1:])
                          .join(files.select("file_id", "partner_code", "logical_date"), keys))


def malformed_candidates(lines: DataFrame) -> DataFrame:
    """Record lines that may have a wrong field count: those holding a quote
    or without exactly seven commas. Every other line has eight fields. The
    test is cheap and deterministic, so it runs inside the scan, before any
    exchange."""
    commas = F.length("line") - F.length(F.replace(F.col("line"), F.lit(","), F.lit("")))
    return lines.where((F.col("line_no") > 1)
                       & (F.col("line").contains('"') | (commas != len(PAYMENT_FIELDS) - 1)))


def loadable_files(files: DataFrame) -> DataFrame:
    """Current deliveries with a Monday-to-Friday logical date."""
    return current_deliveries(files).where(is_weekday(F.col("logical_date")))


def archivable_files(files: DataFrame) -> DataFrame:
    """Current deliveries with a Saturday or Sunday logical date."""
    return current_deliveries(files).where(~is_weekday(F.col("logical_date")))


def parsed_records(classified: DataFrame) -> DataFrame:
    """Record lines with exactly the header's field count, split into fields."""
    rec = classified.where(~F.col("is_header") & ~F.col("is_blank")
                           & (F.col("n_fields") == len(PAYMENT_FIELDS)))
    fields = field_struct(F.col("fields"), PAYMENT_FIELDS)
    return rec.select(
        "file_id", "partner_code", "logical_date", "line_no",
        *[fields[n].alias(n) for n in PAYMENT_FIELDS])


def bad_lines(classified: DataFrame) -> DataFrame:
    """Non-blank record lines whose field count is wrong."""
    return classified.where(~F.col("is_header") & ~F.col("is_blank")
                            & (F.col("n_fields") != len(PAYMENT_FIELDS))) \
        .select("file_id", "line_no", "line", F.col("n_fields").alias("field_count"))


def weekday_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    return parsed_records(classified_lines(loadable_files(files), lines))


# -- the routing job -------------------------------------------------------------

def load_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The record lines of ``files`` as rows of the production load: ``load``
    with parsed fields, or ``rejected`` with the line and its field count."""
    c = classified_lines(files, lines).where(~F.col("is_header") & ~F.col("is_blank"))
    ok = F.col("n_fields") == len(PAYMENT_FIELDS)
    fields = field_struct(F.col("fields"), PAYMENT_FIELDS)
    return c.select(
        "file_id", "partner_code", "line_no",
        *[F.when(ok, fields[n]).alias(n) for n in PAYMENT_FIELDS],
        F.when(~ok, F.col("line")).alias("line"),
        F.when(~ok, F.col("n_fields")).alias("field_count"),
        F.when(ok, F.lit("load")).otherwise(F.lit("rejected")).alias("row_kind"),
        "logical_date")


def archive_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every physical line of ``files``, unchanged, with the name it is archived under."""
    named = files.withColumn("archive_name", archive_name(F.col("path"), F.col("logical_date")))
    keys = _line_keys(lines)
    return lines.select("file_id", "line_no", "line", *keys[1:]) \
        .join(named.select("file_id", "partner_code", "logical_date", "archive_name"), keys) \
        .select(*ARCHIVE_COLUMNS)


def load_payments(files: DataFrame, lines: DataFrame, out_root: str) -> None:
    """Weekday side of the routing job, in one pass over the lines.

    Current weekday deliveries are written under ``<out_root>/records``,
    partitioned by logical date, with a ``row_kind`` column:

    * ``load``: the production table, one row per line with the header's
      field count, fields parsed;
    * ``rejected``: lines with a wrong field count, unchanged, with their
      field count;
    * ``file``: one row per delivered file. Every date written therefore
      has at least one row, so dynamic overwrite replaces it whole even
      when its new files have no loadable line.

    Rows are sorted by kind inside each date, so a reader of one kind skips
    the others' row groups. A large date is written by several tasks, and so
    is a single large file.
    """
    loadable = loadable_files(files)
    records = load_rows(loadable, lines)
    markers = loadable.select("file_id", "partner_code", F.lit("file").alias("row_kind"),
                              "logical_date")
    write_partitions(records.unionByName(markers, allowMissingColumns=True),
                     join_path(out_root, RECORDS_DIR), ["logical_date"], ["row_kind"])


def archive_payments(files: DataFrame, lines: DataFrame, out_root: str) -> None:
    """Weekend side of the routing job: every line of current weekend
    deliveries, unchanged, under ``<out_root>/archive`` partitioned by
    archive name (``row_kind`` = ``line``), plus one ``file`` row per
    delivery so a re-run of a date always overwrites that archive. The
    source lines are only read."""
    weekend = archivable_files(files) \
        .withColumn("archive_name", archive_name(F.col("path"), F.col("logical_date")))
    archived = archive_rows(weekend, lines).withColumn("row_kind", F.lit("line"))
    markers = weekend.select("partner_code", "logical_date", "file_id", F.lit("file").alias("row_kind"),
                             "archive_name")
    write_partitions(archived.unionByName(markers, allowMissingColumns=True),
                     join_path(out_root, "archive"), ["archive_name"], ["row_kind"])


def route_payments(files: DataFrame, lines: DataFrame, out_root: str) -> DataFrame:
    """Load weekday files, archive weekend files, return the manifest of every
    delivery. Only the current delivery of each path is loaded or archived,
    so a later delivery replaces the earlier one's output."""
    load_payments(files, lines, out_root)
    archive_payments(files, lines, out_root)
    return manifest(files, lines)


def read_load(spark: SparkSession, out_root: str) -> DataFrame:
    """The production table written by :func:`load_payments`."""
    return loaded(spark.read.schema(RECORDS_SCHEMA).parquet(join_path(out_root, RECORDS_DIR)))


def loaded(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("row_kind") == "load").select(*LOAD_COLUMNS)


def rejected(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("row_kind") == "rejected") \
        .select("file_id", "partner_code", "logical_date", "line_no", "line", "field_count")


def read_rejected(spark: SparkSession, out_root: str) -> DataFrame:
    """Record lines the load set apart for a wrong field count."""
    return rejected(spark.read.schema(RECORDS_SCHEMA).parquet(join_path(out_root, RECORDS_DIR)))


def read_archive(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(join_path(out_root, "archive")) \
        .where(F.col("row_kind") == "line").select(*ARCHIVE_COLUMNS)


def wait_deadline(logical_date):
    """End of the daily wait for a file: midnight (UTC) after its logical
    date plus the wait, independent of the session time zone."""
    next_day = F.date_add(logical_date, 1)
    return F.make_timestamp(F.year(next_day), F.month(next_day), F.dayofmonth(next_day),
                            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")) \
        + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(WAIT_SECONDS))


# -- queries over a folder of landed tables ------------------------------------

def route_payment_files(spark: SparkSession, root: str) -> DataFrame:
    """Run the routing job into a fresh folder; return its manifest."""
    files, lines = load_inputs(spark, root)
    return route_payments(files, lines, new_run_dir(spark, "route_payment_files"))


def load_weekday_payments(spark: SparkSession, root: str) -> DataFrame:
    """The production load, written partitioned by date and read back."""
    files, lines = load_inputs(spark, root)
    out = new_run_dir(spark, "load_weekday_payments")
    load_payments(files, lines, out)
    return read_load(spark, out)


def archive_weekend_payments(spark: SparkSession, root: str) -> DataFrame:
    """The weekend archive, written partitioned by archive name and read back."""
    files, lines = load_inputs(spark, root)
    out = new_run_dir(spark, "archive_weekend_payments")
    archive_payments(files, lines, out)
    return read_archive(spark, out)


def payment_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    files, lines = load_inputs(spark, root)
    return bad_lines(classified_lines(loadable_files(files), malformed_candidates(lines)))


def late_payment_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that arrived after their day's wait window closed."""
    files, _ = load_inputs(spark, root)
    return files.withColumn("_deadline", wait_deadline(F.col("logical_date"))).where(F.col("arrived_at") > F.col("_deadline")) \
        .select("file_id", "partner_code", "logical_date", "arrived_at",
                ((F.unix_micros("arrived_at") - F.unix_micros("_deadline")) / F.lit(3.6e9))
                .alias("hours_late"))


def redelivered_payment_files(spark: SparkSession, root: str) -> DataFrame:
    files, _ = load_inputs(spark, root)
    return files.groupBy("path").agg(
        F.first("partner_code").alias("partner_code"),
        F.first("logical_date").alias("logical_date"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.max_by("file_id", F.struct("arrived_at", "file_id")).alias("current_file_id"),
    ).where(F.col("deliveries") >= 2)


def missing_payment_files(spark: SparkSession, root: str) -> DataFrame:
    """Partner days without any delivery, over the span of all logical dates.

    The span is two scalars; each partner's calendar is generated from them
    and the delivered partner days are removed with an anti join.
    """
    files, _ = load_inputs(spark, root)
    lo, hi = files.agg(F.min("logical_date"), F.max("logical_date")).first()
    if lo is None:
        return files.select("partner_code", "logical_date", weekday_name(F.col("logical_date"))
                            .alias("weekday_name")).limit(0)
    calendar = files.select("partner_code").distinct() \
        .select("partner_code", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("logical_date"))
    delivered = files.select("partner_code", "logical_date")
    return calendar.join(delivered, ["partner_code", "logical_date"], "left_anti") \
        .select("partner_code", "logical_date", weekday_name(F.col("logical_date")).alias("weekday_name"))


def duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment ids on two or more well-formed record lines of any delivery.

    Most ids occur once, so combining lines before they are exchanged would
    only fill memory. Each line gives one row for its file and one for its
    amount; equal rows meet in one of as many tasks as the lines need. A
    frequent id is spread over its files and amounts.
    """
    _, lines = load_inputs(spark, root)
    rec = classify_lines(lines).where(~F.col("is_header") & (F.col("n_fields") == len(PAYMENT_FIELDS)))
    fields = field_struct(F.col("fields"), PAYMENT_FIELDS)
    records = rec.select("file_id", fields["payment_id"].alias("payment_id"), fields["amount"].alias("amount"))
    of_file = F.struct("file_id", F.lit(None).cast("string").alias("amount"))
    of_amount = F.struct(F.lit(None).cast("bigint").alias("file_id"), "amount")
    keys = ["payment_id", "file_id", "amount"]
    seen = records.select("payment_id", F.inline(
        F.when(F.col("amount").isNull(), F.array(of_file)).otherwise(F.array(of_file, of_amount)))) \
        .repartition(lines.count() // LINES_PER_TASK + 1, *keys) \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return seen.groupBy("payment_id").agg(
        F.sum(F.when(F.col("amount").isNull(), F.col("n"))).alias("occurrences"),
        F.count("file_id").alias("files"),
        F.count("amount").alias("amounts"),
    ).where(F.col("occurrences") >= 2)


def customer_daily_payments(spark: SparkSession, root: str) -> DataFrame:
    """Loaded payments per customer and logical date, with their total.

    A hot customer is combined map-side.
    """
    files, lines = load_inputs(spark, root)
    rec = weekday_records(files, lines)
    return rec.groupBy("customer_id", "logical_date").agg(
        F.count(F.lit(1)).alias("payments"),
        decimal_total(F.col("amount")).alias("amount_total"),
    )


def daily_route_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per logical date, current deliveries and record lines by route."""
    files, lines = load_inputs(spark, root)
    current = manifest(current_deliveries(files), lines)
    return current.groupBy("logical_date").agg(
        F.first("weekday_name").alias("weekday_name"),
        F.first("route").alias("route"),
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("partner_code").alias("partners"),
        F.sum("record_count").cast("bigint").alias("record_count"),
    )


def payment_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per current weekday file: records counted against loaded, blank and
    malformed lines. ``record_count = loaded + blank + malformed`` holds for
    every file with lines."""
    files, lines = load_inputs(spark, root)
    loadable = loadable_files(files)
    c = classified_lines(loadable, lines)
    record = ~F.col("is_header")
    per_file = c.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(record & ~F.col("is_blank") & (F.col("n_fields") == len(PAYMENT_FIELDS))).alias("loaded"),
        F.count_if(record & F.col("is_blank")).alias("blank"),
        F.count_if(record & ~F.col("is_blank") & (F.col("n_fields") != len(PAYMENT_FIELDS))).alias("malformed"),
    )
    return loadable.select("file_id", "partner_code", "logical_date").join(per_file, "file_id", "left").select(
        "file_id", "partner_code", "logical_date",
        F.greatest(F.coalesce(F.col("n_lines"), F.lit(0)) - 1, F.lit(0)).cast("bigint").alias("record_count"),
        F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint").alias("loaded"),
        F.coalesce(F.col("blank"), F.lit(0)).cast("bigint").alias("blank"),
        F.coalesce(F.col("malformed"), F.lit(0)).cast("bigint").alias("malformed"),
    )


def partner_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivery health per partner: deliveries, distinct files (paths), paths
    delivered more than once, late deliveries, days of the whole date span
    without any file, and the current files and record lines by route.

    Built from one pass over the file table per measure family, each
    aggregated per partner (a handful of rows per partner), then joined on
    the partner code.
    """
    files, lines = load_inputs(spark, root)
    deadline = wait_deadline(F.col("logical_date"))
    per_path = files.groupBy("partner_code", "path").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("arrived_at") > deadline).alias("late"))
    deliveries = per_path.groupBy("partner_code").agg(
        F.sum("n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("n") >= 2).alias("redelivered_paths"),
        F.sum("late").cast("bigint").alias("late_deliveries"))
    missing = missing_payment_files(spark, root).groupBy("partner_code") \
        .agg(F.count(F.lit(1)).alias("missing_days"))
    current = manifest(current_deliveries(files), lines).groupBy("partner_code").agg(
        F.count_if(F.col("route") == "load").alias("load_files"),
        F.count_if(F.col("route") == "archive").alias("archive_files"),
        F.sum(F.when(F.col("route") == "load", F.col("record_count")).otherwise(0)).cast("bigint")
        .alias("load_records"),
        F.sum(F.when(F.col("route") == "archive", F.col("record_count")).otherwise(0)).cast("bigint")
        .alias("archive_records"))
    return deliveries.join(current, "partner_code").join(missing, "partner_code", "left").select(
        "partner_code", "deliveries", "files", "redelivered_paths", "late_deliveries",
        F.coalesce(F.col("missing_days"), F.lit(0)).cast("bigint").alias("missing_days"),
        "load_files", "archive_files", "load_records", "archive_records")


# A decimal written with a comma, as some partners send amounts ("12,50").
COMMA_DECIMAL = r"^-?[0-9]+,[0-9]+$"


def payment_amount_profile(spark: SparkSession, root: str) -> DataFrame:
    """How the amounts of loaded payments are written, per logical date and
    partner: plain decimals (the ones daily totals sum), negative plain
    decimals among them, comma decimals, empty amounts and anything else.
    The counts of one row add up to its ``payments``.

    One aggregation over the loaded rows, combined map-side.
    """
    files, lines = load_inputs(spark, root)
    rec = weekday_records(files, lines)
    amount = F.col("amount")
    plain = is_plain_decimal(amount)
    comma = amount.rlike(COMMA_DECIMAL)
    return rec.groupBy("logical_date", "partner_code").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.coalesce(plain, F.lit(False))).alias("plain_amounts"),
        F.count_if(F.coalesce(plain & amount.startswith("-"), F.lit(False))).alias("negative_amounts"),
        F.count_if(F.coalesce(comma, F.lit(False))).alias("comma_amounts"),
        F.count_if(amount.isNull()).alias("empty_amounts"),
        F.count_if(amount.isNotNull() & ~plain & ~comma).alias("other_amounts"),
    )


def payment_rejected_lines_by_partner(spark: SparkSession, root: str) -> DataFrame:
    """How many malformed record lines each partner sent per logical date,
    counted from what the production load set apart: what to ask them to correct."""
    files, lines = load_inputs(spark, root)
    out = new_run_dir(spark, "payment_rejected_lines_by_partner")
    load_payments(files, lines, out)
    return read_rejected(spark, out).groupBy("partner_code", "logical_date") \
        .agg(F.count(F.lit(1)).alias("rejected_lines"))


def corrections(files: DataFrame, lines: DataFrame) -> DataFrame:
    """What each repeated delivery of a path changed against the one before
    it: payments added, removed, or with other records, and their amounts.

    A line takes part in at most two comparisons, as the later and as the
    earlier delivery. Records are counted on both sides per comparison; no
    record is joined to another, so a payment id on many lines costs nothing extra.
    """
    of_path = Window.partitionBy("path").orderBy("arrived_at", "file_id")
    before, after = F.lag("file_id").over(of_path), F.lead("file_id").over(of_path)
    side = lambda later, earlier, is_new: F.struct(
        later.alias("file_id"), earlier.alias("replaced_file_id"), F.lit(is_new).alias("is_new"))
    this = F.col("file_id")
    compared = files.withColumn("_before", before).withColumn("_after", after).select("file_id", F.array_compact(F.array(
        F.when(F.col("_before").isNotNull(), side(this, F.col("_before"), True)),
        F.when(F.col("_after").isNotNull(), side(F.col("_after"), this, False)))).alias("_sides")) \
        .where(F.size("_sides") > 0)
    rec = classify_lines(lines.select("file_id", "line_no", "line").join(compared, "file_id")) \
        .where(~F.col("is_header") & (F.col("n_fields") == len(PAYMENT_FIELDS)))
    fields = field_struct(F.col("fields"), PAYMENT_FIELDS)
    records = rec.select(F.explode("_sides").alias("s"), fields.alias("r")).select("s.*", "r.*")
    delivery = ["file_id", "replaced_file_id"]
    per_record = records.groupBy(*delivery, *PAYMENT_FIELDS).agg(
        F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old"))
    amount_on = lambda n: decimal_total(F.when(F.col(n) > 0, F.col("amount")), F.col(n))
    per_payment = per_record.groupBy(*delivery, "payment_id").agg(
        F.bool_or(F.col("new") != F.col("old")).alias("differs"),
        F.sum("new").alias("n_new"), F.sum("old").alias("n_old"),
        amount_on("old").alias("old_amount"), amount_on("new").alias("new_amount"))
    change = F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "removed").otherwise("changed")
    return per_payment.where("differs").select(*delivery, "payment_id", change.alias("change"), "old_amount", "new_amount")


def redelivery_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Payment by payment, what each corrected file changed against the
    delivery it replaces, on weekdays and weekends alike."""
    return corrections(*load_inputs(spark, root))


def deliveries_from_landing(spark: SparkSession, landing: str,
                            pattern: str = "*/*/*.csv") -> tuple[DataFrame, DataFrame]:
    """The ``payment_files`` and ``payment_lines`` tables of delivered files
    under ``landing``, laid out as ``<partner>/<yyyy-mm-dd>/<file>.csv``.

    Each file's partner and logical date come from its folders, its arrival
    from the file's modification time, its size from the file system, and
    its id from a hash of path and arrival (a re-delivery of one path is a
    new id). Lines are numbered per file (see ``scan_numbered_lines``).
    """
    from ledgerline.sources.lines import scan_numbered_lines

    glob = f"{landing.rstrip('/')}/{pattern}"
    lines = scan_numbered_lines(spark, glob)
    meta = spark.read.format("binaryFile").load(glob).select(
        F.col("path").alias("file_path"),
        F.col("modificationTime").alias("arrived_at"),
        F.col("length").alias("size_bytes"))
    parts = F.split(F.col("file_path"), "/")
    n = F.size(parts)
    files = meta.select(
        F.xxhash64("file_path", "arrived_at").alias("file_id"),
        F.element_at(parts, n - 2).alias("partner_code"),
        F.to_date(F.element_at(parts, n - 1)).alias("logical_date"),
        F.concat_ws("/", F.lit("landing"), F.element_at(parts, n - 2), F.element_at(parts, n - 1),
                    F.element_at(parts, n)).alias("path"),
        "arrived_at", "size_bytes", "file_path")
    numbered = lines.join(files.select("file_path", "file_id"), "file_path") \
        .select("file_id", "line_no", "line")
    return files.drop("file_path"), numbered


# The jobs of this module: each takes (spark, root) and returns a DataFrame.
JOBS = (
    "route_payment_files",
    "load_weekday_payments",
    "archive_weekend_payments",
    "payment_bad_lines",
    "late_payment_arrivals",
    "redelivered_payment_files",
    "missing_payment_files",
    "duplicate_payments",
    "customer_daily_payments",
    "daily_route_summary",
    "payment_load_audit",
    "partner_delivery_report",
    "payment_amount_profile",
    "payment_rejected_lines_by_partner",
    "redelivery_corrections",
)
