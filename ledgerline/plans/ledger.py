"""Analyses of loaded payments: a typed ledger, when payments come in against
their due date, and how each day's reported total changed.

The production load keeps every field as text and every repeated payment. The
ledger holds each payment once, with real dates and amounts; rows that cannot
be read so are set apart with the names of the fields at fault.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import is_weekday, utc_date
from ledgerline.functions.numeric import is_plain_decimal
from ledgerline.operators.dedupe import latest_per_key
from ledgerline.plans.payments import PAYMENT_FIELDS, classified_lines, load_inputs, weekday_records
from ledgerline.session import join_path, new_run_dir

LEDGER_COLUMNS = [*PAYMENT_FIELDS, "partner_code", "logical_date", "file_id", "line_no"]
# Of several rows of one payment, the last in this order counts.
PAYMENT_ORDER = ["logical_date", "arrived_at", "file_id", "line_no"]

DIGITS = r"^[0-9]+\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
AMOUNT = r"^-?[0-9]+([.,][0-9]{1,2})?\z"


def typed_fields() -> dict[str, Column]:
    """The typed value of each checked payment field; null where its text reads otherwise."""
    read = lambda name, pattern, text, kind: F.when(F.col(name).rlike(pattern), text.try_cast(kind))
    return {
        "payment_id": read("payment_id", DIGITS, F.col("payment_id"), "bigint"),
        "customer_id": read("customer_id", DIGITS, F.col("customer_id"), "bigint"),
        "installment": read("installment", DIGITS, F.col("installment"), "int"),
        "due_date": read("due_date", DATE, F.col("due_date"), "date"),
        # With its zone named, the time does not depend on the session's.
        "paid_at": read("paid_at", TIME, F.concat("paid_at", F.lit("Z")), "timestamp"),
        "amount": read("amount", AMOUNT, F.translate("amount", ",", "."), "decimal(18,2)"),
    }


def typed_payments(records: DataFrame) -> DataFrame:
    """``records`` with typed fields and ``faults``: the fields that cannot be
    read, and ``payment_id`` where there is none."""
    typed = typed_fields()
    faults = F.array_compact(F.array(*[
        F.when(value.isNull() & (F.col(name).isNotNull() | F.lit(name == "payment_id")), F.lit(name))
        for name, value in typed.items()]))
    channel = F.lower(F.regexp_replace("channel", r"(?U)^\s+|\s+\z", ""))
    return records.withColumns({**typed, "channel": F.nullif(channel, F.lit("")), "faults": faults})


def write_ledger(files: DataFrame, lines: DataFrame, out_root: str) -> None:
    """Write the ledger of the loaded payments to ``<out_root>/ledger``. Every
    loaded row is under ``<out_root>/typed``, the rejected ones with their text
    and faults as its partition ``rejected=true``."""
    spark = files.sparkSession
    records = weekday_records(files, lines).join(files.select("file_id", "arrived_at"), "file_id")
    original = F.struct(*PAYMENT_FIELDS)
    typed = typed_payments(records.withColumn("original", original)).withColumn("rejected", F.size("faults") > 0)
    typed.withColumn("original", F.when(F.col("rejected"), F.col("original"))) \
        .write.partitionBy("rejected").parquet(join_path(out_root, "typed"))
    kept = spark.read.schema(typed.schema).parquet(join_path(out_root, "typed")).where("not rejected")
    latest_per_key(kept.select(*LEDGER_COLUMNS, "arrived_at"), ["payment_id"], PAYMENT_ORDER) \
        .select(*LEDGER_COLUMNS).write.parquet(join_path(out_root, "ledger"))


def read_rejected_payments(spark: SparkSession, out_root: str) -> DataFrame:
    """Loaded rows that are not in the ledger: their text and the fields at fault."""
    return spark.read.parquet(join_path(out_root, "typed")).where(F.col("rejected").cast("boolean")) \
        .select("file_id", "line_no", "partner_code", "logical_date", "original.*", "faults")


def collection_by_day(ledger: DataFrame) -> DataFrame:
    """Payments by days between due date and payment, per month of the due
    date, with running totals and their share of the month."""
    per_day = ledger.where("due_date is not null and paid_at is not null").groupBy(
        F.trunc("due_date", "month").alias("due_month"),
        F.date_diff(utc_date(F.col("paid_at")), "due_date").alias("days_late")).agg(
        F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))
    # One row per day of lateness: few per month, whatever the number of payments.
    month = Window.partitionBy("due_month")
    so_far = month.orderBy("days_late")
    return per_day.select(
        "*", F.sum("payments").over(so_far).alias("payments_so_far"),
        F.sum("amount").over(so_far).cast("decimal(28,2)").alias("amount_so_far"),
        (F.sum("payments").over(so_far) / F.sum("payments").over(month)).alias("share_so_far"))


def restatements(files: DataFrame, lines: DataFrame) -> DataFrame:
    """What the load held for each weekday date at the end of every day on
    which a delivery for it arrived.

    A delivery counts from its own arrival day until the next delivery of its
    path arrives. Each file's totals are computed once, added on the first day
    and taken off on the other; a running sum over the days gives the state."""
    of_path = Window.partitionBy("path").orderBy("arrived_at", "file_id")
    day = utc_date(F.col("arrived_at"))
    deliveries = files.withColumn("from_day", day).withColumn("to_day", F.lead(day).over(of_path)) \
        .where(is_weekday(F.col("logical_date")))
    lines = classified_lines(deliveries, lines) \
        .where(~F.col("is_header") & ~F.col("is_blank") & (F.col("n_fields") == len(PAYMENT_FIELDS)))
    amount = F.get("fields", PAYMENT_FIELDS.index("amount"))
    plain = F.when(is_plain_decimal(amount), amount)
    exact = plain.try_cast("decimal(27,12)")
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("payments"), F.count(plain).alias("amounts"), F.sum(exact).alias("exact"),
        F.sum(F.when(exact.isNull(), plain.cast("double"))).alias("long"))
    sums = ["payments", "amounts", "exact", "long"]
    change = lambda when, sign: F.struct(F.col(when).alias("day"), F.lit(sign).alias("sign"))
    changes = deliveries.join(per_file, "file_id", "left") \
        .select("logical_date", *sums, F.explode(F.array(change("from_day", 1), change("to_day", -1))).alias("c")) \
        .where("c.day is not null") \
        .groupBy("logical_date", F.col("c.day").alias("known_on")).agg(
            F.max("c.sign").alias("arrived"), F.sum("c.sign").alias("files"),
            *[F.sum(F.coalesce(c, F.lit(0)) * F.col("c.sign")).alias(c) for c in sums])
    so_far = Window.partitionBy("logical_date").orderBy("known_on")
    state = changes.select("logical_date", "known_on", "arrived",
                           *[F.sum(c).over(so_far).alias(c) for c in ["files", *sums]])
    return state.where("arrived = 1").select(
        "logical_date", "known_on", "files", F.col("payments").cast("bigint").alias("payments"),
        F.when(F.col("amounts") > 0, F.col("exact").cast("double") + F.col("long")).alias("amount_total"))


# -- queries over a folder of landed tables ------------------------------------

def payment_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Each loaded payment once, typed; written as a table and read back."""
    out = new_run_dir(spark, "payment_ledger")
    write_ledger(*load_inputs(spark, root), out)
    return spark.read.parquet(join_path(out, "ledger"))


def collection_curve(spark: SparkSession, root: str) -> DataFrame:
    """How soon before or after their due date payments come in, per month of
    the due date: the basis for timing reminders."""
    return collection_by_day(payment_ledger(spark, root))


def payment_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each weekday date's loaded total changed as late and corrected files arrived."""
    return restatements(*load_inputs(spark, root))


# The jobs of this module: each takes (spark, root) and returns a DataFrame.
JOBS = (
    "payment_ledger",
    "collection_curve",
    "payment_restatements",
)
