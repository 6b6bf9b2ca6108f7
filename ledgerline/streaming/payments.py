"""Payment files routed as they arrive, with Structured Streaming.

Deliveries (``payment_files`` rows) are read as a file stream in arrival
order; their lines come from the landed lines table. Each micro-batch reads
the lines of its own deliveries, once, and writes what they add to the
production load (weekdays), the archive (weekends) and the manifest. Nothing
written before is read or rewritten.

A later delivery of a path takes the place of the earlier one when the outputs
are read: only rows of each path's current delivery count. Every write is keyed
by the batch id, so a replayed batch replaces its own rows, and after the last
batch the outputs equal those of the batch routing job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.calendar import is_weekday
from ledgerline.plans import payments as P
from ledgerline.session import join_path, new_run_dir
from ledgerline.sinks.store import TableStore
from ledgerline.sources.tables import landed_stream, read_table, table_path

DELIVERIES, MANIFEST, RECORDS, ARCHIVE = "deliveries", "manifest", "records", "archive"


def delivery_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered files at ``landing`` as a stream, oldest files first."""
    return landed_stream(spark, "payment_files", landing, files_per_batch)


def process_batch(out_root: str, lines: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Route one micro-batch of deliveries."""
    store = state(batch.sparkSession, out_root)
    part = f"batch-{batch_id:012d}"
    weekday = is_weekday(F.col("logical_date"))
    store.append(RECORDS, P.load_rows(batch.where(weekday), lines).hint("rebalance"), part)
    store.append(ARCHIVE, P.archive_rows(batch.where(~weekday), lines).hint("rebalance"), part)
    store.append(MANIFEST, P.manifest(batch, lines), part)
    # Rows count once their delivery is listed, so this comes last.
    store.append(DELIVERIES, batch, part)


def state(spark: SparkSession, out_root: str) -> TableStore:
    return TableStore(spark, join_path(out_root, "state"))


def current_rows(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The rows of table ``name`` that come from the current delivery of their path."""
    store = state(spark, out_root)
    current = P.current_deliveries(store.read(DELIVERIES)).select("file_id")
    return store.read(name).join(current, "file_id", "left_semi")


def read_load(spark: SparkSession, out_root: str) -> DataFrame:
    """The production table: parsed payments of current weekday deliveries."""
    return P.loaded(current_rows(spark, out_root, RECORDS))


def read_rejected(spark: SparkSession, out_root: str) -> DataFrame:
    """Malformed record lines of current weekday deliveries."""
    return P.rejected(current_rows(spark, out_root, RECORDS))


def read_archive(spark: SparkSession, out_root: str) -> DataFrame:
    """All lines of current weekend deliveries."""
    return current_rows(spark, out_root, ARCHIVE).select(*P.ARCHIVE_COLUMNS)


def start_payment_routing(stream: DataFrame, lines: DataFrame, out_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Start routing ``stream`` deliveries into ``out_root``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, batch_id: process_batch(out_root, lines, df, batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def read_manifest(spark: SparkSession, out_root: str) -> DataFrame:
    return state(spark, out_root).read(MANIFEST).select(*P.MANIFEST_COLUMNS)


# -- queries over a folder of landed tables ------------------------------------

def _streamed(spark: SparkSession, root: str, job: str) -> str:
    """The output folder after all landed deliveries have been streamed into it."""
    run = new_run_dir(spark, job)
    out = join_path(run, "out")
    start_payment_routing(delivery_stream(spark, table_path(root, "payment_files")),
                          read_table(spark, root, "payment_lines"), out,
                          join_path(run, "checkpoint")).awaitTermination()
    return out


def stream_payment_routing(spark: SparkSession, root: str) -> DataFrame:
    """The manifest after streaming all deliveries."""
    return read_manifest(spark, _streamed(spark, root, "stream_payment_routing"))


def stream_payment_load(spark: SparkSession, root: str) -> DataFrame:
    """The production table after streaming all deliveries."""
    return read_load(spark, _streamed(spark, root, "stream_payment_load"))


# The jobs of this module: each takes (spark, root) and returns a DataFrame.
JOBS = (
    "stream_payment_routing",
    "stream_payment_load",
)
