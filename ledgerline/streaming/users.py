"""Continuous user ingest with Structured Streaming.

Landed responses are read as a file stream; each micro-batch runs the
batch ingest rules through ``foreachBatch``:

* a response id is processed once: the stream drops repeated ids with
  Structured Streaming's stateful de-duplication, whose state is kept with
  the checkpoint, so a replayed batch sees exactly what it saw before;
* rejected responses go to the quarantine table;
* ``usuarios`` keeps, per user id, the element last by (fetched_at,
  response_id, position). That merge is order-independent and idempotent,
  so late landings and a replayed batch give the same table;
* ``empresas`` gets the batch's accepted elements after the largest id of
  the *other* loads, written as the part of this batch - a replayed batch
  rewrites its own part instead of appending twice.

The checkpoint records which files each batch read; every write is keyed
by the batch id, so a restart after a failure at any point converges to
the same tables as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans import users as U
from ledgerline.session import cut_lineage, join_path, new_run_dir
from ledgerline.sinks.store import TableStore
from ledgerline.sources.tables import landed_stream, table_path


def response_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed responses at ``landing`` as a stream, oldest files first,
    each response id once across the whole stream.

    Copies of a landing are identical rows, so keeping the first arrival of
    an id loses nothing. ``fetched_at`` may be older than responses already
    seen, so no watermark bounds the state: it holds every id seen.
    ``build_session`` sets the RocksDB state store, which keeps it on disk.
    """
    return landed_stream(spark, "user_responses", landing, files_per_batch).dropDuplicates(["response_id"])


def process_batch(store: TableStore, batch: DataFrame, batch_id: int,
                  refresh_indicators: bool = False) -> None:
    """Apply one micro-batch of landed responses to the store. Companies are
    numbered in landing order, so batches of any size number them alike."""
    U.load_checked(store, cut_lineage(U.checked_responses(batch)), f"batch-{batch_id:012d}", ["response_id"])
    if refresh_indicators:
        U.refresh_indicators(store)
    store.remove_replaced()


def start_user_ingest(stream: DataFrame, store: TableStore, checkpoint: str,
                      refresh_indicators: bool = False, available_now: bool = True) -> StreamingQuery:
    """Start the continuous ingest of ``stream`` into ``store``.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query polls every five minutes.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, batch_id: process_batch(store, df, batch_id, refresh_indicators))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


# -- queries over a folder of landed tables ------------------------------------

def _streamed(spark: SparkSession, root: str, job: str, refresh_indicators: bool = False) -> TableStore:
    """The store after all landed responses have been streamed into it."""
    run = new_run_dir(spark, job)
    store = TableStore(spark, join_path(run, "store"))
    start_user_ingest(response_stream(spark, table_path(root, "user_responses")), store,
                      join_path(run, "checkpoint"), refresh_indicators).awaitTermination()
    return store


def stream_user_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The users table after streaming all landed responses."""
    return _streamed(spark, root, "stream_user_ingest").read(U.USERS).select(*U.USER_COLUMNS)


def stream_user_companies(spark: SparkSession, root: str) -> DataFrame:
    """The companies table after streaming all landed responses, each
    accepted response appended once and numbered in landing order."""
    return _streamed(spark, root, "stream_user_companies").read(U.COMPANIES).select(*U.COMPANY_COLUMNS)


def stream_user_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The indicators, kept current while responses stream in."""
    return _streamed(spark, root, "stream_user_indicators", True).read(U.INDICATORS)


# The jobs of this module: each takes (spark, root) and returns a DataFrame.
JOBS = (
    "stream_user_ingest",
    "stream_user_companies",
    "stream_user_indicators",
)
