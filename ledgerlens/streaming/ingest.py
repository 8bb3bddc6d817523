"""File-arrival ingestion with Structured Streaming.

CSV export files dropped into a landing folder are read as a file stream
(declared schema, one header record per file, quoted line breaks allowed,
FAILFAST on a malformed record), oldest first. A micro-batch takes as many files
as fit its size, so that many small files need few batches.
``foreachBatch`` hands each batch to a handler:

- ``append_to_raw`` writes the batch to the raw history as load
  ``stream-<stream id>-<batch id>``; a replayed batch rewrites the same load, so
  no file is appended twice, and streams with checkpoints of their own
  never touch each other's loads;
- ``load_into_analytics`` also inserts the batch's unseen ids into analytics
  (first arrival wins: within a batch the oldest file that holds the id, and
  later batches find the id already present),
  optionally with vectors and predictions filled in.

The stream's checkpoint records which files were committed: stopping after
any micro-batch and starting again resumes after its last file, and
a file name already seen is not read again. ``trigger(availableNow=True)``
processes what has arrived and stops, which suits scheduled runs.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens import workspace
from ledgerlens.operators.incremental import dedupe_by_id
from ledgerlens.plans.common import RUN_TS
from ledgerlens.plans.loading import load_new_rows
from ledgerlens.schemas import RAW_COLUMNS, RAW_SCHEMA
from ledgerlens.sources.landing import CSV_OPTIONS
from ledgerlens.sources.raw_history import RawHistory
from ledgerlens.sources.table_store import PartitionedTable

# Gets a micro-batch and the load id that belongs to it alone.
BatchHandler = Callable[[DataFrame, str], None]
# When the file of a row arrived: its modification time, then its path.
ARRIVAL = "arrival"
# Files are added to a micro-batch up to this size; a larger file has a batch of its own.
BATCH_BYTES = 1024**3


def landing_stream(spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The landed CSV files as a stream of raw rows (empty fields NULL) and their ``arrival``, oldest file first."""
    stream = (
        spark.readStream.schema(RAW_SCHEMA)
        .options(header="true", multiLine="true", lineSep="\n", maxBytesPerTrigger=str(batch_bytes), **CSV_OPTIONS)
        .csv(landing_dir)
    )
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_path").alias(ARRIVAL)
    return stream.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_COLUMNS], arrival)


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Structured Streaming keeps in a checkpoint for as long as the stream lives."""
    return json.loads(workspace.read_text(spark, f"{checkpoint_dir}/metadata"))["id"]


def run_available(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, handler: BatchHandler, batch_bytes: int = BATCH_BYTES
) -> StreamingQuery:
    """Process every file that has arrived and is not yet committed, then stop."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        handler(batch, f"stream-{stream_id(spark, checkpoint_dir)}-{batch_id:010d}")

    query = (
        landing_stream(spark, landing_dir, batch_bytes)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def append_to_raw(history: RawHistory) -> BatchHandler:
    """Handler: append the batch to the raw history (idempotent per load id)."""

    def handle(batch: DataFrame, load_id: str) -> None:
        history.write_load(batch, load_id)

    return handle


def load_into_analytics(
    history: RawHistory,
    table: PartitionedTable,
    run_ts: dt.datetime = RUN_TS,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> BatchHandler:
    """Handler: append the batch to raw, then insert its unseen ids into analytics.

    Of the files in a batch the first to hold an id provides its row; a batch
    without ``arrival`` counts as one file. A replayed batch finds its ids
    already inserted and inserts nothing twice.
    """

    def handle(batch: DataFrame, load_id: str) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            history.write_load(rows, load_id)
            first = dedupe_by_id(rows, [c for c in batch.columns if c == ARRIVAL])
            load_new_rows(first, table, run_ts, dedupe=False, enrich=enrich)
        finally:
            rows.unpersist()

    return handle
