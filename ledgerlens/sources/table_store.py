"""A Parquet table partitioned by date, with append and keyed partition rewrites.

Parquet has no UPDATE or MERGE, so an update rewrites only the date partitions
that hold changed rows:

1. the full new contents of every touched partition are written to a stage
   folder (committed with ``_SUCCESS``);
2. the stage replaces those partitions through a dynamic partition overwrite;
   every other partition is left as it is;
3. the stage is removed once the overwrite has succeeded.

A date that loses all its rows has nothing in the stage, so such dates are noted
beside it before it is written, and are overwritten with an empty file.

If a run stops between 1 and 3, the next job on the table replays the
committed stage before doing anything else. The stage holds whole partitions,
so replaying it gives the same table as one clean run; no row is lost or
doubled. The store assumes a single writer per table.

Layout: rows are gathered by date and sorted within each task, so each date
folder holds a few files ordered by label then amount (good min/max skipping).
Adaptive execution merges small dates into one task and spreads a date holding a
third of all rows over several; no pass over the rows is needed to plan this.
Rows of a rewritten date that stay as they are keep to the task that reads them.
Vectors take up to fifty times their size in a file when a task sorts them, so tasks
that write the table get small parts and sort in memory.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens import workspace


_EMPTIED = "__emptied"
# Finds vectors again that rows of one date share.
COMPRESSION = "zstd"
# Bytes that a task reads from a shuffle or from files to write the table.
SMALL_PARTS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(16 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(8 * 1024 * 1024),
    "spark.sql.files.openCostInBytes": str(256 * 1024),
}
# The same for rows that get their vectors after the shuffle.
GROWING_PARTS = SMALL_PARTS | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * 1024 * 1024)}


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Session settings for the writes inside the block; the former ones come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class StageInterrupted(RuntimeError):
    """Raised on request right after a stage is committed, to exercise recovery."""


class PartitionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        partition_col: str = "posting_date",
        sort_cols: Sequence[str] = ("user_feedback_cat", "transaction_amount"),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.partition_col = partition_col
        self.sort_cols = list(sort_cols)
        self.stage_root = f"{self.path}__stages"

    # ---- reading -------------------------------------------------------
    def exists(self) -> bool:
        return workspace.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """The table, read lazily; filters on the date prune partitions."""
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)

    # ---- writing -------------------------------------------------------
    def _write(
        self,
        df: DataFrame,
        path: str,
        mode: str,
        kept: DataFrame | None = None,
        change: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Write ``df`` gathered by date and then changed, and ``kept`` in the parts that it is read in."""
        rows = df.select(*self.columns).hint("rebalance", F.col(self.partition_col))
        if change is not None:
            rows = change(rows)
        if kept is not None:
            rows = rows.union(kept.select(*self.columns))
        with session_settings(self.spark, SMALL_PARTS if change is None else GROWING_PARTS):
            ordered = rows.sortWithinPartitions(self.partition_col, *self.sort_cols)
            ordered.write.mode(mode).partitionBy(self.partition_col).parquet(path, compression=COMPRESSION)

    def create(self, df: DataFrame) -> None:
        """Write a new table from ``df`` (fails if the path is taken)."""
        self._write(df, self.path, "errorifexists")

    def append(self, df: DataFrame) -> None:
        """Add rows as new files; existing partitions and files are not rewritten."""
        self.recover()
        self._write(df, self.path, "append")

    def rewrite_partitions(
        self,
        new_contents: DataFrame,
        interrupt_after_stage: bool = False,
        emptied: Sequence[dt.date] = (),
        kept: DataFrame | None = None,
        change: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Replace the partitions present in ``new_contents`` with its rows, and the ``emptied`` ones with nothing.

        ``new_contents`` must hold every row of each partition it touches, except
        those in ``kept``: rows read from these partitions that stay as they are.
        ``change`` gives the rows their new values once they are gathered by date; it
        must leave their dates alone and may not shuffle them.
        """
        self.recover()
        stage = f"{self.stage_root}/{uuid.uuid4().hex}"
        for value in emptied:
            workspace.touch(self.spark, f"{stage}{_EMPTIED}/{value}")
        self._write(new_contents, stage, "errorifexists", kept, change)
        if interrupt_after_stage:
            raise StageInterrupted(f"stopped after writing stage {stage}")
        self._apply(stage)
        workspace.remove_own(self.spark, stage)
        if emptied:
            workspace.remove_own(self.spark, f"{stage}{_EMPTIED}")

    def _apply(self, stage: str) -> None:
        # The stage is already laid out (one sorted run per date and task), so
        # applying it needs only a local sort, no shuffle.
        staged = self.spark.read.schema(self.schema).parquet(stage).select(*self.columns)
        keys = [self.partition_col, *self.sort_cols]
        # The session setting is what the file writer honours in every code path;
        # a static overwrite here would delete every untouched partition.
        with session_settings(self.spark, SMALL_PARTS | {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            (
                staged.sortWithinPartitions(*keys)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(self.partition_col)
                .parquet(self.path, compression=COMPRESSION)
            )
        for value in workspace.list_children(self.spark, f"{stage}{_EMPTIED}"):
            nothing = self.spark.createDataFrame([], self.schema).drop(self.partition_col)
            nothing.write.mode("overwrite").parquet(f"{self.path}/{self.partition_col}={value}")

    def recover(self) -> int:
        """Replay committed stages left by a run that stopped before applying them.

        Returns the number of stages replayed. A replayed stage is marked
        ``_APPLIED`` rather than deleted, since this run did not create it.
        """
        replayed = 0
        for name in workspace.list_children(self.spark, self.stage_root):
            stage = f"{self.stage_root}/{name}"
            if workspace.exists(self.spark, f"{stage}/_SUCCESS") and not workspace.exists(
                self.spark, f"{stage}/_APPLIED"
            ):
                self._apply(stage)
                workspace.touch(self.spark, f"{stage}/_APPLIED")
                replayed += 1
        return replayed


def touched_partition_values(rows: DataFrame, partition_col: str) -> list:
    """Distinct partition values of ``rows`` (dates: bounded by the calendar, not the data)."""
    return [r[0] for r in rows.select(partition_col).distinct().collect()]


def partition_filter(partition_col: str, values: list):
    """A literal IN filter that the Parquet scan turns into partition pruning."""
    return F.col(partition_col).isin(values)
