"""What each run changed in the reporting view, for applications that keep a copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.plans.common import prepare_session
from ledgerlens.plans.enrichment import merge_scores
from ledgerlens.plans.loading import copy_analytics, load_new_rows
from ledgerlens.plans.reporting import report_rows
from ledgerlens.sources.table_store import PartitionedTable
from ledgerlens.sources.table_versions import Versions
from ledgerlens.sources.tables import MODEL_SCORES, RAW, read_table

ID = "transaction_id"


def view_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after`` whose id has other rows there than in ``before``, with ``change`` (insert or update).

    Rows are compared as a multiset over all columns. Equal rows are counted
    first, so that a repeated one costs one partial row per task.
    """
    columns = after.columns
    sides = before.select(*columns, F.lit(1).alias("was"), F.lit(0).alias("now")).unionByName(after.select(*columns, F.lit(0).alias("was"), F.lit(1).alias("now")))
    kinds = sides.groupBy(*columns).agg(F.sum("was").alias("was"), F.sum("now").alias("now"))
    ids = kinds.groupBy(F.col(ID).alias("changed_id")).agg(F.bool_or(F.col("was") != F.col("now")).alias("changed"), F.sum("was").alias("was"))
    changed = ids.where("changed").select("changed_id", F.when(F.col("was") == 0, "insert").otherwise("update").alias("change"))
    return after.join(changed, F.expr(f"{ID} <=> changed_id")).select(*columns, "change")


class ViewFeed(Versions):
    """Publications of the view: each holds the view at that time and what changed since the one before.

    The first publication holds every row. One that stopped midway counts for
    nothing, and the next covers its changes.
    """

    def publish(self, view: DataFrame) -> DataFrame:
        """Store the view and its changes since the last publication; return the changes."""
        last, number = self.latest(), self.unused()
        folder = self.folder(number)
        view.write.parquet(f"{folder}/view")
        after = self.spark.read.parquet(f"{folder}/view")
        before = self.spark.createDataFrame([], after.schema) if last is None else self.spark.read.parquet(f"{self.folder(last)}/view")
        view_changes(before, after).write.parquet(f"{folder}/changes")
        self.complete(number)
        return self.changes(number)

    def changes(self, number: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder(number)}/changes")


def load_and_publish(table: PartitionedTable, raw: DataFrame, scores: DataFrame, feed: ViewFeed) -> DataFrame:
    """Load new transactions, merge stored scores and publish what changed; if a job fails, nothing is published."""
    load_new_rows(raw, table)
    merge_scores(table, scores)
    return feed.publish(report_rows(table.read()))


def publish_view_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The view rows of all transactions that a load and a merge of scores added or changed."""
    prepare_session(spark)
    table = copy_analytics(spark, tables_dir, "publish-changes")
    feed = ViewFeed(spark, workspace.new_folder(spark, "view-feed"))
    feed.publish(report_rows(table.read()))
    return load_and_publish(table, read_table(spark, tables_dir, RAW), read_table(spark, tables_dir, MODEL_SCORES), feed)
