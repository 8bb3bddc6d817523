"""Ranks and running sums over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens import workspace


def with_sum_before(rows: DataFrame, order: list[Column], amount: Column, name: str) -> DataFrame:
    """``rows`` plus ``name``: the sum of ``amount`` over all rows before it in the given order.

    Spark deals the rows out by ranges of the order and sums up each range for
    itself; the totals of the ranges, one row each, give where each begins. The
    ranges are written down first, since the sampling that finds them need not
    repeat itself. Rows that tie come in any order.
    """
    spark, path = rows.sparkSession, workspace.new_folder(rows.sparkSession, "ranges")
    rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range").agg(F.sum(amount).alias("_total"))
    begins = totals.select("_range", F.coalesce(F.sum("_total").over(before(Window.orderBy("_range"))), F.lit(0)).alias("_begin"))
    inside = F.coalesce(F.sum(amount).over(before(Window.partitionBy("_range").orderBy(*order))), F.lit(0))
    return ranges.withColumn(name, inside).join(F.broadcast(begins), "_range").withColumn(name, F.col(name) + F.col("_begin")).drop("_range", "_begin")


def with_rank(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """``rows`` plus ``name``: 1, 2, 3 ... in the given order."""
    return with_sum_before(rows, order, F.lit(1).cast("long"), name).withColumn(name, F.col(name) + 1)
