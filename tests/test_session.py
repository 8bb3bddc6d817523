"""The session settings that every job relies on."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.plans.common import prepare_session


def test_small_kept_rows_take_few_tasks(spark):
    prepare_session(spark)
    kept = spark.range(100).groupBy((F.col("id") % 10).alias("k")).count().persist()
    try:
        assert kept.count() == 10
        assert kept.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        kept.unpersist()
