"""Shared settings of the jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import ledgerlens
from ledgerlens import workspace

# The run timestamp that the reports and jobs use by default, so that results
# are repeatable: run_ts 2025-01-01 00:00:00 UTC, run date 2025-01-01.
RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Sessions the jobs rely on: UTC dates, adaptive execution with skew-join
# splitting and partition coalescing. Joins are broadcast only on a measured
# size: the planner's estimate-based broadcast is off, adaptive execution
# broadcasts a side whose materialised shuffle output is under 32 MB, and the
# jobs' own broadcast hints come after a counted size check. Kept tables are
# coalesced like written ones, and the folders of a partitioned table are listed
# by a bounded number of tasks instead of one each.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
}


_SHIPPED_FLAG = "ledgerlens.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers (once per application).

    The pandas UDFs and ``mapInPandas`` functions refer to this package, so
    the executors need it; ``addPyFile`` distributes a zip of it.
    """
    sc = spark.sparkContext
    if sc.getConf().get(_SHIPPED_FLAG, None) == "true" or spark.conf.get(_SHIPPED_FLAG, None) == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(ledgerlens.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-pkg-"), "ledgerlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on and ship the package (idempotent)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)
    workspace.shared_root(spark)
    return spark
