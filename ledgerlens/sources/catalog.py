"""Idempotent setup: the namespace and both tables, created only when absent.

The raw history and the date-partitioned analytics table live under one root
folder. A namespace holds both tables and the reporting view in the catalog, so
analysts find them by name. Running a setup again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import ANALYTICS_SCHEMA, RAW_SCHEMA
from ledgerlens.sources.raw_history import RawHistory
from ledgerlens.sources.table_store import PartitionedTable
from ledgerlens.sources.tables import ANALYTICS, RAW

REPORTING_VIEW = "reporting_view"


def ensure_tables(spark: SparkSession, root: str) -> tuple[RawHistory, PartitionedTable]:
    """The raw history and the analytics table under ``root``, created empty if absent."""
    root = root.rstrip("/")
    history = RawHistory(spark, f"{root}/raw_transactions")
    table = PartitionedTable(spark, f"{root}/transaction_analytics", ANALYTICS_SCHEMA)
    if not table.exists():
        table.create(spark.createDataFrame([], ANALYTICS_SCHEMA))
    return history, table


def setup_namespace(spark: SparkSession, database: str, report_sql: str) -> None:
    """Create the database, its two tables and the reporting view where absent.

    They are entries of the catalog and outlive the session. ``report_sql`` is
    the view's query over ``transaction_analytics``; the catalog keeps it as text,
    so the view always shows the table's present rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in ((RAW, RAW_SCHEMA), (ANALYTICS, ANALYTICS_SCHEMA)):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{name} ({columns}) USING parquet")
    source = report_sql.replace(ANALYTICS, f"`{database}`.{ANALYTICS}")
    spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.{REPORTING_VIEW} AS {source}")


def describe_namespace(spark: SparkSession, database: str) -> DataFrame:
    """One row per column of the tables and the view: ``object_name``, ``column_name``, ``data_type``, ``rows``."""
    found = None
    for name in (RAW, ANALYTICS, REPORTING_VIEW):
        table = spark.table(f"`{database}`.{name}")
        columns = F.array(*(F.struct(F.lit(f.name).alias("c"), F.lit(f.dataType.simpleString().upper()).alias("t")) for f in table.schema))
        counted = table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("object_name"), F.explode(columns).alias("x"), "rows")
        part = counted.select("object_name", F.col("x.c").alias("column_name"), F.col("x.t").alias("data_type"), "rows")
        found = part if found is None else found.unionByName(part)
    return found
