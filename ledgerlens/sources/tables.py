"""Read the project's Parquet tables from a folder holding ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW = "raw_transactions"
LANDING = "landing_rows"
ANALYTICS = "transaction_analytics"
STAGED_VECTORS = "staged_vectors"
MODEL_SCORES = "model_scores"
TAXONOMY = "taxonomy"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, read lazily so that filters and projections reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))
