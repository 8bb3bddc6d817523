"""ledgerlens: bank and card transactions to labelled spending data, on Spark.

The package loads CSV exports of bank transactions, cleans them, keeps only
records it has not seen, embeds each merchant description, trains a
classifier on the human-labelled rows, scores the rest with a confidence and
publishes a reporting view in which a human label always beats a prediction.

Layout:

- ``schemas``     declared table schemas and column orders
- ``workspace``   where jobs keep tables, stages and models
- ``sources``     table readers, CSV parsing and the partitioned Parquet store
- ``functions``   column expressions (cleaning rules, categories, vectors)
- ``operators``   DataFrame -> DataFrame building blocks
- ``plans``       the jobs and reports, each a function of (spark, tables_dir)
- ``streaming``   file-arrival ingestion with Structured Streaming
"""

__all__ = ["schemas", "workspace"]
