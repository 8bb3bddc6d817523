"""Declared schemas of the tables the jobs read and write.

Nothing is inferred: every reader and writer goes through these.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw history: the six CSV columns, all kept as text exactly as exported.
RAW_COLUMNS = [
    "transaction_id",
    "posting_date",
    "txn_description",
    "amount_ccy",
    "currency_code",
    "category_label",
]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

AMOUNT_TYPE = T.DecimalType(38, 9)
VECTOR_TYPE = T.ArrayType(T.DoubleType(), True)

# Analytics: clean rows, enriched later by the embedding and scoring jobs.
ANALYTICS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("posting_date", T.DateType(), True),
        T.StructField("normalized_desc", T.StringType(), True),
        T.StructField("transaction_amount", AMOUNT_TYPE, True),
        T.StructField("predicted_category", T.StringType(), True),
        T.StructField("confidence_score", T.DoubleType(), True),
        T.StructField("user_feedback_cat", T.StringType(), True),
        T.StructField("ingestion_timestamp", T.TimestampType(), True),
        T.StructField("text_embedding", VECTOR_TYPE, True),
    ]
)
ANALYTICS_COLUMNS = [f.name for f in ANALYTICS_SCHEMA.fields]

# Columns that the analytics table declares NOT NULL.
REQUIRED_ANALYTICS_COLUMNS = [
    "transaction_id",
    "posting_date",
    "transaction_amount",
    "ingestion_timestamp",
]

# Embedder output waiting to be applied to analytics.
STAGED_VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("text_embedding", VECTOR_TYPE, True),
    ]
)

CLASS_PROB_TYPE = T.ArrayType(
    T.StructType([T.StructField("label", T.StringType(), True), T.StructField("prob", T.DoubleType(), True)])
)

# Reporting view: analytics without the load stamp and the vector, plus the
# final category and where it came from.
REPORT_COLUMNS = [
    "transaction_id",
    "posting_date",
    "normalized_desc",
    "transaction_amount",
    "user_feedback_cat",
    "predicted_category",
    "confidence_score",
    "final_category",
    "category_source",
]

# Landed CSV records, one row per record of an arrived file.
LANDING_COLUMNS = ["source_file", "row_no", "csv_text", "arrived_at"]

EMBEDDING_DIM = 768
