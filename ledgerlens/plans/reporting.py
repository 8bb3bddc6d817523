"""The reporting view and the reports built on it.

The view is logical (a named temporary view over the analytics table), so
reading it after analytics changes shows the change. Every report is a single
aggregate plan: partial aggregation on the map side, one shuffle on the
grouping key, no Python.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.categories import PREDICTED, category_source, final_category
from ledgerlens.plans.common import prepare_session
from ledgerlens.schemas import REPORT_COLUMNS
from ledgerlens.sources import catalog
from ledgerlens.sources.tables import ANALYTICS, RAW, TAXONOMY, read_table, table_path

REPORTING_VIEW_NAME = "reporting_view_final"
REVIEW_THRESHOLD = 0.6
TOP_MERCHANTS = 20
QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]

REPORTING_VIEW_SQL = """
SELECT transaction_id, posting_date, normalized_desc, transaction_amount, user_feedback_cat,
       predicted_category, confidence_score,
       COALESCE(user_feedback_cat, predicted_category) AS final_category,
       CASE WHEN user_feedback_cat IS NOT NULL THEN 'Historical'
            WHEN predicted_category IS NOT NULL THEN 'Predicted'
            ELSE 'Uncategorized' END AS category_source
FROM transaction_analytics
"""

FINAL_CATEGORY_SQL = f"SELECT transaction_id, final_category FROM ({REPORTING_VIEW_SQL}) v"
CATEGORY_SOURCE_SQL = f"SELECT transaction_id, category_source FROM ({REPORTING_VIEW_SQL}) v"

REVIEW_FLAGS_SQL = f"""
SELECT transaction_id, final_category, category_source, confidence_score,
       coalesce(category_source = 'Predicted' AND confidence_score < {REVIEW_THRESHOLD}, false) AS needs_review
FROM ({REPORTING_VIEW_SQL}) v
"""

TAXONOMY_CHECK_SQL = f"""
SELECT v.final_category, count(*) AS rows,
       CASE WHEN v.final_category IS NULL THEN NULL
            ELSE v.final_category IN (SELECT category FROM taxonomy) END AS in_taxonomy
FROM ({REPORTING_VIEW_SQL}) v GROUP BY v.final_category
"""

CATEGORY_SOURCE_SUMMARY_SQL = f"""
SELECT category_source, count(*) AS rows, CAST(sum(transaction_amount) AS DECIMAL(38,9)) AS amount_total
FROM ({REPORTING_VIEW_SQL}) v GROUP BY category_source
"""

MONTHLY_CATEGORY_SPEND_SQL = f"""
SELECT CAST(date_trunc('month', posting_date) AS DATE) AS month, final_category, count(*) AS rows,
       CAST(sum(transaction_amount) AS DECIMAL(38,9)) AS amount_total,
       count_if(category_source = 'Predicted') AS predicted_rows
FROM ({REPORTING_VIEW_SQL}) v GROUP BY 1, 2
"""

TOP_MERCHANTS_BY_SPEND_SQL = f"""
WITH v AS (SELECT * FROM ({REPORTING_VIEW_SQL}) r WHERE normalized_desc IS NOT NULL AND normalized_desc <> ''),
totals AS (
  SELECT normalized_desc, count(*) AS rows, CAST(sum(transaction_amount) AS DECIMAL(38,9)) AS amount_total
  FROM v GROUP BY normalized_desc),
cats AS (
  SELECT normalized_desc, final_category,
         row_number() OVER (PARTITION BY normalized_desc ORDER BY count(*) DESC, final_category) AS rn
  FROM v WHERE final_category IS NOT NULL GROUP BY normalized_desc, final_category),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY amount_total DESC, normalized_desc) AS INTEGER) AS rank, *
  FROM totals)
SELECT r.rank, r.normalized_desc, r.rows, r.amount_total, c.final_category AS top_category
FROM ranked r LEFT JOIN cats c ON c.normalized_desc = r.normalized_desc AND c.rn = 1
WHERE r.rank <= {TOP_MERCHANTS}
"""

LOW_CONFIDENCE_BY_CATEGORY_SQL = f"""
SELECT predicted_category, count(*) AS rows,
       count(*) FILTER (WHERE confidence_score < {REVIEW_THRESHOLD}) AS flagged,
       avg(confidence_score) AS mean_confidence
FROM ({REPORTING_VIEW_SQL}) v WHERE category_source = 'Predicted' GROUP BY predicted_category
"""

MERCHANT_CONFIDENCE_SQL = f"""
SELECT normalized_desc, count(*) AS predicted_rows, avg(confidence_score) AS mean_confidence,
       min(confidence_score) AS min_confidence,
       count(*) FILTER (WHERE confidence_score < {REVIEW_THRESHOLD}) AS flagged_rows,
       count(DISTINCT predicted_category) AS predicted_categories
FROM ({REPORTING_VIEW_SQL}) v
WHERE category_source = 'Predicted' AND normalized_desc IS NOT NULL
GROUP BY normalized_desc
"""

STALE_PREDICTIONS_SQL = """
SELECT transaction_id, user_feedback_cat, predicted_category, confidence_score
FROM transaction_analytics
WHERE user_feedback_cat IS NOT NULL AND predicted_category IS NOT NULL AND predicted_category <> ''
  AND user_feedback_cat <> predicted_category
"""


def _analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, ANALYTICS)


def report_rows(analytics: DataFrame) -> DataFrame:
    """The nine reporting columns over analytics rows."""
    return analytics.select(
        "transaction_id",
        "posting_date",
        "normalized_desc",
        "transaction_amount",
        "user_feedback_cat",
        "predicted_category",
        "confidence_score",
        final_category().alias("final_category"),
        category_source().alias("category_source"),
    )


def publish_view(spark: SparkSession, analytics_path: str, name: str = REPORTING_VIEW_NAME) -> DataFrame:
    """Create or replace the named reporting view over the analytics table stored at a path, and return it.

    The view is kept as SQL text, so every read finds the table's present files.
    """
    source = f"parquet.`{analytics_path}`"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {REPORTING_VIEW_SQL.replace('transaction_analytics', source)}")
    return spark.table(name)


def review_rows(report: DataFrame, threshold: float) -> DataFrame:
    """Report rows with ``needs_review``: a prediction whose confidence is below ``threshold``."""
    flag = (F.col("category_source") == PREDICTED) & (F.col("confidence_score") < F.lit(threshold))
    return report.withColumn("needs_review", F.coalesce(flag, F.lit(False)))


def final_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final category of each analytics row: the label when present, else the prediction."""
    return report_rows(_analytics(spark, tables_dir)).select("transaction_id", "final_category")


def category_source_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each analytics row's category comes from."""
    return report_rows(_analytics(spark, tables_dir)).select("transaction_id", "category_source")


def reporting_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published nine-column reporting view."""
    prepare_session(spark)
    return publish_view(spark, table_path(tables_dir, ANALYTICS)).select(*REPORT_COLUMNS)


def setup_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set up a new namespace, insert the given rows, set it up again and describe what it holds."""
    prepare_session(spark)
    database = f"ledger_{uuid.uuid4().hex[:12]}"
    catalog.setup_namespace(spark, database, REPORTING_VIEW_SQL)
    for name in (RAW, ANALYTICS):
        target = spark.table(f"`{database}`.{name}")
        read_table(spark, tables_dir, name).select(*target.columns).write.insertInto(f"`{database}`.{name}")
    catalog.setup_namespace(spark, database, REPORTING_VIEW_SQL)
    return catalog.describe_namespace(spark, database)


def review_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted categories below the review threshold, flagged for a human."""
    flagged = review_rows(report_rows(_analytics(spark, tables_dir)), REVIEW_THRESHOLD)
    return flagged.select("transaction_id", "final_category", "category_source", "confidence_score", "needs_review")


def taxonomy_membership(report: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Rows per final category and whether the category is in the taxonomy.

    The report is aggregated first (map-side combined), so the join sees one
    row per distinct category on each side; no side is broadcast blindly.
    """
    counts = report.groupBy("final_category").agg(F.count(F.lit(1)).alias("rows"))
    known = taxonomy.select(F.col("category").alias("final_category")).distinct().withColumn("known", F.lit(True))
    return counts.join(known, on="final_category", how="left").select(
        "final_category",
        "rows",
        F.when(F.col("final_category").isNotNull(), F.coalesce(F.col("known"), F.lit(False))).alias("in_taxonomy"),
    )


def taxonomy_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final categories checked against the taxonomy table."""
    report = report_rows(_analytics(spark, tables_dir))
    return taxonomy_membership(report, read_table(spark, tables_dir, TAXONOMY))


def category_source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and money per category source: the headline coverage figure."""
    report = report_rows(_analytics(spark, tables_dir))
    return report.groupBy("category_source").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("transaction_amount").cast("decimal(38,9)").alias("amount_total")
    )


def monthly_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spending per calendar month and final category."""
    report = report_rows(_analytics(spark, tables_dir))
    return report.groupBy(F.trunc("posting_date", "month").alias("month"), "final_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("transaction_amount").cast("decimal(38,9)").alias("amount_total"),
        F.count_if(F.col("category_source") == PREDICTED).alias("predicted_rows"),
    )


def top_merchants(report: DataFrame, k: int) -> DataFrame:
    """The ``k`` descriptions with the most money, with their dominant final category.

    Two aggregates on the description (the hot descriptor is combined on the
    map side), then a top-k that keeps only k rows per task before the final
    merge. The dominant category is the minimum of (-rows, category): most
    rows first, ties to the smallest category.
    """
    rows = report.where(F.col("normalized_desc").isNotNull() & (F.col("normalized_desc") != ""))
    per_cat = (
        rows.where(F.col("final_category").isNotNull())
        .groupBy("normalized_desc", "final_category")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("normalized_desc")
        .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("final_category").alias("cat"))).alias("best"))
        .select("normalized_desc", F.col("best.cat").alias("top_category"))
    )
    totals = rows.groupBy("normalized_desc").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("transaction_amount").cast("decimal(38,9)").alias("amount_total")
    )
    top = totals.orderBy(F.col("amount_total").desc(), F.col("normalized_desc").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("amount_total").desc(), F.col("normalized_desc"))).cast("int")
    )
    return ranked.join(per_cat, on="normalized_desc", how="left").select(
        "rank", "normalized_desc", "rows", "amount_total", "top_category"
    )


def top_merchants_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 merchant descriptions with the most money and their dominant category."""
    return top_merchants(report_rows(_analytics(spark, tables_dir)), TOP_MERCHANTS)


def low_confidence_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per predicted category: predictions below the review threshold and the mean confidence."""
    report = report_rows(_analytics(spark, tables_dir)).where(F.col("category_source") == PREDICTED)
    return report.groupBy("predicted_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("confidence_score") < F.lit(REVIEW_THRESHOLD)).alias("flagged"),
        F.avg("confidence_score").alias("mean_confidence"),
    )


def stale_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows whose stored prediction disagrees with the label."""
    a = _analytics(spark, tables_dir)
    return a.where(
        F.col("user_feedback_cat").isNotNull()
        & (F.coalesce(F.col("predicted_category"), F.lit("")) != "")
        & (F.col("user_feedback_cat") != F.col("predicted_category"))
    ).select("transaction_id", "user_feedback_cat", "predicted_category", "confidence_score")


def approx_confidence_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the stored confidence scores (rank error at most n/10000).

    ``percentile_approx`` keeps a bounded sketch per task and merges sketches,
    so the cost does not grow with a repeated score.
    """
    a = _analytics(spark, tables_dir).where(F.col("confidence_score").isNotNull())
    qs = a.agg(F.percentile_approx("confidence_score", QUANTILES, 10000).alias("values"))
    return qs.where(F.col("values").isNotNull()).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("values").alias("value")))
        .alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_distinct_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct descriptions per posting month (HyperLogLog++, 1% relative error)."""
    a = _analytics(spark, tables_dir).where(F.col("normalized_desc").isNotNull())
    return a.groupBy(F.trunc("posting_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("normalized_desc", 0.01).cast("double").alias("distinct_estimate"),
    )


def merchant_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merchant description with predictions: how sure the model is, to target human review.

    Rows of the reporting view whose category comes from a prediction,
    grouped by normalised description (map-side combined, so the hot
    descriptor costs one partial row per task): predicted rows, mean and
    lowest confidence, rows below the review threshold, and how many
    different categories the model gave the same description.
    """
    report = report_rows(_analytics(spark, tables_dir)).where(
        (F.col("category_source") == PREDICTED) & F.col("normalized_desc").isNotNull()
    )
    return report.groupBy("normalized_desc").agg(
        F.count(F.lit(1)).alias("predicted_rows"),
        F.avg("confidence_score").alias("mean_confidence"),
        F.min("confidence_score").alias("min_confidence"),
        F.count_if(F.col("confidence_score") < F.lit(REVIEW_THRESHOLD)).alias("flagged_rows"),
        F.count_distinct("predicted_category").alias("predicted_categories"),
    )
