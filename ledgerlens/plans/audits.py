"""Data-quality audits of the raw history, the landed files and the analytics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.functions import cleaning, vectors
from ledgerlens.functions.categories import has_prediction
from ledgerlens.operators import incremental
from ledgerlens.plans.common import prepare_session
from ledgerlens.plans.loading import (
    NEW_ROWS_SQL,
    SQL_DATE_SHAPE,
    sql_amount,
    sql_normalize_desc,
    sql_strip,
    sql_valid_amount,
)
from ledgerlens.schemas import RAW_COLUMNS
from ledgerlens.sources import landing as landing_source
from ledgerlens.sources.tables import ANALYTICS, LANDING, RAW, STAGED_VECTORS, read_table

LATE_LAG_DAYS = 14

_PADDED_SHAPE = r"^[\t\n\x0B\f\r\x{85}\p{Z}]*[0-9]{2}-[0-9]{2}-[0-9]{4}[\t\n\x0B\f\r\x{85}\p{Z}]*$"

DATE_FALLBACK_SUMMARY_SQL = f"""
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN posting_date IS NULL THEN 'null_date'
              WHEN {SQL_DATE_SHAPE.format(x='posting_date')} THEN 'parsed'
              WHEN {sql_strip('posting_date')} = '' THEN 'empty'
              WHEN regexp_full_match(posting_date, '{_PADDED_SHAPE}') THEN 'padded'
              ELSE 'other_shape' END AS reason
  FROM ({NEW_ROWS_SQL}) n) t
GROUP BY reason
"""

CURRENCY_MIX_SQL = f"""
SELECT currency_code, count(*) AS rows, count_if({sql_valid_amount('amount_ccy')}) AS valid_rows,
       count(*) - count_if({sql_valid_amount('amount_ccy')}) AS bad_rows,
       CAST(sum({sql_amount('amount_ccy')}) AS DECIMAL(38,9)) AS amount_total
FROM raw_transactions GROUP BY currency_code
"""

AMOUNT_SIGN_SUMMARY_SQL = f"""
SELECT category_label, count_if(v < 0) AS negative_rows, count_if(v >= 0) AS other_rows,
       CAST(sum(s) AS DECIMAL(38,9)) AS signed_total, CAST(sum(a) AS DECIMAL(38,9)) AS absolute_total
FROM (SELECT category_label, TRY_CAST({sql_strip('amount_ccy')} AS DOUBLE) AS v,
             {sql_amount('amount_ccy', absolute=False)} AS s, {sql_amount('amount_ccy')} AS a
      FROM raw_transactions WHERE {sql_valid_amount('amount_ccy')}) t
GROUP BY category_label
"""

DESCRIPTION_VARIANTS_SQL = f"""
SELECT {sql_normalize_desc('txn_description')} AS normalized_desc, count(*) AS rows,
       count(DISTINCT txn_description) AS variants
FROM raw_transactions WHERE txn_description IS NOT NULL GROUP BY 1
"""

VALIDATE_RAW_ROWS_SQL = f"""
SELECT transaction_id, posting_date, amount_ccy, 'missing_id' AS reason FROM raw_transactions
WHERE transaction_id IS NULL
UNION ALL
SELECT transaction_id, posting_date, amount_ccy, 'bad_amount' FROM raw_transactions
WHERE NOT {sql_valid_amount('amount_ccy')}
UNION ALL
SELECT transaction_id, posting_date, amount_ccy, 'bad_date' FROM raw_transactions
WHERE coalesce({SQL_DATE_SHAPE.format(x='posting_date')}, false)
  AND try_strptime(posting_date, '%d-%m-%Y') IS NULL
"""

DUPLICATE_LOAD_AUDIT_SQL = """
SELECT transaction_id, count(*) AS row_count,
       count(DISTINCT (posting_date, txn_description, amount_ccy, currency_code, category_label)) AS versions,
       count(DISTINCT coalesce('v:' || category_label, 'null')) AS label_versions
FROM raw_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) >= 2
"""

RESENT_LABEL_CORRECTIONS_SQL = """
SELECT r.transaction_id, a.stored_label, r.resent_label, r.n AS resent_rows
FROM (SELECT transaction_id, category_label AS resent_label, count(*) AS n FROM raw_transactions
      GROUP BY 1, 2) r
JOIN (SELECT DISTINCT transaction_id, user_feedback_cat AS stored_label FROM transaction_analytics) a
  ON r.transaction_id = a.transaction_id
WHERE r.resent_label IS DISTINCT FROM a.stored_label
"""

DISTINCT_PENDING_DESCRIPTIONS_SQL = """
SELECT normalized_desc, count(*) AS pending_rows FROM transaction_analytics
WHERE normalized_desc IS NOT NULL AND coalesce(len(text_embedding), 0) = 0
GROUP BY normalized_desc
"""

ROW_STATE_BACKLOG_SQL = """
SELECT state, count(*) AS rows,
       count_if(coalesce(len(text_embedding), 0) > 0 AND list_bool_and(list_transform(text_embedding, lambda x: x = 0.0)))
         AS zero_vector_rows,
       count_if(user_feedback_cat IS NOT NULL) AS labelled_rows
FROM (SELECT *, CASE WHEN normalized_desc IS NULL THEN 'no_description'
                     WHEN coalesce(len(text_embedding), 0) = 0 THEN 'cleaned'
                     WHEN coalesce(predicted_category, '') = '' THEN 'embedded'
                     ELSE 'scored' END AS state
      FROM transaction_analytics) t
GROUP BY state
"""

EMBEDDING_LENGTH_AUDIT_SQL = """
SELECT table_name, vector_length, count(*) AS rows,
       count(*) FILTER (WHERE vector_length > 0 AND list_bool_and(list_transform(v, lambda x: x = 0.0))) AS zero_rows
FROM (SELECT 'transaction_analytics' AS table_name, CAST(len(text_embedding) AS INTEGER) AS vector_length,
             text_embedding AS v FROM transaction_analytics
      UNION ALL
      SELECT 'staged_vectors', CAST(len(text_embedding) AS INTEGER), text_embedding FROM staged_vectors) t
GROUP BY table_name, vector_length
"""

INGESTION_BY_RUN_SQL = """
SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS ingestion_date, count(*) AS rows,
       count_if(user_feedback_cat IS NOT NULL) AS labelled_rows,
       count_if(coalesce(len(text_embedding), 0) > 0) AS vector_rows,
       count_if(coalesce(predicted_category, '') <> '') AS predicted_rows,
       count_if(normalized_desc IS NULL) AS null_description_rows
FROM transaction_analytics GROUP BY 1
"""

LABEL_CONFLICTS_SQL = """
WITH l AS (SELECT normalized_desc, user_feedback_cat, count(*) AS n FROM transaction_analytics
           WHERE normalized_desc IS NOT NULL AND user_feedback_cat IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY normalized_desc ORDER BY n DESC, user_feedback_cat) AS rn,
             sum(n) OVER (PARTITION BY normalized_desc) AS total,
             count(*) OVER (PARTITION BY normalized_desc) AS labels
      FROM l)
SELECT normalized_desc, total AS rows, labels, user_feedback_cat AS top_label, n / total AS top_share
FROM r WHERE rn = 1 AND labels >= 2
"""


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, RAW)


def _analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, ANALYTICS)


def date_fallback_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New raw rows per posting-date outcome: parsed or the reason it falls back to the run date."""
    new = incremental.new_rows(_raw(spark, tables_dir), read_table(spark, tables_dir, ANALYTICS))
    return new.groupBy(cleaning.date_fallback_reason("posting_date").alias("reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def currency_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and money per currency code, since the cleaned amount drops the currency."""
    raw = _raw(spark, tables_dir).select(
        "currency_code",
        cleaning.is_valid_amount("amount_ccy").alias("valid"),
        cleaning.amount_decimal("amount_ccy", absolute=True).alias("amount"),
    )
    return raw.groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("valid").alias("valid_rows"),
        (F.count(F.lit(1)) - F.count_if("valid")).alias("bad_rows"),
        F.sum("amount").cast("decimal(38,9)").alias("amount_total"),
    )


def amount_sign_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw label: charges against credits, and the signed against the absolute total."""
    raw = _raw(spark, tables_dir).where(cleaning.is_valid_amount("amount_ccy"))
    signed = cleaning.amount_decimal("amount_ccy", absolute=False)
    rows = raw.select(
        "category_label",
        (cleaning.signed_amount("amount_ccy") < 0).alias("negative"),
        signed.alias("signed"),
        cleaning.amount_decimal("amount_ccy", absolute=True).alias("absolute"),
    )
    return rows.groupBy("category_label").agg(
        F.count_if("negative").alias("negative_rows"),
        F.count_if(~F.col("negative")).alias("other_rows"),
        F.sum("signed").cast("decimal(38,9)").alias("signed_total"),
        F.sum("absolute").cast("decimal(38,9)").alias("absolute_total"),
    )


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw spellings collapse into each normalised description.

    Distinct (normalised, raw) pairs are found first (map-side combined), so
    the hot descriptor contributes one row per task, not one per occurrence.
    """
    raw = _raw(spark, tables_dir).where(F.col("txn_description").isNotNull())
    pairs = raw.groupBy(
        cleaning.normalize_description("txn_description").alias("normalized_desc"), "txn_description"
    ).agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("normalized_desc").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants")
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """One row per raw row and broken load rule (missing_id, bad_amount, bad_date)."""
    return raw.select("transaction_id", "posting_date", "amount_ccy", F.explode(cleaning.broken_rules()).alias("reason"))


def quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Write the rejected rows with their reason as a table at the new folder ``path`` and return what it holds."""
    rejected_rows(raw).write.parquet(path)
    return raw.sparkSession.read.parquet(path)


def validate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table: every raw row the cleaning step would reject, with the reason."""
    return quarantine(_raw(spark, tables_dir), workspace.new_folder(spark, "quarantine"))


def duplicate_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids loaded more than once, with how many distinct versions and labels they carry.

    Exact repeats are collapsed first (map-side), so an id loaded a million
    times costs one row per distinct version in the final aggregate.
    """
    raw = _raw(spark, tables_dir).where(F.col("transaction_id").isNotNull())
    versions = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy("transaction_id").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.coalesce(F.concat(F.lit("v:"), F.col("category_label")), F.lit("null"))).alias(
            "label_versions"
        ),
    ).where(F.col("row_count") >= 2)


def resent_label_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that resend a processed id with a different label (the load drops them).

    Both sides are reduced to distinct (id, label) before the join (raw rows
    counted), so neither a repeated id nor a repeated raw row multiplies it.
    """
    raw = _raw(spark, tables_dir).where(F.col("transaction_id").isNotNull())
    resent = raw.groupBy("transaction_id", F.col("category_label").alias("resent_label")).agg(
        F.count(F.lit(1)).alias("raw_n")
    )
    stored = (
        read_table(spark, tables_dir, ANALYTICS)
        .where(F.col("transaction_id").isNotNull())
        .select("transaction_id", F.col("user_feedback_cat").alias("stored_label"))
        .distinct()
    )
    pairs = resent.join(stored, on="transaction_id").where(~F.col("resent_label").eqNullSafe(F.col("stored_label")))
    return pairs.select("transaction_id", "stored_label", "resent_label", F.col("raw_n").alias("resent_rows"))


def late_arrivals(parsed: DataFrame, lag_days: int) -> DataFrame:
    """Landed records whose dd-mm-yyyy posting date is more than ``lag_days`` before arrival."""
    posted = cleaning.day_month_year("posting_date")
    arrival = F.to_date(F.col("arrived_at"))
    rows = parsed.select("source_file", "row_no", "transaction_id", posted.alias("posting_date"), "arrived_at")
    return rows.where(F.col("posting_date") < F.date_sub(arrival, lag_days)).withColumn(
        "days_late", F.datediff(arrival, F.col("posting_date")).cast("int")
    )


def late_arriving_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records posted more than 14 days before their file arrived."""
    prepare_session(spark)
    parsed = landing_source.parse_records(read_table(spark, tables_dir, LANDING))
    return late_arrivals(parsed, LATE_LAG_DAYS)


def file_summary(parsed: DataFrame, raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Per landed file: data records, distinct ids and ids already in the raw history."""
    files = landing.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"), F.count_if(F.col("row_no") > 1).alias("data_rows")
    )
    ids = parsed.where(F.col("transaction_id").isNotNull()).select("source_file", "transaction_id").distinct()
    known = raw.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    flagged = ids.join(known.withColumn("known", F.lit(True)), on="transaction_id", how="left")
    per_file = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("distinct_ids"), F.count_if(F.col("known").isNotNull()).alias("known_ids")
    )
    return files.join(per_file, on="source_file", how="left").select(
        "source_file",
        "arrived_at",
        "data_rows",
        F.coalesce(F.col("distinct_ids"), F.lit(0)).alias("distinct_ids"),
        F.coalesce(F.col("known_ids"), F.lit(0)).alias("known_ids"),
    )


def landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: records, distinct ids and ids already in the raw history."""
    prepare_session(spark)
    landing = read_table(spark, tables_dir, LANDING)
    parsed = landing_source.parse_records(landing)
    return file_summary(parsed, read_table(spark, tables_dir, RAW), landing)


def distinct_pending_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each description awaiting a vector once, with the rows that share it."""
    a = _analytics(spark, tables_dir).where(F.col("normalized_desc").isNotNull() & ~vectors.has_vector())
    return a.groupBy("normalized_desc").agg(F.count(F.lit(1)).alias("pending_rows"))


def row_state(analytics: DataFrame) -> DataFrame:
    """Processing state of each row: no_description, cleaned, embedded or scored."""
    return analytics.withColumn(
        "state",
        F.when(F.col("normalized_desc").isNull(), F.lit("no_description"))
        .when(~vectors.has_vector(), F.lit("cleaned"))
        .when(~has_prediction(), F.lit("embedded"))
        .otherwise(F.lit("scored")),
    )


def row_state_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics rows per processing state: the embedding and scoring backlog."""
    a = row_state(_analytics(spark, tables_dir))
    return a.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(vectors.is_zero_vector()).alias("zero_vector_rows"),
        F.count_if(F.col("user_feedback_cat").isNotNull()).alias("labelled_rows"),
    )


def _length_audit(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(F.lit(name).alias("table_name"), vectors.vector_length().cast("int").alias("vector_length")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(vectors.is_zero_vector()).alias("zero_rows")
    )


def embedding_length_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector lengths and zero-vector fallbacks in analytics and in the stage."""
    prepare_session(spark)
    return _length_audit(read_table(spark, tables_dir, ANALYTICS), "transaction_analytics").unionByName(
        _length_audit(read_table(spark, tables_dir, STAGED_VECTORS), "staged_vectors")
    )


def ingestion_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows inserted per ingestion day, with label, vector and prediction coverage."""
    a = _analytics(spark, tables_dir)
    return a.groupBy(F.to_date("ingestion_timestamp").alias("ingestion_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_feedback_cat").isNotNull()).alias("labelled_rows"),
        F.count_if(vectors.has_vector()).alias("vector_rows"),
        F.count_if(has_prediction()).alias("predicted_rows"),
        F.count_if(F.col("normalized_desc").isNull()).alias("null_description_rows"),
    )


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions whose labelled rows carry more than one label (label noise)."""
    a = _analytics(spark, tables_dir).where(
        F.col("normalized_desc").isNotNull() & F.col("user_feedback_cat").isNotNull()
    )
    per_label = a.groupBy("normalized_desc", "user_feedback_cat").agg(F.count(F.lit(1)).alias("n"))
    per_desc = per_label.groupBy("normalized_desc").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("labels"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("user_feedback_cat").alias("label"))).alias("best"),
    )
    return per_desc.where(F.col("labels") >= 2).select(
        "normalized_desc",
        "rows",
        "labels",
        F.col("best.label").alias("top_label"),
        (-F.col("best.neg_n") / F.col("rows")).alias("top_share"),
    )
