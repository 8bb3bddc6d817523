"""Repairs from data that is already stored: real posting dates from the raw history, vectors from equal descriptions.

Both jobs rewrite only the dates that hold changed rows, and a second run
changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import cleaning
from ledgerlens.operators.keyed_update import keyed_update
from ledgerlens.plans.common import prepare_session
from ledgerlens.plans.enrichment import awaiting_vector
from ledgerlens.plans.loading import copy_analytics, sql_normalize_desc
from ledgerlens.schemas import EMBEDDING_DIM
from ledgerlens.sources.table_store import PartitionedTable, partition_filter
from ledgerlens.sources.tables import RAW, read_table

ID = "transaction_id"
DESC = "normalized_desc"
# Date forms of exports, outer white space removed, and how Spark reads them.
DATE_FORMS = {
    r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z": "d-M-yyyy",
    r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z": "d/M/yyyy",
    r"\A[0-9]{1,2} [A-Za-z]{3} [0-9]{4}\z": "d MMM yyyy",
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z": "yyyy-MM-dd",
}

REPAIR_POSTING_DATES_SQL = f"""
WITH texts AS (SELECT transaction_id, {sql_normalize_desc('posting_date')} AS t FROM raw_transactions),
dates AS (
  SELECT transaction_id, CAST(CASE
    WHEN regexp_full_match(t, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN try_strptime(t, '%d-%m-%Y')
    WHEN regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime(t, '%d/%m/%Y')
    WHEN regexp_full_match(t, '[0-9]{{1,2}} [A-Z]{{3}} [0-9]{{4}}') THEN try_strptime(t, '%d %b %Y')
    WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(t, '%Y-%m-%d') END AS DATE) AS d
  FROM texts),
offers AS (SELECT transaction_id, min(d) AS d FROM dates GROUP BY 1 HAVING count(DISTINCT d) = 1)
SELECT a.transaction_id,
       CASE WHEN posting_date = CAST(timezone('UTC', ingestion_timestamp) AS DATE) THEN coalesce(d, posting_date) ELSE posting_date END AS posting_date,
       normalized_desc, transaction_amount, predicted_category, confidence_score, user_feedback_cat, ingestion_timestamp, text_embedding
FROM transaction_analytics a LEFT JOIN offers o ON o.transaction_id = a.transaction_id
"""

REUSE_STORED_VECTORS_SQL = f"""
WITH best AS (
  SELECT normalized_desc, text_embedding AS v FROM transaction_analytics
  WHERE normalized_desc IS NOT NULL AND len(text_embedding) = {EMBEDDING_DIM}
    AND len(list_filter(text_embedding, lambda x: x IS NULL OR isnan(x))) = 0
    AND len(list_filter(text_embedding, lambda x: x <> 0)) > 0
  QUALIFY row_number() OVER (PARTITION BY normalized_desc ORDER BY ingestion_timestamp DESC NULLS LAST,
                             transaction_id DESC NULLS LAST, text_embedding DESC) = 1)
SELECT transaction_id, posting_date, a.normalized_desc, transaction_amount, predicted_category, confidence_score,
       user_feedback_cat, ingestion_timestamp,
       CASE WHEN coalesce(len(text_embedding), 0) = 0 THEN coalesce(v, text_embedding) ELSE text_embedding END AS text_embedding
FROM transaction_analytics a LEFT JOIN best b ON b.normalized_desc = a.normalized_desc
"""


# ---------------------------------------------------------------- posting dates


def written_date(text: Column | str) -> Column:
    """The calendar date that a text states in one of ``DATE_FORMS``; NULL for any other text."""
    bare = cleaning.strip_white_space(text)
    return F.coalesce(*(F.when(bare.rlike(shape), F.try_to_date(bare, form)) for shape, form in DATE_FORMS.items()))


def offered_dates(raw: DataFrame) -> DataFrame:
    """(id, offered): the date of each id whose raw rows state exactly one."""
    dates = raw.where(F.col(ID).isNotNull()).select(ID, written_date("posting_date").alias("date"))
    ranges = dates.groupBy(ID).agg(F.min("date").alias("offered"), F.max("date").alias("last"))
    return ranges.where(F.col("offered") == F.col("last")).select(ID, "offered")


def repair_dates(table: PartitionedTable, raw: DataFrame, interrupt_after_stage: bool = False) -> int:
    """Move rows booked on their run date to the date that the raw history states; return the number of dates rewritten.

    A row booked on the UTC date of its ingestion has the fallback of the load.
    Rows whose raw rows state no date, or several, stay.
    """
    table.recover()
    on_run_date = F.col("posting_date") == F.to_date("ingestion_timestamp")
    suspects = table.read().where(on_run_date).select(ID).distinct()
    offers = offered_dates(raw).join(suspects, ID).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        date = F.when(on_run_date, F.coalesce("offered", "posting_date")).otherwise(F.col("posting_date"))
        moved = table.read().where(on_run_date).select(ID, "posting_date", "ingestion_timestamp").join(offers, ID)
        moved = moved.where(F.col("offered") != F.col("posting_date"))
        # What comes back is one row per date.
        losing = {r["posting_date"]: r["count"] for r in moved.groupBy("posting_date").count().collect()}
        gaining = {r["offered"] for r in moved.select("offered").distinct().collect()}
        if not losing:
            return 0
        held = table.read().where(partition_filter("posting_date", list(losing))).groupBy("posting_date").count().collect()
        emptied = [r["posting_date"] for r in held if r["count"] == losing[r["posting_date"]] and r["posting_date"] not in gaining]
        dates = sorted(gaining | set(losing))
        contents = table.read().where(partition_filter("posting_date", dates)).join(offers, ID, "left").withColumn("posting_date", date)
        table.rewrite_partitions(contents, interrupt_after_stage, emptied)
        return len(dates)
    finally:
        offers.unpersist()


def repair_posting_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics after rows booked on their run date got the posting date that their raw rows state."""
    prepare_session(spark)
    table = copy_analytics(spark, tables_dir, "repair-dates")
    repair_dates(table, read_table(spark, tables_dir, RAW))
    return table.read()


# ---------------------------------------------------------------- vectors


def is_usable_vector(dim: int = EMBEDDING_DIM) -> Column:
    """A whole vector of numbers, not all of them 0 (zeros mark a failed embedding)."""
    vector = F.col("text_embedding")
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x))
    return F.coalesce((F.array_size(vector) == dim) & numbers & F.exists(vector, lambda x: x != 0), F.lit(False))


def known_vectors(analytics: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """(description, vector) of descriptions that have rows with and without a vector.

    The latest row counts, then the greatest id, then the greatest vector. The row is
    found without its vector; only vectors of the rows found are shuffled.
    """
    wanted = analytics.where(awaiting_vector()).select(DESC).distinct()
    usable = analytics.where(F.col(DESC).isNotNull() & is_usable_vector(dim))
    order = F.struct("ingestion_timestamp", ID)
    last = usable.select(DESC, order.alias("row")).join(wanted, DESC, "left_semi").groupBy(DESC).agg(F.max("row").alias("last"))
    rows = usable.select(F.col(DESC).alias("same"), order.alias("row"), "text_embedding")
    chosen = last.join(rows, F.expr(f"same = {DESC} AND row <=> last"))
    return chosen.groupBy(DESC).agg(F.max("text_embedding").alias("vector"))


def reuse_vectors(table: PartitionedTable, dim: int = EMBEDDING_DIM) -> int:
    """Give rows awaiting a vector the stored one of an equal description; return the number of dates rewritten."""
    table.recover()
    known = known_vectors(table.read(), dim)
    return keyed_update(table, known, [DESC], {"text_embedding": "vector"}, awaiting_vector(), filled={"text_embedding": dim})


def reuse_stored_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics after rows awaiting a vector took over those of equal descriptions."""
    prepare_session(spark)
    table = copy_analytics(spark, tables_dir, "reuse-vectors")
    reuse_vectors(table)
    return table.read()
