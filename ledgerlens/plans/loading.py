"""Load jobs: raw rows to clean analytics rows.

Each public function of ``(spark, tables_dir)`` reads the project's tables
from ``tables_dir`` and returns a DataFrame. Functions whose job writes keep
their tables in a fresh folder under the shared ``spark.checkpoint.dir``.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(DuckDB dialect), as an independent check of the Spark plans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.functions import cleaning
from ledgerlens.operators import incremental
from ledgerlens.plans.common import RUN_TS, prepare_session
from ledgerlens.schemas import ANALYTICS_SCHEMA, RAW_COLUMNS
from ledgerlens.sources import landing as landing_source
from ledgerlens.sources.raw_history import RawHistory
from ledgerlens.sources.table_store import PartitionedTable
from ledgerlens.sources.tables import ANALYTICS, LANDING, RAW, read_table

# --------------------------------------------------------------------------
# Reference SQL building blocks (DuckDB): the cleaning rules in plain SQL.
# White space is the Unicode White_Space set: \t..\r, U+0085 and category Z.
SQL_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
SQL_STRIP = "regexp_replace({x}, '^" + SQL_WS.replace("{", "{{").replace("}", "}}") + "+|" + SQL_WS.replace("{", "{{").replace("}", "}}") + "+$', '', 'g')"
SQL_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
SQL_DATE_SHAPE = "regexp_full_match({x}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')"
SQL_RUN_DATE = "DATE '2025-01-01'"
SQL_RUN_TS = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"


def sql_strip(x: str) -> str:
    return SQL_STRIP.format(x=x)


def sql_valid_amount(x: str) -> str:
    t = sql_strip(x)
    return f"(coalesce(regexp_full_match({t}, '{SQL_NUMBER}'), false) AND abs(TRY_CAST({t} AS DOUBLE)) < 1e29)"


def sql_amount(x: str, absolute: bool = True) -> str:
    t = sql_strip(x)
    v = f"TRY_CAST({t} AS DOUBLE)"
    if absolute:
        v = f"abs({v})"
    return f"CASE WHEN {sql_valid_amount(x)} THEN CAST({v} AS DECIMAL(38,9)) END"


def sql_normalize_desc(x: str) -> str:
    # DuckDB upper-cases ß to ẞ; full Unicode rules give SS.
    return f"upper(replace({sql_strip(x)}, 'ß', 'SS'))"


def sql_posting_date(x: str) -> str:
    return (
        f"CASE WHEN coalesce({SQL_DATE_SHAPE.format(x=x)}, false) "
        f"THEN CAST(strptime({x}, '%d-%m-%Y') AS DATE) ELSE {SQL_RUN_DATE} END"
    )


NEW_ROWS_SQL = """
SELECT r.transaction_id, r.posting_date, r.txn_description, r.amount_ccy, r.currency_code, r.category_label
FROM raw_transactions r
WHERE NOT EXISTS (SELECT 1 FROM transaction_analytics a WHERE a.transaction_id = r.transaction_id)
"""

NEW_TRANSACTIONS_SQL = NEW_ROWS_SQL

PARSE_POSTING_DATE_SQL = f"""
SELECT transaction_id, posting_date AS raw_posting_date, {sql_posting_date('posting_date')} AS posting_date
FROM ({NEW_ROWS_SQL}) n
"""

NORMALIZE_DESCRIPTION_SQL = f"""
SELECT transaction_id, txn_description, {sql_normalize_desc('txn_description')} AS normalized_desc
FROM ({NEW_ROWS_SQL}) n
"""

NORMALIZE_AMOUNT_SQL = f"""
SELECT transaction_id, amount_ccy,
       CASE WHEN {sql_valid_amount('amount_ccy')} THEN {sql_amount('amount_ccy')}
            ELSE error('bad amount') END AS transaction_amount
FROM ({NEW_ROWS_SQL}) n
"""


def _sql_clean(src: str) -> str:
    return f"""
SELECT CASE WHEN transaction_id IS NULL THEN error('NULL id') ELSE transaction_id END AS transaction_id,
       {sql_posting_date('posting_date')} AS posting_date,
       {sql_normalize_desc('txn_description')} AS normalized_desc,
       CASE WHEN {sql_valid_amount('amount_ccy')} THEN {sql_amount('amount_ccy')}
            ELSE error('bad amount') END AS transaction_amount,
       category_label AS user_feedback_cat,
       {SQL_RUN_TS} AS ingestion_timestamp
FROM ({src}) s
"""


CLEAN_TRANSACTIONS_SQL = _sql_clean(NEW_ROWS_SQL)

DEDUPE_BATCH_SQL = f"""
WITH n AS ({NEW_ROWS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY category_label IS NULL, category_label ASC NULLS LAST, posting_date ASC NULLS LAST,
             txn_description ASC NULLS LAST, amount_ccy ASC NULLS LAST, currency_code ASC NULLS LAST) AS rn
  FROM n WHERE transaction_id IS NOT NULL)
SELECT transaction_id, posting_date, txn_description, amount_ccy, currency_code, category_label
FROM ranked WHERE rn = 1
UNION ALL
SELECT transaction_id, posting_date, txn_description, amount_ccy, currency_code, category_label
FROM n WHERE transaction_id IS NULL
"""

# One row per required column, whether or not there are new rows.
REQUIRED_COLUMNS_CHECK_SQL = f"""
WITH n AS ({NEW_ROWS_SQL})
SELECT 'transaction_id' AS column_name, (SELECT count(*) FROM n WHERE transaction_id IS NULL) AS violations
UNION ALL SELECT 'posting_date', 0
UNION ALL SELECT 'transaction_amount', (SELECT count(*) FROM n WHERE amount_ccy IS NULL)
UNION ALL SELECT 'ingestion_timestamp', 0
"""

_ANALYTICS_SELECT = """transaction_id, posting_date, normalized_desc, transaction_amount, predicted_category,
       confidence_score, user_feedback_cat, ingestion_timestamp, text_embedding"""


def _sql_insert(src: str) -> str:
    return f"""
SELECT {_ANALYTICS_SELECT} FROM transaction_analytics
UNION ALL
SELECT transaction_id, posting_date, normalized_desc, transaction_amount,
       CAST(NULL AS VARCHAR), CAST(NULL AS DOUBLE), user_feedback_cat, ingestion_timestamp,
       CAST(NULL AS DOUBLE[])
FROM ({_sql_clean(src)}) c
"""


INCREMENTAL_INSERT_SQL = _sql_insert(NEW_ROWS_SQL)
ETL_LOAD_ANALYTICS_SQL = _sql_insert(DEDUPE_BATCH_SQL)
PARTITIONED_LAYOUT_SQL = f"""
SELECT posting_date, count(*) AS rows FROM ({ETL_LOAD_ANALYTICS_SQL}) t GROUP BY posting_date
"""


# --------------------------------------------------------------------------
# Library jobs


def analytics_store(spark: SparkSession, path: str) -> PartitionedTable:
    """The analytics table kept at ``path``, partitioned by posting_date."""
    return PartitionedTable(spark, path, ANALYTICS_SCHEMA)


def copy_analytics(spark: SparkSession, tables_dir: str, purpose: str) -> PartitionedTable:
    """A writable, date-partitioned copy of the given analytics table in a fresh folder."""
    table = analytics_store(spark, workspace.new_folder(spark, purpose) + "/transaction_analytics")
    table.create(read_table(spark, tables_dir, ANALYTICS))
    return table


def load_new_rows(
    raw: DataFrame,
    table: PartitionedTable,
    run_ts: dt.datetime = RUN_TS,
    dedupe: bool = True,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> bool:
    """Insert the raw rows whose id the table lacks; return whether anything was written.

    With ``dedupe`` each new id is inserted once (labelled row first), so a
    double load or a re-run never inserts an id twice. Every load rule is
    checked on the new rows before anything is written; the new rows are kept
    (memory, then disk) between the check and the write so that the anti-join
    runs once. ``enrich`` may fill the enrichment columns of the clean rows
    (vector, prediction) before they are appended.
    """
    table.recover()
    new = incremental.new_rows(raw, table.read())
    if dedupe:
        new = incremental.dedupe_by_id(new)
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if new.isEmpty():
            return False
        incremental.check_load_rules(new)
        rows = incremental.as_analytics_rows(incremental.clean_rows(new, run_ts))
        if enrich is not None:
            rows = enrich(rows)
        table.append(rows)
        return True
    finally:
        new.unpersist()


# --------------------------------------------------------------------------
# Queries of (spark, tables_dir)


def _raw_and_analytics(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare_session(spark)
    return read_table(spark, tables_dir, RAW), read_table(spark, tables_dir, ANALYTICS)


def new_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose id is not yet in analytics (the incremental anti-join)."""
    raw, analytics = _raw_and_analytics(spark, tables_dir)
    return incremental.new_rows(raw, analytics)


def dedupe_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New raw rows reduced to one per id, labelled rows first."""
    return incremental.dedupe_by_id(new_transactions(spark, tables_dir))


def parse_posting_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting date of each new raw row: dd-mm-yyyy, else the run date; impossible dates fail."""
    new = new_transactions(spark, tables_dir)
    return new.select(
        "transaction_id",
        F.col("posting_date").alias("raw_posting_date"),
        cleaning.parse_posting_date("posting_date", incremental.run_date_of(RUN_TS)).alias("posting_date"),
    )


def normalize_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchant description of each new raw row, trimmed and upper-cased."""
    new = new_transactions(spark, tables_dir)
    return new.select(
        "transaction_id", "txn_description", cleaning.normalize_description("txn_description").alias("normalized_desc")
    )


def normalize_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute DECIMAL(38,9) amount of each new raw row; a malformed amount fails."""
    new = new_transactions(spark, tables_dir)
    return new.select(
        "transaction_id", "amount_ccy", cleaning.normalize_amount("amount_ccy").alias("transaction_amount")
    )


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New raw rows in the analytics shape (without the enrichment columns)."""
    return incremental.clean_rows(new_transactions(spark, tables_dir), RUN_TS)


def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT NULL violations per required analytics column among the new raw rows."""
    return incremental.required_column_violations(new_transactions(spark, tables_dir))


def incremental_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics after appending every new raw row, cleaned, without deduplication."""
    raw, _ = _raw_and_analytics(spark, tables_dir)
    table = copy_analytics(spark, tables_dir, "incremental-insert")
    load_new_rows(raw, table, RUN_TS, dedupe=False)
    return table.read()


def etl_load_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics after the load job: new ids deduplicated, checked, cleaned and appended."""
    raw, _ = _raw_and_analytics(spark, tables_dir)
    table = copy_analytics(spark, tables_dir, "etl-load")
    load_new_rows(raw, table, RUN_TS, dedupe=True)
    return table.read()


def partitioned_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per posting-date partition after the load job, read back from storage.

    Counts come from the files of each date folder (the partition column is
    taken from the folder name, not from the rows).
    """
    raw, _ = _raw_and_analytics(spark, tables_dir)
    table = copy_analytics(spark, tables_dir, "partitioned-layout")
    load_new_rows(raw, table, RUN_TS, dedupe=True)
    return table.read().groupBy("posting_date").agg(F.count(F.lit(1)).alias("rows"))


def csv_load_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records of the landed CSV files, parsed with the fixed raw schema."""
    prepare_session(spark)
    parsed = landing_source.parse_records(read_table(spark, tables_dir, LANDING))
    return parsed.select("source_file", "row_no", *RAW_COLUMNS)


def copy_raw(spark: SparkSession, tables_dir: str, purpose: str) -> RawHistory:
    """A writable raw history in a fresh folder, holding the given raw table as its first load."""
    history = RawHistory(spark, workspace.new_folder(spark, purpose) + "/raw_transactions")
    history.write_load(read_table(spark, tables_dir, RAW), "initial")
    return history


def raw_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw history after appending every parsed landed record (repeats kept)."""
    prepare_session(spark)
    history = copy_raw(spark, tables_dir, "raw-append")
    parsed = landing_source.parse_records(read_table(spark, tables_dir, LANDING))
    # A malformed record fails the write job before it commits: nothing is appended.
    history.write_load(parsed, "landing")
    return history.read()
