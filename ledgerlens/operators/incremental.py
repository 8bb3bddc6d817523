"""Incremental load: find unseen raw rows, reduce them to one per id, clean them.

Every operator here is a DataFrame -> DataFrame function; none writes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import cleaning
from ledgerlens.schemas import AMOUNT_TYPE, ANALYTICS_COLUMNS, RAW_COLUMNS, VECTOR_TYPE

ID = "transaction_id"


def run_date_of(run_ts: dt.datetime) -> dt.date:
    """The UTC date of the run timestamp: the fallback posting date."""
    if run_ts.tzinfo is not None:
        run_ts = run_ts.astimezone(dt.timezone.utc)
    return run_ts.date()


def new_rows(raw: DataFrame, analytics: DataFrame) -> DataFrame:
    """Raw rows whose id is not in analytics (NULL ids are kept; repeats are kept).

    The analytics ids are reduced to distinct values first: the partial
    aggregate collapses a repeated (hot) id on the map side, and its hash
    partitioning on the id is reused by the anti-join, so the target side is
    shuffled once and never skews the join.
    """
    known = analytics.select(ID).where(F.col(ID).isNotNull()).distinct()
    return raw.select(*RAW_COLUMNS).join(known, on=ID, how="left_anti")


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]


def dedupe_by_id(rows: DataFrame, first: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL id; rows with a NULL id pass through unchanged.

    The kept row is the smallest by (label present first, then category_label,
    posting_date, txn_description, amount_ccy, currency_code), strings in
    code-point order, NULL after every value. Columns named in ``first`` are
    compared before these. It is found with ``min`` over a
    struct key inside a grouped aggregate, which Spark combines on the map side:
    an id repeated a million times costs one partial row per task, never a
    million-row group in one task.
    """
    order = ["category_label", "posting_date", "txn_description", "amount_ccy", "currency_code"]
    key = F.struct(
        *first,
        F.col("category_label").isNull().alias("unlabelled"),
        *[part for c in order for part in _nulls_last(c)],
    )
    best = (
        rows.where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(F.min(key).alias("best"))
        .select(ID, *[F.col("best")[c].alias(c) for c in order])
    )
    without_id = rows.where(F.col(ID).isNull()).select(*RAW_COLUMNS)
    return best.select(*RAW_COLUMNS).unionByName(without_id)


def required_column_violations(new: DataFrame) -> DataFrame:
    """Per required analytics column, the new rows that would break NOT NULL.

    The date falls back to the run date and the stamp is the run time, so those
    two columns never fail. One aggregate pass; four output rows.
    """
    counts = new.agg(
        F.count_if(F.col(ID).isNull()).alias("transaction_id"),
        F.lit(0).cast("bigint").alias("posting_date"),
        F.count_if(F.col("amount_ccy").isNull()).alias("transaction_amount"),
        F.lit(0).cast("bigint").alias("ingestion_timestamp"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("violations"))
                    for c in ["transaction_id", "posting_date", "transaction_amount", "ingestion_timestamp"]
                ]
            )
        ).alias("v")
    ).select("v.column_name", "v.violations")


def load_rule_violations(new: DataFrame) -> dict[str, int]:
    """Counts of new rows that the cleaning step would reject, by rule (one pass)."""
    row = new.agg(
        F.count_if(F.col(ID).isNull()).alias("missing_id"),
        F.count_if(~cleaning.is_valid_amount("amount_ccy")).alias("bad_amount"),
        F.count_if(
            cleaning.is_day_month_year("posting_date") & cleaning.day_month_year("posting_date").isNull()
        ).alias("bad_date"),
    ).first()
    return row.asDict()


class LoadRejected(ValueError):
    """The new rows break a load rule; nothing was written."""


def check_load_rules(new: DataFrame) -> None:
    """Fail before anything is written when a new row would break a load rule."""
    bad = {k: v for k, v in load_rule_violations(new).items() if v}
    if bad:
        raise LoadRejected(f"new rows break load rules: {bad}")


def clean_rows(new: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Clean projection: id kept, date/description/amount normalised, label renamed, stamped.

    A NULL id or amount, a bad amount or an impossible dd-mm-yyyy date fails the job.
    """
    run_date = run_date_of(run_ts)
    return new.select(
        cleaning.require_not_null(ID, ID).alias(ID),
        cleaning.parse_posting_date("posting_date", run_date).alias("posting_date"),
        cleaning.normalize_description("txn_description").alias("normalized_desc"),
        cleaning.normalize_amount("amount_ccy").alias("transaction_amount"),
        F.col("category_label").alias("user_feedback_cat"),
        F.lit(run_ts).cast("timestamp").alias("ingestion_timestamp"),
    )


def as_analytics_rows(clean: DataFrame) -> DataFrame:
    """Clean rows in analytics column order, enrichment columns NULL."""
    return clean.select(
        F.col(ID),
        F.col("posting_date"),
        F.col("normalized_desc"),
        F.col("transaction_amount").cast(AMOUNT_TYPE),
        F.lit(None).cast("string").alias("predicted_category"),
        F.lit(None).cast("double").alias("confidence_score"),
        F.col("user_feedback_cat"),
        F.col("ingestion_timestamp"),
        F.lit(None).cast(VECTOR_TYPE).alias("text_embedding"),
    ).select(*ANALYTICS_COLUMNS)
