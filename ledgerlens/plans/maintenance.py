"""Jobs that mend the analytics table: corrected labels, label spellings, new scores, a rebuild from the raw history.

The incremental jobs touch only new and pending rows. These jobs go back to rows
that are already stored. All of them can be run again: a second run changes
nothing, and one that stopped midway is finished by the next.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.functions import cleaning
from ledgerlens.functions.vectors import with_zero_fallback
from ledgerlens.operators import incremental
from ledgerlens.operators.classifier import TrainedModel
from ledgerlens.operators.keyed_update import keyed_update
from ledgerlens.operators.skew import salted_lookup_join
from ledgerlens.plans.audits import quarantine
from ledgerlens.plans.common import RUN_TS, prepare_session
from ledgerlens.plans.loading import SQL_DATE_SHAPE, copy_analytics, sql_amount, sql_normalize_desc, sql_valid_amount
from ledgerlens.plans.modeling import model_path, score_descriptions, train_and_store
from ledgerlens.schemas import ANALYTICS_COLUMNS, ANALYTICS_SCHEMA, EMBEDDING_DIM, RAW_COLUMNS
from ledgerlens.sources.landing import parse_records
from ledgerlens.sources.table_store import PartitionedTable, partition_filter, touched_partition_values
from ledgerlens.sources.table_versions import TableVersions
from ledgerlens.sources.tables import ANALYTICS, LANDING, RAW, TAXONOMY, read_table

ID = "transaction_id"
DESC = "normalized_desc"
LABEL = "user_feedback_cat"
ROWS_PER_STEP = 50_000_000

_FOLD = {column: sql_normalize_desc(column) for column in (LABEL, "predicted_category", "category")}

STANDARDIZE_LABELS_SQL = f"""
WITH one AS (SELECT {_FOLD['category']} AS name, min(category) AS category FROM taxonomy
             GROUP BY 1 HAVING count(DISTINCT category) = 1)
SELECT transaction_id, posting_date, normalized_desc, transaction_amount,
       CASE WHEN predicted_category <> '' THEN coalesce(p.category, predicted_category) ELSE predicted_category END AS predicted_category,
       confidence_score,
       CASE WHEN user_feedback_cat <> '' THEN coalesce(l.category, user_feedback_cat) ELSE user_feedback_cat END AS user_feedback_cat,
       ingestion_timestamp, text_embedding
FROM transaction_analytics a
LEFT JOIN one p ON p.name = {_FOLD['predicted_category']} LEFT JOIN one l ON l.name = {_FOLD[LABEL]}
"""

REBUILD_ANALYTICS_SQL = f"""
WITH valid AS (
  SELECT * FROM raw_transactions
  WHERE transaction_id IS NOT NULL AND {sql_valid_amount('amount_ccy')}
    AND NOT (coalesce({SQL_DATE_SHAPE.format(x='posting_date')}, false) AND try_strptime(posting_date, '%d-%m-%Y') IS NULL)),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY category_label IS NULL, category_label ASC NULLS LAST, posting_date ASC NULLS LAST,
             txn_description ASC NULLS LAST, amount_ccy ASC NULLS LAST, currency_code ASC NULLS LAST) AS rn
  FROM valid),
old AS (SELECT transaction_id, min(ingestion_timestamp) AS first_seen, min(user_feedback_cat) AS label
        FROM transaction_analytics GROUP BY transaction_id),
joined AS (
  SELECT r.*, o.label, coalesce(o.first_seen, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS seen
  FROM ranked r LEFT JOIN old o ON o.transaction_id = r.transaction_id WHERE rn = 1)
SELECT transaction_id,
       CASE WHEN coalesce({SQL_DATE_SHAPE.format(x='posting_date')}, false) THEN CAST(try_strptime(posting_date, '%d-%m-%Y') AS DATE)
            ELSE CAST(timezone('UTC', seen) AS DATE) END AS posting_date,
       {sql_normalize_desc('txn_description')} AS normalized_desc, {sql_amount('amount_ccy')} AS transaction_amount,
       CAST(NULL AS VARCHAR) AS predicted_category, CAST(NULL AS DOUBLE) AS confidence_score,
       coalesce(label, category_label) AS user_feedback_cat, seen AS ingestion_timestamp,
       CAST(NULL AS DOUBLE[]) AS text_embedding
FROM joined
"""


# ---------------------------------------------------------------- labels


def label_corrections(parsed: DataFrame) -> DataFrame:
    """(id, label): the last label that landed for each id; records without one correct nothing."""
    labelled = parsed.where(F.col(ID).isNotNull() & F.col("category_label").isNotNull())
    last = F.max(F.struct("arrived_at", "source_file", "row_no", "category_label"))["category_label"]
    return labelled.groupBy(ID).agg(last.alias("label"))


def correct_labels(table: PartitionedTable, corrections: DataFrame) -> int:
    """Set the corrected label on every stored row of its id; return the number of dates rewritten.

    Only ids whose stored label differs are updated, so a second run writes nothing.
    """
    table.recover()
    stored = table.read().select(ID, LABEL).distinct()
    changed = corrections.join(stored, ID).where(~F.col(LABEL).eqNullSafe(F.col("label"))).select(ID, "label").distinct()
    return keyed_update(table, changed, [ID], {LABEL: "label"})


def apply_label_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics after the labels of the landed files have been applied to transactions already stored."""
    prepare_session(spark)
    table = copy_analytics(spark, tables_dir, "label-corrections")
    correct_labels(table, label_corrections(parse_records(read_table(spark, tables_dir, LANDING))))
    return table.read()


def with_standard_labels(rows: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``rows`` with both category columns in the taxonomy's spelling where exactly one of its categories matches.

    Names match without regard to case and outer white space. Distinct spellings
    are few next to the rows, so they are mapped first and joined back.
    """
    names = taxonomy.select("category").distinct().groupBy(cleaning.normalize_description("category").alias("name"))
    one = names.agg(F.count(F.lit(1)).alias("n"), F.min("category").alias("standard")).where("n = 1").drop("n")
    for column in (LABEL, "predicted_category"):
        spellings = rows.where(F.col(column) != "").groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        mapped = spellings.withColumn("name", cleaning.normalize_description(column)).join(one, "name").select(column, "standard")
        joined = salted_lookup_join(rows, mapped, column, spellings, how="left", lookup_row_bytes=256)
        rows = joined.withColumn(column, F.coalesce("standard", column)).select(*rows.columns)
    return rows


def standardize_stored_labels(table: PartitionedTable, taxonomy: DataFrame) -> int:
    """Rewrite the dates that hold another spelling of a category; return their number."""
    table.recover()
    before = F.struct(LABEL, "predicted_category")
    marked = with_standard_labels(table.read().select("posting_date", LABEL, "predicted_category").withColumn("before", before), taxonomy)
    dates = touched_partition_values(marked.where(~before.eqNullSafe(F.col("before"))), "posting_date")
    if dates:
        table.rewrite_partitions(with_standard_labels(table.read().where(partition_filter("posting_date", dates)), taxonomy))
    return len(dates)


def standardize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics after its categories have been brought to the taxonomy's spelling."""
    prepare_session(spark)
    table = copy_analytics(spark, tables_dir, "standard-labels")
    standardize_stored_labels(table, read_table(spark, tables_dir, TAXONOMY))
    return table.read()


# ---------------------------------------------------------------- new vectors and scores


class Refresh:
    """New vectors and predictions for every described row, a number of dates at a time.

    Its folder beside the table holds one run: the scored descriptions, which
    stay as they are until the run is complete, and a marker per finished date.
    A run that stopped is therefore finished with the same scores, whatever
    model has been trained since.
    """

    def __init__(self, table: PartitionedTable):
        self.table, self.spark, self.root = table, table.spark, f"{table.path}__refreshes"

    def unfinished(self) -> str | None:
        """The folder of a run whose descriptions are all scored but whose dates are not all written."""
        for name in workspace.list_children(self.spark, self.root):
            run = f"{self.root}/{name}"
            if workspace.exists(self.spark, f"{run}/scores/_SUCCESS") and not workspace.exists(self.spark, f"{run}/complete"):
                return run
        return None

    def start(self, model: TrainedModel, version: str) -> str:
        """Score every description once and keep the results, with the version of the model."""
        run = f"{self.root}/{uuid.uuid4().hex}"
        descriptions = self.table.read().where(F.col(DESC).isNotNull()).select(DESC).distinct()
        scored = score_descriptions(model, descriptions).select(
            DESC,
            with_zero_fallback("text_embedding", EMBEDDING_DIM).alias("new_vector"),
            F.col("predicted").alias("new_category"),
            F.col("confidence").alias("new_confidence"),
        )
        workspace.write_text(self.spark, f"{run}/model_version", version)
        scored.write.parquet(f"{run}/scores")
        return run

    def finish(self, run: str, rows_per_step: int = ROWS_PER_STEP) -> int:
        """Write the dates that the run has not finished yet; return their number."""
        self.table.recover()
        scores = self.spark.read.parquet(f"{run}/scores")
        done = set(workspace.list_children(self.spark, f"{run}/dates"))
        described = self.table.read().where(F.col(DESC).isNotNull())
        sizes = described.groupBy("posting_date").agg(F.count(F.lit(1)).alias("rows")).collect()  # one row per date
        step, held, written = [], 0, 0
        for date, rows in sorted((r for r in sizes if str(r["posting_date"]) not in done), key=lambda r: str(r["posting_date"])):
            step.append(date)
            held += rows
            if held >= rows_per_step:
                written += self._write(run, scores, step)
                step, held = [], 0
        written += self._write(run, scores, step) if step else 0
        workspace.touch(self.spark, f"{run}/complete")
        return written

    def _write(self, run: str, scores: DataFrame, dates: list) -> int:
        rows = self.table.read().where(partition_filter("posting_date", dates))
        counts = rows.where(F.col(DESC).isNotNull()).groupBy(DESC).agg(F.count(F.lit(1)).alias("rows"))
        joined = salted_lookup_join(rows, scores, DESC, counts, how="left")
        new = {"text_embedding": "new_vector", "predicted_category": "new_category", "confidence_score": "new_confidence"}
        scored = F.col("new_vector").isNotNull()
        self.table.rewrite_partitions(
            joined.select(*(F.when(scored, F.col(new[c])).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in ANALYTICS_COLUMNS))
        )
        for date in dates:
            workspace.touch(self.spark, f"{run}/dates/{date}")
        return len(dates)


def refresh_table(table: PartitionedTable, path: str, rows_per_step: int = ROWS_PER_STEP) -> int:
    """Train and store a model at ``path``, then give every described row its vector, category and confidence.

    A failed training gate raises and leaves the table as it was. If an earlier
    refresh stopped midway, it is finished first, with its own scores, and no
    model is trained. Rows that arrived since then with new descriptions stay
    pending for the incremental jobs.
    """
    refresh = Refresh(table)
    run = refresh.unfinished()
    if run is None:
        table.recover()
        train_and_store(table.read(), path)
        run = refresh.start(TrainedModel.load(path), workspace.read_text(table.spark, f"{path}/training_fingerprint"))
    return refresh.finish(run, rows_per_step)


def refresh_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics after every described transaction got a new vector and the prediction of a newly trained model."""
    prepare_session(spark)
    table = copy_analytics(spark, tables_dir, "refresh")
    refresh_table(table, model_path(spark, "refresh"))
    return table.read()


# ---------------------------------------------------------------- rebuild


def rebuilt_rows(raw: DataFrame, analytics: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Analytics rows made anew from the valid raw rows, one per id.

    An id that was stored before keeps its first ingestion time and its human
    label; vectors and predictions are left to the later jobs.
    """
    valid = raw.select(*RAW_COLUMNS).where(F.size(cleaning.broken_rules()) == 0)
    stored = analytics.where(F.col(ID).isNotNull()).groupBy(ID).agg(F.min("ingestion_timestamp").alias("first_seen"), F.min(LABEL).alias("label"))
    seen = F.coalesce("first_seen", F.lit(run_ts).cast("timestamp"))
    clean = incremental.dedupe_by_id(valid).join(stored, ID, "left").select(
        ID,
        F.coalesce(cleaning.day_month_year("posting_date"), F.to_date(seen)).alias("posting_date"),
        cleaning.normalize_description("txn_description").alias(DESC),
        cleaning.normalize_amount("amount_ccy").alias("transaction_amount"),
        F.coalesce("label", "category_label").alias(LABEL),
        seen.alias("ingestion_timestamp"),
    )
    return incremental.as_analytics_rows(clean)


def rebuild(raw: DataFrame, versions: TableVersions, analytics: DataFrame, quarantine_path: str, run_ts: dt.datetime = RUN_TS) -> PartitionedTable:
    """Set bad raw rows aside, write the rebuilt table as a new version and make it current."""
    quarantine(raw, quarantine_path)
    return versions.replace(rebuilt_rows(raw, analytics, run_ts))


def rebuild_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analytics table rebuilt from the whole raw history, in place of the given one."""
    prepare_session(spark)
    folder = workspace.new_folder(spark, "rebuild")
    versions = TableVersions(spark, f"{folder}/transaction_analytics", ANALYTICS_SCHEMA)
    rebuild(read_table(spark, tables_dir, RAW), versions, read_table(spark, tables_dir, ANALYTICS), f"{folder}/quarantine")
    return versions.current().read()
