"""Enrichment jobs: vectors for rows awaiting one, predictions merged back.

Rows move through states marked only by NULLs: cleaned (no vector), embedded
(vector, no prediction), scored. Each job selects the rows still missing its
output, so a re-run touches only pending rows.

Vector stages: the job writes (id, description, vector) to a typed stage
folder next to the table, applies it with a keyed update, and removes it
after success. A committed stage left by a stopped run is replayed by the
next run before anything else.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.functions import vectors
from ledgerlens.functions.categories import has_prediction
from ledgerlens.operators.embedding import DescriptionVectors, embed_rows
from ledgerlens.operators.external_embedding import embed_with_service, local_trigram_service
from ledgerlens.operators.keyed_update import assert_unique_keys, keyed_update
from ledgerlens.operators.skew import salted_lookup_join
from ledgerlens.plans.common import prepare_session
from ledgerlens.plans.loading import copy_analytics
from ledgerlens.schemas import EMBEDDING_DIM
from ledgerlens.sources.table_store import COMPRESSION, PartitionedTable, StageInterrupted
from ledgerlens.sources.tables import ANALYTICS, MODEL_SCORES, STAGED_VECTORS, read_table

ID = "transaction_id"
DESC = "normalized_desc"
MIN_TRAINING_ROWS = 500

PENDING_EMBEDDINGS_SQL = """
SELECT transaction_id, normalized_desc FROM transaction_analytics
WHERE normalized_desc IS NOT NULL AND coalesce(len(text_embedding), 0) = 0
"""

TRAINING_SET_SQL = """
SELECT transaction_id, text_embedding, user_feedback_cat FROM transaction_analytics
WHERE user_feedback_cat IS NOT NULL AND coalesce(len(text_embedding), 0) > 0
"""

PENDING_PREDICTIONS_SQL = """
SELECT transaction_id, text_embedding FROM transaction_analytics
WHERE coalesce(predicted_category, '') = '' AND coalesce(len(text_embedding), 0) > 0
"""

TRAINING_GATE_SQL = f"""
SELECT count(*) AS qualifying_rows, CAST({MIN_TRAINING_ROWS} AS BIGINT) AS min_rows,
       count(*) >= {MIN_TRAINING_ROWS} AS passed
FROM transaction_analytics
WHERE user_feedback_cat IS NOT NULL AND coalesce(len(text_embedding), 0) > 0
"""

ZERO_VECTOR_FALLBACK_SQL = f"""
SELECT transaction_id,
       CASE WHEN coalesce(len(text_embedding), 0) > 0 THEN text_embedding
            ELSE list_transform(range({EMBEDDING_DIM}), lambda i: 0.0::DOUBLE) END AS text_embedding,
       coalesce(len(text_embedding), 0) = 0 AS fallback
FROM staged_vectors
"""

EMBEDDING_GUARDS_SQL = """
WITH p AS (SELECT transaction_id FROM transaction_analytics
           WHERE normalized_desc IS NOT NULL AND coalesce(len(text_embedding), 0) = 0),
s AS (SELECT transaction_id, count(*) AS n FROM staged_vectors GROUP BY 1)
SELECT pending_rows, matched_rows, staged_rows,
       CASE WHEN pending_rows = 0 THEN 'skip'
            WHEN matched_rows = pending_rows AND repeated = 0 THEN 'ok' ELSE 'mismatch' END AS status
FROM (SELECT (SELECT count(*) FROM p) AS pending_rows,
             (SELECT count(*) FROM p WHERE transaction_id IN (SELECT transaction_id FROM s)) AS matched_rows,
             (SELECT count(*) FROM staged_vectors) AS staged_rows,
             (SELECT count(*) FROM s WHERE n > 1) AS repeated) t
"""

TOP_CONFIDENCE_SQL = """
SELECT transaction_id, predicted_user_feedback_cat AS predicted,
       list_max(list_transform(predicted_user_feedback_cat_probs, lambda p: p.prob)) AS confidence
FROM model_scores
"""

JOIN_PREDICTIONS_SQL = f"""
SELECT a.transaction_id, s.predicted AS pred, s.confidence AS conf
FROM ({PENDING_PREDICTIONS_SQL}) a JOIN ({TOP_CONFIDENCE_SQL}) s ON a.transaction_id = s.transaction_id
"""

UPDATE_EMBEDDINGS_SQL = f"""
SELECT a.transaction_id, a.posting_date, a.normalized_desc, a.transaction_amount, a.predicted_category,
       a.confidence_score, a.user_feedback_cat, a.ingestion_timestamp,
       CASE WHEN s.transaction_id IS NOT NULL THEN s.text_embedding ELSE a.text_embedding END AS text_embedding
FROM transaction_analytics a LEFT JOIN ({ZERO_VECTOR_FALLBACK_SQL}) s ON a.transaction_id = s.transaction_id
"""

RESUME_VECTOR_UPDATE_SQL = UPDATE_EMBEDDINGS_SQL

MERGE_PREDICTIONS_SQL = f"""
WITH src AS (SELECT DISTINCT * FROM ({JOIN_PREDICTIONS_SQL}) j),
m AS (
  SELECT a.*, s.pred, s.conf,
         coalesce(a.predicted_category, '') = '' AND coalesce(len(a.text_embedding), 0) > 0
           AND s.transaction_id IS NOT NULL AS hit
  FROM transaction_analytics a LEFT JOIN src s ON a.transaction_id = s.transaction_id)
SELECT transaction_id, posting_date, normalized_desc, transaction_amount,
       CASE WHEN hit THEN pred ELSE predicted_category END AS predicted_category,
       CASE WHEN hit THEN conf ELSE confidence_score END AS confidence_score,
       user_feedback_cat, ingestion_timestamp, text_embedding
FROM m
"""


# ---------------------------------------------------------------- row selections


def awaiting_vector() -> Column:
    """A description exists and the vector is NULL or empty (zero vectors are done)."""
    return F.col(DESC).isNotNull() & ~vectors.has_vector()


def awaiting_prediction() -> Column:
    """No prediction (NULL or '') and a non-empty vector."""
    return ~has_prediction() & vectors.has_vector()


def awaiting_category() -> Column:
    """No prediction (NULL or '') and a description to score."""
    return ~has_prediction() & F.col(DESC).isNotNull()


def trainable() -> Column:
    """A human label and a non-empty vector."""
    return F.col("user_feedback_cat").isNotNull() & vectors.has_vector()


def scored_confidences(scores: DataFrame) -> DataFrame:
    """(transaction_id, predicted, confidence) of model output rows."""
    return scores.select(
        ID,
        F.col("predicted_user_feedback_cat").alias("predicted"),
        vectors.top_probability("predicted_user_feedback_cat_probs").alias("confidence"),
    )


def merge_source(analytics: DataFrame, scores: DataFrame) -> DataFrame:
    """(id, pred, conf): scored rows joined back to the analytics rows awaiting a prediction."""
    pending = analytics.where(awaiting_prediction()).select(ID)
    return pending.join(scored_confidences(scores), on=ID).select(
        ID, F.col("predicted").alias("pred"), F.col("confidence").alias("conf")
    )


class GuardFailed(RuntimeError):
    """Pending rows and staged vectors do not match one to one."""


def require_same_keys(pending: DataFrame, staged: DataFrame, keys: list[str]) -> None:
    """Raise GuardFailed unless ``staged`` holds each key of ``pending`` once and no other key."""

    def digest(rows: DataFrame) -> tuple:
        spread = F.sum(F.xxhash64(*keys).cast("decimal(38,0)"))
        return tuple(rows.agg(F.count(F.lit(1)), spread).first())

    expected, got = digest(pending), digest(staged)
    if expected != got:
        raise GuardFailed(f"{expected[0]} pending rows and {got[0]} staged rows do not match by {', '.join(keys)}")


def embedding_guard(analytics: DataFrame, staged: DataFrame) -> DataFrame:
    """One row: pending_rows, matched_rows, staged_rows and status (skip, ok or mismatch)."""
    pending = analytics.where(awaiting_vector()).select(ID)
    staged_ids = staged.groupBy(ID).agg(F.count(F.lit(1)).alias("n"))
    # Staged ids are unique after grouping, so the left join keeps one row per pending row.
    p = (
        pending.join(staged_ids, on=ID, how="left")
        .agg(F.count(F.lit(1)).alias("pending_rows"), F.count_if(F.col("n").isNotNull()).alias("matched_rows"))
        .first()
    )
    s = staged_ids.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("staged_rows"),
        F.count_if(F.col("n") > 1).alias("repeated"),
    ).first()
    pending_rows, matched_rows = int(p["pending_rows"]), int(p["matched_rows"])
    if pending_rows == 0:
        status = "skip"
    elif matched_rows == pending_rows and int(s["repeated"]) == 0:
        status = "ok"
    else:
        status = "mismatch"
    return analytics.sparkSession.createDataFrame(
        [(pending_rows, matched_rows, int(s["staged_rows"]), status)],
        "pending_rows bigint, matched_rows bigint, staged_rows bigint, status string",
    )


# ---------------------------------------------------------------- vector stages


def _vector_stage_root(table: PartitionedTable) -> str:
    return f"{table.path}__vector_stages"


def write_vector_stage(table: PartitionedTable, staged: DataFrame) -> str:
    path = f"{_vector_stage_root(table)}/{uuid.uuid4().hex}"
    staged.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return path


def _apply_vector_stage(
    table: PartitionedTable,
    path: str,
    keys: list[str],
    only_pending: bool,
    interrupt_after_stage: bool = False,
    filled: dict[str, int] | None = None,
) -> None:
    staged = table.spark.read.parquet(path)
    keyed_update(
        table,
        staged,
        keys,
        {"text_embedding": "text_embedding"},
        target_filter=awaiting_vector() if only_pending else None,
        interrupt_after_stage=interrupt_after_stage,
        filled=filled,
        stored=True,
    )


def replay_vector_stages(table: PartitionedTable) -> int:
    """Apply committed vector stages that a stopped run left behind; return how many."""
    spark = table.spark
    table.recover()
    replayed = 0
    root = _vector_stage_root(table)
    for name in workspace.list_children(spark, root):
        path = f"{root}/{name}"
        if workspace.exists(spark, f"{path}/_SUCCESS") and not workspace.exists(spark, f"{path}/_APPLIED"):
            keys = [ID, DESC] if DESC in spark.read.parquet(path).columns else [ID]
            _apply_vector_stage(table, path, keys, only_pending=DESC in keys)
            workspace.touch(spark, f"{path}/_APPLIED")
            replayed += 1
    return replayed


def update_vectors(
    table: PartitionedTable, staged_vectors: DataFrame, dim: int = EMBEDDING_DIM, interrupt_after_stage: bool = False
) -> None:
    """Set text_embedding on every analytics row whose id has a staged vector.

    Missing or empty staged vectors become ``dim`` zeros. A repeated staged id
    fails the job before anything is written.
    """
    replay_vector_stages(table)
    staged = staged_vectors.select(ID, vectors.with_zero_fallback("text_embedding", dim).alias("text_embedding"))
    assert_unique_keys(staged, [ID])
    path = write_vector_stage(table, staged)
    _apply_vector_stage(table, path, [ID], only_pending=False, interrupt_after_stage=interrupt_after_stage)
    workspace.remove_own(table.spark, path)


def compute_embeddings(table: PartitionedTable, dim: int = EMBEDDING_DIM, store: DescriptionVectors | None = None) -> str:
    """Embed every row awaiting a vector and apply the vectors; return skip or ok.

    Each distinct description is embedded once. The stage holds (id,
    description, vector) for every distinct pending (id, description); the
    update matches on both, so two copies of an id with different
    descriptions each get their own vector. With ``store`` the vectors come
    from the description-vector table (new descriptions are added to it).
    """
    replay_vector_stages(table)
    # The pending keys feed the emptiness check, the embedding and the guard;
    # keep them (memory, then disk) so the table is scanned once.
    keys = table.read().where(awaiting_vector()).select(ID, DESC).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if keys.isEmpty():
            return "skip"
        staged = embed_rows(keys, DESC, dim, store=store).select(
            ID, DESC, vectors.with_zero_fallback("text_embedding", dim).alias("text_embedding")
        )
        path = write_vector_stage(table, staged)
        # Every staged row carries a vector (the fallback guarantees it), so the
        # guard reads the keys alone.
        require_same_keys(keys, table.spark.read.parquet(path), [ID, DESC])
    finally:
        keys.unpersist()
    _apply_vector_stage(table, path, [ID, DESC], only_pending=True, filled={"text_embedding": dim})
    workspace.remove_own(table.spark, path)
    return "ok"


# ---------------------------------------------------------------- queries


def _analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, ANALYTICS)


def pending_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics rows that still need a vector."""
    return _analytics(spark, tables_dir).where(awaiting_vector()).select(ID, DESC)


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled analytics rows with a usable vector."""
    return _analytics(spark, tables_dir).where(trainable()).select(ID, "text_embedding", "user_feedback_cat")


def pending_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics rows awaiting a prediction (labelled rows included)."""
    return _analytics(spark, tables_dir).where(awaiting_prediction()).select(ID, "text_embedding")


class GateFailed(ValueError):
    """Too few labelled rows with a vector to train."""


def gate_counts(analytics: DataFrame, min_rows: int) -> DataFrame:
    """One row: qualifying_rows, min_rows, passed."""
    return analytics.agg(F.count_if(trainable()).alias("qualifying_rows")).select(
        "qualifying_rows",
        F.lit(min_rows).cast("bigint").alias("min_rows"),
        (F.col("qualifying_rows") >= F.lit(min_rows)).alias("passed"),
    )


def require_gate(analytics: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> int:
    """Count qualifying rows; raise GateFailed below ``min_rows``."""
    n = int(gate_counts(analytics, min_rows).first()["qualifying_rows"])
    if n < min_rows:
        raise GateFailed(f"training needs at least {min_rows} labelled rows with a vector, found {n}")
    return n


def training_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality gate before training: labelled rows with a vector against the minimum."""
    return gate_counts(_analytics(spark, tables_dir), MIN_TRAINING_ROWS)


def zero_vector_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged vectors with a 768-long zero vector in place of a missing or empty one."""
    prepare_session(spark)
    staged = read_table(spark, tables_dir, STAGED_VECTORS)
    return staged.select(
        ID,
        vectors.with_zero_fallback("text_embedding", EMBEDDING_DIM).alias("text_embedding"),
        (~vectors.has_vector()).alias("fallback"),
    )


def embedding_guards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pre- and post-checks of the embedding step against the stage."""
    prepare_session(spark)
    return embedding_guard(_analytics(spark, tables_dir), read_table(spark, tables_dir, STAGED_VECTORS))


def top_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confidence of each scored row: its largest class probability."""
    prepare_session(spark)
    return scored_confidences(read_table(spark, tables_dir, MODEL_SCORES))


def join_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge source: rows awaiting a prediction joined with their scores."""
    return merge_source(_analytics(spark, tables_dir), read_table(spark, tables_dir, MODEL_SCORES))


def merge_scores(table: PartitionedTable, scores: DataFrame, interrupt_after_stage: bool = False) -> int:
    """Matched-only merge of stored scores into the rows awaiting a prediction."""
    source = merge_source(table.read(), scores).distinct()
    return keyed_update(
        table,
        source,
        [ID],
        {"predicted_category": "pred", "confidence_score": "conf"},
        target_filter=awaiting_prediction(),
        interrupt_after_stage=interrupt_after_stage,
    )


def merge_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics after merging stored model scores into rows awaiting a prediction."""
    prepare_session(spark)
    table = copy_analytics(spark, tables_dir, "merge-predictions")
    merge_scores(table, read_table(spark, tables_dir, MODEL_SCORES))
    return table.read()


def update_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics after applying the staged vectors by id."""
    prepare_session(spark)
    table = copy_analytics(spark, tables_dir, "update-embeddings")
    update_vectors(table, read_table(spark, tables_dir, STAGED_VECTORS))
    return table.read()


def resume_vector_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vector update stopped after its stage was committed, then run again.

    The restarted run replays the committed stage first; the result equals
    one clean run, and a further run changes nothing.
    """
    prepare_session(spark)
    table = copy_analytics(spark, tables_dir, "resume-vector-update")
    staged = read_table(spark, tables_dir, STAGED_VECTORS)
    try:
        update_vectors(table, staged, interrupt_after_stage=True)
    except StageInterrupted:
        pass
    update_vectors(table, staged)
    return table.read()


def embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed character-trigram vectors for the rows awaiting a vector."""
    pending = pending_embeddings(spark, tables_dir)
    return embed_rows(pending, DESC, EMBEDDING_DIM).select(ID, "text_embedding")


def compute_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics after the embedding job (vectors staged, checked and applied)."""
    prepare_session(spark)
    table = copy_analytics(spark, tables_dir, "compute-embeddings")
    compute_embeddings(table)
    return table.read()


def embed_external_batched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors for the rows awaiting one, through the batched embedding-service client.

    The service here is an in-process stand-in (the hashed trigram embedder
    in Python), so no pause between calls is needed; a hosted service keeps
    the default 2 s pause and quota backoff.
    """
    pending = pending_embeddings(spark, tables_dir)
    descs = pending.select(DESC).distinct()
    vectors_df = embed_with_service(
        descs,
        DESC,
        local_trigram_service(EMBEDDING_DIM),
        pause_s=0.0,
        concurrency=spark.sparkContext.defaultParallelism,
    )
    counts = pending.groupBy(DESC).agg(F.count(F.lit(1)).alias("rows"))
    joined = salted_lookup_join(pending, vectors_df, DESC, counts, how="left")
    return joined.select(ID, "text_embedding", "fallback")

