"""Training, scoring and evaluation of the category classifier.

Features are the hashed trigram vectors of the normalised description,
computed once per distinct description. Labels are the human labels exactly as
stored ('' and case variants are classes of their own). A fixed slice of ids
is held out (first hex digit of MD5(id) is 0 or 1) before balancing; the model
learns from the rest with class weights N / (K * n).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.operators import classifier as clf
from ledgerlens.operators import quality
from ledgerlens.operators.embedding import DescriptionVectors, embed_features
from ledgerlens.operators.keyed_update import keyed_update
from ledgerlens.operators.skew import salted_lookup_join
from ledgerlens.plans.common import prepare_session
from ledgerlens.functions.vectors import with_zero_fallback
from ledgerlens.plans.enrichment import (
    MIN_TRAINING_ROWS,
    awaiting_category,
    awaiting_vector,
    replay_vector_stages,
    require_same_keys,
    write_vector_stage,
)
from ledgerlens.plans.loading import copy_analytics
from ledgerlens.schemas import EMBEDDING_DIM
from ledgerlens.sources.table_store import PartitionedTable
from ledgerlens.sources.tables import ANALYTICS, MODEL_SCORES, read_table

ID = "transaction_id"
DESC = "normalized_desc"
LABEL = "user_feedback_cat"
MODEL_NAME = "category_classifier"

CLASS_WEIGHTS_SQL = """
WITH t AS (SELECT user_feedback_cat, count(*) AS rows FROM transaction_analytics
           WHERE user_feedback_cat IS NOT NULL AND coalesce(len(text_embedding), 0) > 0 GROUP BY 1)
SELECT user_feedback_cat, rows, (SELECT sum(rows) FROM t) / ((SELECT count(*) FROM t) * rows) AS weight FROM t
"""

CONFUSION_MATRIX_SQL = """
SELECT user_feedback_cat AS label, predicted_category AS predicted, count(*) AS rows
FROM transaction_analytics
WHERE user_feedback_cat IS NOT NULL AND predicted_category IS NOT NULL AND predicted_category <> ''
GROUP BY 1, 2
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH c AS ({CONFUSION_MATRIX_SQL}),
classes AS (SELECT label AS k FROM c UNION SELECT predicted FROM c),
per AS (
  SELECT k AS class_name,
         coalesce((SELECT sum(rows) FROM c WHERE label = k AND predicted = k), 0) AS tp,
         coalesce((SELECT sum(rows) FROM c WHERE predicted = k AND label <> k), 0) AS fp,
         coalesce((SELECT sum(rows) FROM c WHERE label = k AND predicted <> k), 0) AS fn
  FROM classes),
m AS (
  SELECT class_name, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
  FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT * FROM f
UNION ALL
SELECT NULL, sum(tp), sum(fp), sum(fn), avg(precision), avg(recall), avg(f1) FROM f
"""

CLASSIFICATION_AUC_SQL = """
WITH pairs AS (
  SELECT a.user_feedback_cat AS label, m.predicted_user_feedback_cat_probs AS probs
  FROM model_scores m JOIN transaction_analytics a ON a.transaction_id = m.transaction_id
  WHERE a.user_feedback_cat IS NOT NULL AND len(m.predicted_user_feedback_cat_probs) > 0),
classes AS (SELECT DISTINCT p.label AS c FROM pairs, unnest(pairs.probs) AS u(p) WHERE p.label IS NOT NULL),
scored AS (
  SELECT c, label = c AS pos,
         coalesce(list_max(list_transform(list_filter(probs, lambda p: p.label = c), lambda p: p.prob)), 0.0) AS s
  FROM pairs, classes),
grid AS (SELECT c, s, count(*) FILTER (WHERE pos) AS pos, count(*) FILTER (WHERE NOT pos) AS neg
         FROM scored GROUP BY c, s),
ranked AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY c ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING
                                              AND 1 PRECEDING), 0) AS below FROM grid),
per AS (SELECT c AS class_name, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
               CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
        FROM ranked GROUP BY c)
SELECT * FROM per
UNION ALL SELECT NULL, sum(positives), sum(negatives), avg(auc) FROM per
"""


# ---------------------------------------------------------------- library jobs


def labelled_rows(analytics: DataFrame) -> DataFrame:
    """(id, description, label, holdout) for rows with a label and a description."""
    return analytics.where(F.col(LABEL).isNotNull() & F.col(DESC).isNotNull()).select(
        ID, DESC, LABEL, clf.holdout_flag(ID).alias("holdout")
    )


def _features(descs: DataFrame, dim: int, store: DescriptionVectors | None) -> DataFrame:
    """Sparse vectors of distinct descriptions, from the description-vector table when given."""
    return store.lookup(descs).select(DESC, clf.FEATURES) if store is not None else embed_features(descs, DESC, dim)


def _spread(rows: DataFrame) -> DataFrame:
    """``rows`` in equal parts, two per core: every step of a fit runs one task per part and waits for the last."""
    return rows.repartition(2 * rows.sparkSession.sparkContext.defaultParallelism)


def _keep_parts(rows: DataFrame) -> DataFrame:
    """``rows`` persisted in the parts they are shuffled into, without merging small ones.

    The perceptron averages its loss over blocks of rows within a part, so other parts give another model.
    """
    conf, merging = rows.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(merging)
    conf.set(merging, "false")
    try:
        return rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        conf.set(merging, before)


def train_model(
    rows: DataFrame,
    dim: int = EMBEDDING_DIM,
    store: DescriptionVectors | None = None,
    max_classes: int = clf.MAX_CLASSES,
    balanced: bool = True,
) -> tuple[clf.TrainedModel, DataFrame]:
    """Fit the classifier on the non-holdout ``rows``; return it and its class weights.

    Unless ``balanced``, every row weighs the same, and probabilities follow the frequency of the classes.

    ``max_classes`` bounds the model's size on the driver: classes x ``dim`` doubles.
    """
    learn = rows.where(~F.col("holdout"))
    weights = clf.class_weight_rows(learn, LABEL)
    if not balanced:
        weights = weights.withColumn("weight", F.lit(1.0))
    clf.require_classes(weights.count(), max_classes)
    weighted = clf.weighted_training_rows(learn, weights, DESC)
    vecs = _features(weighted.select(DESC).distinct(), dim, store)
    train = _spread(weighted.join(vecs, on=DESC)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = clf.fit_logistic(train)
    finally:
        train.unpersist()
    return model, weights


def score_descriptions(
    model: clf.TrainedModel, descs: DataFrame, dim: int = EMBEDDING_DIM, store: DescriptionVectors | None = None
) -> DataFrame:
    """(description, text_embedding, probs, predicted, confidence) for distinct descriptions."""
    vecs = _features(descs, dim, store).withColumn("text_embedding", vector_to_array(clf.FEATURES))
    return clf.score_vectors(model, vecs).select(DESC, "text_embedding", "probs", "predicted", "confidence")


def score_rows(
    model: clf.TrainedModel, rows: DataFrame, dim: int = EMBEDDING_DIM, store: DescriptionVectors | None = None
) -> DataFrame:
    """``rows`` plus probs, predicted and confidence, scored once per distinct description."""
    counts = rows.groupBy(DESC).agg(F.count(F.lit(1)).alias("rows"))
    scored = score_descriptions(model, counts.select(DESC), dim, store)
    if "text_embedding" in rows.columns:
        scored = scored.drop("text_embedding")
    return salted_lookup_join(rows, scored, DESC, counts, how="inner")


def enrich_with_model(
    model: clf.TrainedModel, dim: int = EMBEDDING_DIM, store: DescriptionVectors | None = None
) -> Callable[[DataFrame], DataFrame]:
    """A row enricher for the load: vector, prediction and confidence for rows with a description.

    Rows without a description keep NULL in all three.
    """

    def enrich(rows: DataFrame) -> DataFrame:
        counts = rows.where(F.col(DESC).isNotNull()).groupBy(DESC).agg(F.count(F.lit(1)).alias("rows"))
        scored = score_descriptions(model, counts.select(DESC), dim, store).select(
            DESC,
            F.col("text_embedding").alias("__vector"),
            F.col("predicted").alias("__predicted"),
            F.col("confidence").alias("__confidence"),
        )
        joined = salted_lookup_join(rows, scored, DESC, counts, how="left")
        return joined.select(
            *[
                F.col("__vector").alias(c)
                if c == "text_embedding"
                else F.col("__predicted").alias(c)
                if c == "predicted_category"
                else F.col("__confidence").alias(c)
                if c == "confidence_score"
                else F.col(c)
                for c in rows.columns
            ]
        )

    return enrich


def model_path(spark: SparkSession, purpose: str, name: str = MODEL_NAME) -> str:
    return f"{workspace.new_folder(spark, purpose)}/models/{name}"


def training_fingerprint(rows: DataFrame) -> str:
    """Digest of what a model depends on: rows (in any order), vector length and the penalty of the fit."""
    h = F.xxhash64(F.col(ID), F.col(DESC), F.col(LABEL))
    row = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}:{row['h']}:trigrams-{EMBEDDING_DIM}:{clf.REG_PARAM}"


def _fingerprint_path(path: str) -> str:
    return f"{path}/training_fingerprint"


def train_and_store(
    analytics: DataFrame, path: str, min_rows: int = MIN_TRAINING_ROWS, store: DescriptionVectors | None = None
) -> DataFrame:
    """The training job: gate, train, store under ``path``; return (label, rows, weight) per class.

    Qualifying rows have a label and a description (vectors are recomputed
    from the description). Below ``min_rows`` the job fails and stores nothing.
    When the stored model was trained on exactly the same rows (same
    fingerprint), it is kept as it is: retraining would only reproduce it up
    to floating-point summation order, and a re-run must not change scores.
    """
    spark = analytics.sparkSession
    rows = labelled_rows(analytics).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = rows.count()
        if n < min_rows:
            raise clf.TrainingRejected(f"training needs at least {min_rows} qualifying rows, found {n}")
        fingerprint = training_fingerprint(rows)
        stored = _fingerprint_path(path)
        if workspace.exists(spark, stored) and workspace.read_text(spark, stored) == fingerprint:
            labels = clf.TrainedModel.load(path).labels
        else:
            model, _ = train_model(rows, store=store)
            model.save(path)
            workspace.write_text(spark, stored, fingerprint)
            labels = model.labels
        # A label that occurs in the holdout slice alone is no class of the model.
        of_model = rows.where(F.col(LABEL).isin(labels))
        return clf.class_weight_rows(of_model, LABEL).select(F.col(LABEL).alias("label"), "rows", "weight")
    finally:
        rows.unpersist()


def predict_and_merge(
    table: PartitionedTable,
    model: clf.TrainedModel,
    interrupt_after_stage: bool = False,
    store: DescriptionVectors | None = None,
) -> int:
    """Score rows awaiting a category and merge label and confidence into them (matched only)."""
    keys = table.read().where(awaiting_category()).select(ID, DESC).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if keys.isEmpty():
            return 0
        scored = score_rows(model, keys, store=store).select(ID, DESC, "predicted", "confidence")
        return keyed_update(
            table,
            scored,
            [ID, DESC],
            {"predicted_category": "predicted", "confidence_score": "confidence"},
            target_filter=awaiting_category(),
            interrupt_after_stage=interrupt_after_stage,
        )
    finally:
        keys.unpersist()


def embed_and_predict(
    table: PartitionedTable, model: clf.TrainedModel, store: DescriptionVectors | None = None
) -> str:
    """Vectors for rows awaiting one and predictions for rows awaiting a category, in one rewrite.

    Gives the same table as the embedding job followed by the scoring job
    (scoring does not read stored vectors), but rewrites the touched date
    partitions once. Each distinct description is embedded and scored once;
    (id, description, vector, prediction) are staged together, checked
    against the pending keys, applied with per-column conditions, and the
    stage is removed after success. Returns skip or ok.
    """
    replay_vector_stages(table)
    pending = awaiting_vector() | awaiting_category()
    keys = table.read().where(pending).select(ID, DESC).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if keys.isEmpty():
            return "skip"
        scored = score_rows(model, keys, store=store).select(
            ID,
            DESC,
            with_zero_fallback("text_embedding", EMBEDDING_DIM).alias("text_embedding"),
            "predicted",
            "confidence",
        )
        path = write_vector_stage(table, scored)
        require_same_keys(keys, table.spark.read.parquet(path), [ID, DESC])
    finally:
        keys.unpersist()
    keyed_update(
        table,
        table.spark.read.parquet(path),
        [ID, DESC],
        {"text_embedding": "text_embedding", "predicted_category": "predicted", "confidence_score": "confidence"},
        target_filter=pending,
        column_filters={
            "text_embedding": awaiting_vector(),
            "predicted_category": awaiting_category(),
            "confidence_score": awaiting_category(),
        },
        filled={"text_embedding": EMBEDDING_DIM},
        stored=True,
    )
    workspace.remove_own(table.spark, path)
    return "ok"


# ---------------------------------------------------------------- queries


def _analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, ANALYTICS)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A weight per training label, inversely proportional to its frequency."""
    a = _analytics(spark, tables_dir)
    rows = a.where(F.col(LABEL).isNotNull() & (F.coalesce(F.array_size("text_embedding"), F.lit(0)) > 0))
    return clf.class_weight_rows(rows.select(LABEL), LABEL)


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the balanced classifier and score every training row (holdout flagged)."""
    rows = labelled_rows(_analytics(spark, tables_dir))
    model, _ = train_model(rows)
    model.save(model_path(spark, "train-classifier"))
    scored = score_rows(model, rows)
    return scored.select(ID, LABEL, "holdout", "predicted", "confidence")


def holdout_metrics(scored: DataFrame) -> DataFrame:
    """Per holdout label: support, precision, recall, f1; plus the macro row (class_name NULL)."""
    holdout = scored.where(F.col("holdout"))
    confusion = quality.confusion_counts(holdout, LABEL, "predicted")
    per = quality.per_class_metrics(confusion).where(F.col("class_name").isNotNull())
    labels = holdout.groupBy(F.col(LABEL).alias("class_name")).agg(F.count(F.lit(1)).alias("support"))
    per = labels.join(per, on="class_name", how="left").select("class_name", "support", "precision", "recall", "f1")
    macro = per.agg(
        F.lit(None).cast("string").alias("class_name"),
        F.sum("support").cast("bigint").alias("support"),
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
    )
    return per.unionByName(macro)


def holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class and macro precision, recall and F1 of the classifier on the fixed holdout."""
    return holdout_metrics(train_classifier(spark, tables_dir))


def save_load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the trained model before saving and after loading it back (replacing by name)."""
    a = _analytics(spark, tables_dir)
    model, _ = train_model(labelled_rows(a))
    path = model_path(spark, "save-load")
    model.save(path)
    model.save(path)  # a second save under the same name replaces the first
    reloaded = clf.TrainedModel.load(path)
    descs = a.where(F.col(DESC).isNotNull()).select(DESC).distinct()
    before = score_descriptions(model, descs).select(
        DESC, F.col("predicted").alias("predicted_before"), F.col("confidence").alias("confidence_before")
    )
    after = score_descriptions(reloaded, descs).select(
        DESC, F.col("predicted").alias("predicted_after"), F.col("confidence").alias("confidence_after")
    )
    both = before.join(after, on=DESC)
    rows = a.where(F.col(DESC).isNotNull()).select(ID, DESC)
    counts = rows.groupBy(DESC).agg(F.count(F.lit(1)).alias("rows"))
    joined = salted_lookup_join(rows, both, DESC, counts, how="inner")
    return joined.select(ID, "predicted_before", "predicted_after", "confidence_before", "confidence_after")


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted label and per-class probabilities for rows awaiting a prediction."""
    a = _analytics(spark, tables_dir)
    model, _ = train_model(labelled_rows(a))
    path = model_path(spark, "batch-predict")
    model.save(path)
    stored = clf.TrainedModel.load(path)
    rows = a.where(awaiting_category()).select(ID, DESC)
    scored = score_rows(stored, rows)
    return scored.select(
        ID,
        F.col("predicted").alias("predicted_user_feedback_cat"),
        F.col("probs").alias("predicted_user_feedback_cat_probs"),
    )


def train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training job: gate of 500 qualifying rows, train, store; classes with rows and weights."""
    return train_and_store(_analytics(spark, tables_dir), model_path(spark, "train-job"))


def predict_and_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analytics after scoring rows awaiting a category with the stored model and merging."""
    prepare_session(spark)
    table = copy_analytics(spark, tables_dir, "predict-merge")
    path = model_path(spark, "predict-merge")
    train_and_store(table.read(), path)
    predict_and_merge(table, clf.TrainedModel.load(path))
    return table.read()


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of human label against stored prediction."""
    a = _analytics(spark, tables_dir).where(
        F.col(LABEL).isNotNull() & (F.coalesce(F.col("predicted_category"), F.lit("")) != "")
    )
    return quality.confusion_counts(a, LABEL, "predicted_category")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per class and macro-averaged, from stored predictions."""
    return quality.per_class_metrics(confusion_matrix(spark, tables_dir))


def classification_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest AUC per class from stored model probabilities against human labels."""
    a = _analytics(spark, tables_dir).where(F.col(LABEL).isNotNull()).select(ID, LABEL)
    scores = read_table(spark, tables_dir, MODEL_SCORES).where(
        F.coalesce(F.array_size("predicted_user_feedback_cat_probs"), F.lit(0)) > 0
    )
    pairs = scores.join(a, on=ID).select(LABEL, "predicted_user_feedback_cat_probs")
    return quality.one_vs_rest_auc(pairs, LABEL, "predicted_user_feedback_cat_probs")


def train_perceptron(rows: DataFrame, dim: int = EMBEDDING_DIM) -> tuple[clf.TrainedModel, list[dict]]:
    """Fit the perceptron (hidden layers 128, 64, 32) with early stopping on the holdout slice.

    Classes are balanced by deterministic resampling in proportion to the class
    weights (the perceptron takes no weight column), to a bounded number of rows.
    Equal holdout rows are scored once. Returns the model of the best round,
    stored like the default model, and one record per round.
    """
    learn = rows.where(~F.col("holdout"))
    weights = clf.class_weight_rows(learn, LABEL)
    clf.require_classes(weights.count())
    weighted = clf.weighted_training_rows(learn, weights, DESC)
    balanced = clf.resample_balanced(weighted, [DESC, LABEL])
    indexer = StringIndexer(inputCol=LABEL, outputCol="label_index", stringOrderType="alphabetAsc").fit(learn)
    labels = list(indexer.labelsArray[0])
    vecs = embed_features(rows.select(DESC).distinct(), DESC, dim).persist(StorageLevel.MEMORY_AND_DISK)
    try:

        def features(df: DataFrame, *more: str) -> DataFrame:
            joined = df.join(vecs, on=DESC)
            return indexer.transform(joined).select(
                clf.FEATURES, F.col("label_index").cast("double"), *more
            )

        train = _keep_parts(features(balanced))
        held_out = rows.where(F.col("holdout")).where(F.col(LABEL).isin(labels))
        kinds = held_out.groupBy(DESC, LABEL).agg(F.count(F.lit(1)).alias("rows"))
        holdout = features(kinds, "rows").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            best, history = clf.fit_mlp_early_stopping(train, holdout, labels, dim)
        finally:
            train.unpersist()
            holdout.unpersist()
    finally:
        vecs.unpersist()
    return clf.TrainedModel(PipelineModel(stages=[indexer, best]), labels), history


def early_stopping_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the perceptron (hidden layers 128, 64, 32) in rounds until the holdout loss stalls.

    One row per round: iterations so far, holdout log loss, whether it
    improved, and whether the round's model is the one kept (and stored).
    """
    rows = labelled_rows(_analytics(spark, tables_dir))
    model, history = train_perceptron(rows)
    model.save(model_path(spark, "early-stopping"))
    out = [(h["round"], h["iterations"], h["holdout_log_loss"], h["improved"], h["kept"]) for h in history]
    return spark.createDataFrame(out, "round int, iterations int, holdout_log_loss double, improved boolean, kept boolean")
