"""Checks around the classifier: labels that other rows contradict, and new models that must beat the serving one."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.functions import cleaning
from ledgerlens.operators.classifier import TrainedModel
from ledgerlens.operators.embedding import DescriptionVectors
from ledgerlens.plans.common import prepare_session
from ledgerlens.plans.modeling import labelled_rows, score_rows, train_and_store, train_model
from ledgerlens.sources.table_versions import Versions
from ledgerlens.sources.tables import ANALYTICS, read_table

ID = "transaction_id"
DESC = "normalized_desc"
LABEL = "user_feedback_cat"
FOLDS = 4
# The serving model of the promotion query has seen the rows loaded before this moment.
SERVED_UNTIL = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- labels


def fold_of(key: str, folds: int = FOLDS) -> Column:
    """The first hex digit of the key's MD5, modulo ``folds``; a missing key counts as ''."""
    digit = F.substring(F.md5(F.coalesce(key, F.lit(""))), 1, 1)
    return (F.conv(digit, 16, 10).cast("int") % folds).cast("int")


def judged_labels(analytics: DataFrame, vectors: DescriptionVectors, folds: int = FOLDS) -> DataFrame:
    """Every labelled row with the class that a model predicts which never saw the row.

    Each fold is judged by a model of the other folds. Spellings that differ in
    case or outer white space are one class. ``suspect`` marks rows whose own
    class is another one. Classes are not balanced: a rare class, often a
    mistyped one, must not outweigh the many rows that contradict it. ``vectors``
    keeps the description vectors, so that the folds share them.
    """
    name = cleaning.normalize_description(LABEL)
    rows = labelled_rows(analytics).select(ID, DESC, F.col(LABEL).alias("stored_label"), name.alias(LABEL), fold_of(ID, folds).alias("fold"))

    def judged(fold: int) -> DataFrame:
        own = F.col("fold") == fold
        model, _ = train_model(rows.withColumn("holdout", own), store=vectors, balanced=False)
        return score_rows(model, rows.where(own), store=vectors)

    scored = reduce(DataFrame.unionByName, [judged(fold) for fold in range(folds)])
    return scored.select(ID, F.col("stored_label").alias(LABEL), "fold", "predicted", "confidence", (F.col("predicted") != F.col(LABEL)).alias("suspect"))


def find_wrong_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human labels with the prediction of a model trained without them; ``suspect`` where the two differ."""
    prepare_session(spark)
    vectors = DescriptionVectors(spark, workspace.new_folder(spark, "label-review") + "/vectors")
    return judged_labels(read_table(spark, tables_dir, ANALYTICS), vectors)


# ---------------------------------------------------------------- promotion


class ServingModel(Versions):
    """The classifier in use: of all stored models, the last one that was promoted."""

    def train(self, analytics: DataFrame) -> int:
        """Train and store a model that is not in use yet; return its number. A failed training gate raises."""
        number = self.unused()
        train_and_store(analytics, self.folder(number))
        return number

    def load(self, number: int | None = None) -> TrainedModel:
        """The model of this number, by default the one in use."""
        number = self.latest() if number is None else number
        if number is None:
            raise ValueError(f"{self.path} has no model in use")
        return TrainedModel.load(self.folder(number))


def _predicted(model: TrainedModel, rows: DataFrame, name: str) -> DataFrame:
    return score_rows(model, rows).select(*rows.columns, F.col("predicted").alias(name))


def promote_if_better(analytics: DataFrame, serving: ServingModel) -> DataFrame:
    """Train a candidate on all rows and let it serve if it does as well on the holdout slice as the model in use.

    Returns the holdout rows with the predictions of both and of the model that
    serves afterwards. Until the candidate has won, the model in use stays; it
    also stays when training fails. Both models are judged by the labels they
    hit, without regard to case and outer white space.
    """
    spark = analytics.sparkSession
    candidate = serving.train(analytics)
    holdout = labelled_rows(analytics).where("holdout").select(ID, DESC, LABEL)
    both = _predicted(serving.load(candidate), _predicted(serving.load(), holdout, "current_predicted"), "candidate_predicted")
    path = workspace.new_folder(spark, "promotion")
    both.write.parquet(path)
    both = spark.read.parquet(path)
    hits = lambda column: F.count_if(cleaning.normalize_description(column) == cleaning.normalize_description(LABEL))
    score = both.agg(hits("current_predicted").alias("current"), hits("candidate_predicted").alias("candidate")).first()
    promoted = score["candidate"] >= score["current"]
    if promoted:
        serving.complete(candidate)
    served = _predicted(serving.load(), both, "served_predicted")
    return served.select(ID, LABEL, "current_predicted", "candidate_predicted", "served_predicted", F.lit(promoted).alias("promoted"))


def promote_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout predictions of a model of older rows, of one trained on all rows, and of the one that serves afterwards."""
    prepare_session(spark)
    analytics = read_table(spark, tables_dir, ANALYTICS)
    serving = ServingModel(spark, workspace.new_folder(spark, "serving") + "/category_classifier")
    serving.complete(serving.train(analytics.where(F.col("ingestion_timestamp") < F.lit(SERVED_UNTIL))))
    return promote_if_better(analytics, serving)
