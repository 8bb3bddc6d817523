"""Metrics and AUC on small rows the test builds, against brute-force versions."""

from __future__ import annotations

import itertools
import random

import pytest

from ledgerlens.operators import quality

PROBS = "array<struct<label:string, prob:double>>"


def brute_auc(items, c):
    pos = [s for label, s in items if label == c]
    neg = [s for label, s in items if label != c]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_auc_matches_pairwise_count(spark):
    rng = random.Random(3)
    classes = ["A", "B", "C"]
    rows = []
    for _ in range(300):
        label = rng.choice(classes + ["D"])
        probs = [{"label": c, "prob": round(rng.random(), 1)} for c in classes if rng.random() > 0.1]
        rows.append((label, probs))
    df = spark.createDataFrame(rows, f"label string, probs {PROBS}")
    got = {r["class_name"]: r for r in quality.one_vs_rest_auc(df, "label", "probs").collect()}
    for c in classes:
        items = [(label, next((p["prob"] for p in probs if p["label"] == c), 0.0)) for label, probs in rows]
        assert got[c]["auc"] == pytest.approx(brute_auc(items, c))
        assert got[c]["positives"] == sum(1 for label, _ in rows if label == c)
    assert got[None]["auc"] == pytest.approx(sum(got[c]["auc"] for c in classes) / 3)


def test_per_class_metrics(spark):
    pairs = [("A", "A")] * 3 + [("A", "B")] + [("B", "B")] + [("C", "A")] * 2
    df = spark.createDataFrame(pairs, "label string, predicted string")
    got = {r["class_name"]: r for r in quality.per_class_metrics(quality.confusion_counts(df, "label", "predicted")).collect()}
    assert (got["A"]["tp"], got["A"]["fp"], got["A"]["fn"]) == (3, 2, 1)
    assert got["A"]["precision"] == pytest.approx(0.6) and got["A"]["recall"] == pytest.approx(0.75)
    assert got["C"]["precision"] is None and got["C"]["recall"] == 0.0 and got["C"]["f1"] is None
    assert got[None]["tp"] == 4 and got[None]["f1"] == pytest.approx((2 * 0.6 * 0.75 / 1.35 + 2 * 0.5 / 1.5) / 2)


def test_metrics_agree_with_mllib_evaluator(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.sql import functions as F

    rng = random.Random(5)
    pairs = [(float(rng.randrange(3)), float(rng.randrange(3))) for _ in range(200)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    names = df.select(F.col("label").cast("int").cast("string").alias("label"),
                      F.col("prediction").cast("int").cast("string").alias("predicted"))
    ours = {r["class_name"]: r for r in quality.per_class_metrics(quality.confusion_counts(names, "label", "predicted")).collect()}
    for k in range(3):
        for metric, col in [("precisionByLabel", "precision"), ("recallByLabel", "recall"), ("fMeasureByLabel", "f1")]:
            ev = MulticlassClassificationEvaluator(metricName=metric, metricLabel=float(k))
            assert ours[str(k)][col] == pytest.approx(ev.evaluate(df))


def test_auc_takes_any_number_of_classes(spark):
    rows = spark.range(1500).selectExpr(
        "concat('c', id) AS label", "array(named_struct('label', concat('c', id), 'prob', 0.9D)) AS probs"
    )
    found = quality.one_vs_rest_auc(rows, "label", "probs")
    assert found.where("class_name IS NOT NULL").count() == 1500
    assert found.where("auc <> 1.0 OR negatives = 0").count() == 0
