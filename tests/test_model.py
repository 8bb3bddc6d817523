"""The classifier on the sf0.01 tables: invariants, reload, holdout quality."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import modeling
from ledgerlens.sources.tables import ANALYTICS, TAXONOMY, read_table


@pytest.fixture(scope="module")
def trained(spark, mid_dir, tmp_path_factory):
    modeling.prepare_session(spark)
    analytics = read_table(spark, mid_dir, ANALYTICS)
    rows = modeling.labelled_rows(analytics).cache()
    model, _ = modeling.train_model(rows)
    path = str(tmp_path_factory.mktemp("model") / "category_classifier")
    model.save(path)
    return model, rows, path


def test_scores_are_distributions(spark, trained):
    model, rows, _ = trained
    scored = modeling.score_rows(model, rows.limit(500)).collect()
    k = len(model.labels)
    for r in scored:
        probs = r["probs"]
        assert len(probs) == k and {p["label"] for p in probs} == set(model.labels)
        assert sum(p["prob"] for p in probs) == pytest.approx(1.0, abs=1e-6)
        best = max(p["prob"] for p in probs)
        assert r["confidence"] == best and 1.0 / k - 1e-12 <= best <= 1.0
        assert any(p["label"] == r["predicted"] and p["prob"] == best for p in probs)


def test_holdout_quality(spark, mid_dir, trained):
    model, rows, _ = trained
    taxonomy = [r[0] for r in read_table(spark, mid_dir, TAXONOMY).collect()]
    scored = modeling.score_rows(model, rows)
    name = lambda column: F.lower(F.trim(column))
    holdout = scored.where(F.col("holdout") & name("user_feedback_cat").isin([t.lower() for t in taxonomy]))
    assert holdout.count() >= 300
    assert holdout.where(name("predicted") == name("user_feedback_cat")).count() >= 0.8 * holdout.count()
    metrics = modeling.holdout_metrics(scored)
    mean_f1 = metrics.where(F.col("class_name").isin(taxonomy)).agg(F.avg(F.coalesce("f1", F.lit(0.0)))).first()[0]
    assert mean_f1 >= 0.70


def test_a_label_of_the_holdout_alone_is_no_class(spark, tmp_path):
    import datetime as dt
    import hashlib
    from decimal import Decimal

    from ledgerlens.schemas import ANALYTICS_SCHEMA

    held_out = lambda number: hashlib.md5(number.encode()).hexdigest()[0] in "01"
    day = dt.datetime(2024, 1, 1)
    rows = [(f"T{i}", day.date(), f"SHOP {i % 7}", Decimal("1"), None, None, ["Fuel", "Fees"][i % 2], day, None) for i in range(600)]
    rows = [row[:6] + ("Rare",) + row[7:] if held_out(row[0]) and i % 3 == 0 else row for i, row in enumerate(rows)]
    found = modeling.train_and_store(spark.createDataFrame(rows, ANALYTICS_SCHEMA), str(tmp_path / "model")).collect()
    assert {r["label"] for r in found} == {"Fuel", "Fees"}
    assert sum(r["rows"] * r["weight"] for r in found) == pytest.approx(sum(r["rows"] for r in found))


def test_more_classes_than_the_default_limit(spark):
    labels = [(f"T{i}", f"SHOP {i}", f"L{i % 1010}", False) for i in range(2020)]
    rows = spark.createDataFrame(labels, "transaction_id string, normalized_desc string, user_feedback_cat string, holdout boolean")
    with pytest.raises(ValueError, match="1010 classes exceed"):
        modeling.train_model(rows, dim=8)
    model, _ = modeling.train_model(rows, dim=8, max_classes=2000)
    assert len(model.labels) == 1010


def test_rows_of_a_fit_come_in_equal_parts(spark, monkeypatch):
    sizes = []

    def note_sizes(train):
        sizes.extend(len(part) for part in train.select("weight").rdd.glom().collect())

    monkeypatch.setattr(modeling.clf, "fit_logistic", note_sizes)
    rows = spark.range(800).selectExpr("concat('SHOP ', id) AS normalized_desc", "string(id % 4) AS user_feedback_cat", "false AS holdout")
    modeling.train_model(rows)
    assert sum(sizes) == 800
    assert len(sizes) == 2 * spark.sparkContext.defaultParallelism and max(sizes) < 1.2 * min(sizes)
