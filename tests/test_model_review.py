"""Label review, promotion and the perceptron's sample. All rows are made up, but for the quality test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from ledgerlens.plans import modeling
from ledgerlens.plans.common import prepare_session
from ledgerlens.schemas import ANALYTICS_SCHEMA

SHOPS = [("FUEL STOP", "Fuel"), ("BANK CHARGE", "Fees"), ("GREEN GROCER", "Groceries")]
NEW = dt.datetime(2024, 6, 1)


def rows_of(spark, labels: list[str], first: int = 0):
    prepare_session(spark)
    rows = [
        (f"T{first + i}", NEW.date(), f"{SHOPS[i % 3][0]} {i % 7}", Decimal("1"), None, None, label, NEW, None)
        for i, label in enumerate(labels)
    ]
    return spark.createDataFrame(rows, ANALYTICS_SCHEMA)


def test_early_stopping_keeps_one_round(spark):
    model, history = modeling.train_perceptron(modeling.labelled_rows(rows_of(spark, [SHOPS[i % 3][1] for i in range(300)])))
    assert model.labels == ["Fees", "Fuel", "Groceries"]
    assert [h["round"] for h in history] == list(range(1, len(history) + 1)) and sum(h["kept"] for h in history) == 1
    assert min(h["holdout_log_loss"] for h in history) < 0.1
