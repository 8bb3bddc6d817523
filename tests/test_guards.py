"""Checks that stop a job: the training gate, the match of vectors with pending rows, early stopping."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from ledgerlens.plans import enrichment
from ledgerlens.schemas import ANALYTICS_SCHEMA

KEYS = ["transaction_id", "normalized_desc"]


def test_gate_needs_500_labelled_rows_with_a_vector(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [(f"T{i}", day.date(), "SHOP", Decimal("1"), None, None, "Fuel", day, [1.0]) for i in range(500)]
    rows.append(("T500", day.date(), "SHOP", Decimal("1"), None, None, "Fuel", day, []))
    assert enrichment.require_gate(spark.createDataFrame(rows, ANALYTICS_SCHEMA)) == 500
    with pytest.raises(enrichment.GateFailed, match="found 499"):
        enrichment.require_gate(spark.createDataFrame(rows[1:], ANALYTICS_SCHEMA))


def test_staged_vectors_must_match_pending_rows_by_key(spark):
    def frame(*rows):
        return spark.createDataFrame(rows, "transaction_id string, normalized_desc string")

    pending = frame(("a", "X"), ("b", None), ("c", "Y"))
    enrichment.require_same_keys(pending, frame(("c", "Y"), ("a", "X"), ("b", None)), KEYS)
    missing, repeated, other = frame(("a", "X"), ("b", None)), frame(("a", "X"), ("a", "X"), ("c", "Y")), frame(("a", "X"), ("b", None), ("d", "Y"))
    for staged in (missing, repeated, other):
        with pytest.raises(enrichment.GuardFailed):
            enrichment.require_same_keys(pending, staged, KEYS)
