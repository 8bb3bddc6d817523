"""Incremental load, dedupe, keyed updates and stage replay on small tables the tests build."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.operators import incremental
from ledgerlens.plans import enrichment
from ledgerlens.plans.loading import analytics_store, load_new_rows
from ledgerlens.schemas import ANALYTICS_SCHEMA, RAW_SCHEMA
from ledgerlens.sources.table_store import StageInterrupted

TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def analytics_rows(spark, rows):
    full = [
        (i, dt.date.fromisoformat(d), desc, Decimal(amt), pred, conf, label, dt.datetime(2024, 1, 1), vec)
        for (i, d, desc, amt, pred, conf, label, vec) in rows
    ]
    return spark.createDataFrame(full, ANALYTICS_SCHEMA)


def fresh_table(spark, rows):
    table = analytics_store(spark, workspace.new_folder(spark, "test") + "/analytics")
    table.create(analytics_rows(spark, rows))
    return table


BASE = [
    ("A", "2024-01-01", "SHOP A", 1, None, None, "Fees", None),
    ("B", "2024-01-01", "SHOP B", 2, "", None, None, []),
    ("C", "2024-01-02", "SHOP C", 3, "Fuel", 0.9, None, [1.0, 2.0]),
    ("D", "2024-01-03", None, 4, None, None, "Fees", None),
    ("D", "2024-01-03", "SHOP D", 4, None, None, None, None),
]


def test_new_rows_anti_join(spark):
    raw = spark.createDataFrame(
        [("A", "01-01-2024", "x", "1", "USD", "Other"), ("N", "01-01-2024", "y", "2", "USD", None),
         ("N", "01-01-2024", "y", "2", "USD", None), (None, None, None, "3", None, None),
         ("a", "01-01-2024", "case differs", "4", "USD", None)], RAW_SCHEMA)
    out = incremental.new_rows(raw, analytics_rows(spark, BASE)).collect()
    assert sorted((r[0] or "", r[3]) for r in out) == [("", "3"), ("N", "2"), ("N", "2"), ("a", "4")]


def test_dedupe_prefers_labelled_then_smallest(spark):
    rows = [
        ("X", "02-01-2024", "b", "1", "USD", None),
        ("X", "01-01-2024", "a", "1", "USD", "Zeta"),
        ("X", "01-01-2024", "a", "1", "USD", "Alpha"),
        ("X", None, "a", "1", "USD", "Alpha"),
        ("Y", "01-01-2024", "a", "1", "USD", None),
        ("Y", "01-01-2024", "a", "1", "USD", None),
        (None, "01-01-2024", "n", "1", "USD", None),
        (None, "01-01-2024", "n", "1", "USD", None),
    ]
    out = incremental.dedupe_by_id(spark.createDataFrame(rows, RAW_SCHEMA)).collect()
    by_id = sorted((tuple(r) for r in out), key=lambda r: (r[0] is None, r[0] or ""))
    assert by_id[0] == ("X", "01-01-2024", "a", "1", "USD", "Alpha")
    assert by_id[1] == ("Y", "01-01-2024", "a", "1", "USD", None)
    assert [r[0] for r in by_id[2:]] == [None, None]


def test_load_is_idempotent_and_rejects_bad_rows(spark):
    table = fresh_table(spark, BASE)
    raw = spark.createDataFrame(
        [("A", "01-01-2024", "dropped", "1", "USD", "New label"), ("E", "05-01-2024", " shop e ", "-5.5", "EUR", None),
         ("E", "05-01-2024", " shop e ", "-5.5", "EUR", "Fuel"), ("F", "2024-01-05", "shop f", "6", "USD", "")],
        RAW_SCHEMA,
    )
    assert load_new_rows(raw, table, TS)
    after = table.read()
    assert after.count() == len(BASE) + 2
    e = after.where(F.col("transaction_id") == "E").first()
    assert (e["user_feedback_cat"], e["normalized_desc"], str(e["transaction_amount"])) == ("Fuel", "SHOP E", "5.500000000")
    f = after.where(F.col("transaction_id") == "F").first()
    assert f["posting_date"] == dt.date(2025, 1, 1) and f["user_feedback_cat"] == ""
    assert not load_new_rows(raw, table, TS)
    assert table.read().count() == len(BASE) + 2

    bad = spark.createDataFrame([("G", "01-01-2024", "x", None, "USD", None)], RAW_SCHEMA)
    with pytest.raises(incremental.LoadRejected):
        load_new_rows(bad, table, TS)
    assert table.read().count() == len(BASE) + 2


def _files_by_date(table):
    root = table.path.removeprefix("file:")
    return {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("posting_date=")}


def test_interrupted_update_is_replayed(spark):
    staged = spark.createDataFrame(
        [("A", [1.0, 0.0]), ("B", None), ("D", []), ("Q", [3.0])], "transaction_id string, text_embedding array<double>"
    )
    clean = fresh_table(spark, BASE)
    enrichment.update_vectors(clean, staged, dim=3)
    expected = sorted(map(tuple, clean.read().collect()), key=str)

    resumed = fresh_table(spark, BASE)
    with pytest.raises(StageInterrupted):
        enrichment.update_vectors(resumed, staged, dim=3, interrupt_after_stage=True)
    enrichment.update_vectors(resumed, staged, dim=3)
    assert sorted(map(tuple, resumed.read().collect()), key=str) == expected
    enrichment.update_vectors(resumed, staged, dim=3)
    assert sorted(map(tuple, resumed.read().collect()), key=str) == expected
    d_rows = [r["text_embedding"] for r in resumed.read().where(F.col("transaction_id") == "D").collect()]
    assert d_rows == [[0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_compute_embeddings_skips_when_nothing_pending(spark):
    table = fresh_table(spark, [BASE[2]])
    assert enrichment.compute_embeddings(table) == "skip"
    table = fresh_table(spark, BASE)
    assert enrichment.compute_embeddings(table) == "ok"
    rows = {(r[0], r[1]): r[2] for r in table.read().select("transaction_id", "normalized_desc", "text_embedding").collect()}
    assert rows[("D", None)] is None and len(rows[("D", "SHOP D")]) == 768 and rows[("C", "SHOP C")] == [1.0, 2.0]
    assert enrichment.compute_embeddings(table) == "skip"


def test_unique_workspace_folders(spark):
    assert workspace.new_folder(spark, "x") != workspace.new_folder(spark, "x")
    assert uuid.UUID(int=0)
