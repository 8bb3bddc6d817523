"""Jobs that mend stored rows, and the reports that call for them, against brute-force versions. All rows are made up."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerlens import workspace
from ledgerlens.plans import maintenance
from ledgerlens.plans.common import prepare_session
from ledgerlens.plans.loading import analytics_store
from ledgerlens.schemas import ANALYTICS_SCHEMA, RAW_SCHEMA
from ledgerlens.sources.table_store import PartitionedTable
from ledgerlens.sources.table_versions import TableVersions
from tests.conftest import data_dir
from tests.oracle import duckdb_rows

NOW = dt.datetime(2024, 5, 1)


def stored(number: str | None, desc: str | None, label: str | None, day: int = 1, **more) -> tuple:
    values = {"predicted": None, "confidence": None, "vector": None} | more
    return (number, dt.date(2024, 1 + day // 28, 1 + day % 28), desc, Decimal("1"), values["predicted"], values["confidence"], label, NOW, values["vector"])


def new_table(spark, rows: list[tuple]) -> PartitionedTable:
    prepare_session(spark)
    table = analytics_store(spark, workspace.new_folder(spark, "maintenance-test") + "/t")
    table.create(spark.createDataFrame(rows, ANALYTICS_SCHEMA))
    return table


def labelled_shops(n: int) -> list[tuple]:
    shops = [("FUEL STOP", "Fuel"), ("BANK CHARGE", "Fees"), ("GREEN GROCER", "Groceries")]
    rows = [stored(f"T{i}", f"{shops[i % 3][0]} {i % 7}", shops[i % 3][1], i % 20, vector=[0.0] * 768) for i in range(n)]
    return [*rows, stored("X1", None, "Fuel", predicted="Old", confidence=0.5), stored("X2", "FUEL STOP 1", None, 9, predicted="Old", confidence=0.1)]


# ---------------------------------------------------------------- corrected labels


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_last_landed_label_wins(spark, scale):
    _, records = duckdb_rows(data_dir(scale), "SELECT arrived_at, source_file, row_no, csv_text FROM landing_rows WHERE row_no > 1")
    _, before = duckdb_rows(data_dir(scale), "SELECT transaction_id, user_feedback_cat FROM transaction_analytics")
    last = {}
    for arrived, name, number, text in records:
        fields = next(csv.reader(io.StringIO(text, newline="")))
        if fields[0] and fields[5]:
            last[fields[0]] = max(last.get(fields[0], (arrived, "", -1, "")), (arrived, name, number, fields[5]))
    expected = Counter((key, last[key][3] if key in last else label) for key, label in before)
    found = maintenance.apply_label_corrections(spark, data_dir(scale)).select("transaction_id", "user_feedback_cat").collect()
    assert Counter(map(tuple, found)) == expected
    assert expected != Counter(before)


def test_second_correction_writes_nothing(spark):
    table = new_table(spark, [stored("a", "X", "Fuel"), stored("a", "X", None, 3), stored("b", "Y", None, 5)])
    corrections = spark.createDataFrame([("a", "Fees"), ("z", "Fuel")], "transaction_id string, label string")
    assert maintenance.correct_labels(table, corrections) == 2
    assert {(r["transaction_id"], r["user_feedback_cat"]) for r in table.read().collect()} == {("a", "Fees"), ("b", None)}
    assert maintenance.correct_labels(table, corrections) == 0


def test_spellings_of_several_categories_stay(spark):
    taxonomy = spark.createDataFrame([("Fuel",), ("Dining",), ("DINING",)], "category string")
    table = new_table(spark, [stored(str(i), "X", label, i, predicted=" fuel") for i, label in enumerate(["FUEL ", "dining", "", None, "Other", "Fuel"])])
    assert maintenance.standardize_stored_labels(table, taxonomy) == 6
    found = table.read().orderBy("transaction_id").collect()
    assert [r["user_feedback_cat"] for r in found] == ["Fuel", "dining", "", None, "Other", "Fuel"]
    assert {r["predicted_category"] for r in found} == {"Fuel"}
    assert maintenance.standardize_stored_labels(table, taxonomy) == 0


# ---------------------------------------------------------------- refresh


def test_a_stopped_refresh_is_finished_with_the_same_scores(spark, monkeypatch):
    table = new_table(spark, labelled_shops(600))
    model, write, calls = workspace.new_folder(spark, "model"), PartitionedTable.rewrite_partitions, []

    def stop_at_third(self, contents):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        write(self, contents)

    monkeypatch.setattr(PartitionedTable, "rewrite_partitions", stop_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        maintenance.refresh_table(table, model, rows_per_step=120)
    monkeypatch.setattr(PartitionedTable, "rewrite_partitions", write)
    monkeypatch.setattr(maintenance, "train_and_store", lambda *_: pytest.fail("trained again"))
    assert 0 < maintenance.refresh_table(table, model, rows_per_step=120) < 20
    rows = table.read().collect()
    assert len(rows) == 602
    scores = defaultdict(set)
    for row in rows:
        scores[row["normalized_desc"]].add((row["predicted_category"], row["confidence_score"], tuple(row["text_embedding"] or ())))
    assert scores.pop(None) == {("Old", 0.5, ())}
    assert all(len(found) == 1 for found in scores.values())
    assert all(1 / 3 <= score <= 1 and any(vector) for ((_, score, vector),) in scores.values())


def test_refresh_below_the_gate_changes_nothing(spark):
    table = new_table(spark, labelled_shops(499 - 1))
    before = Counter(str(row) for row in table.read().collect())
    with pytest.raises(ValueError, match="at least 500"):
        maintenance.refresh_table(table, workspace.new_folder(spark, "model"))
    assert Counter(str(row) for row in table.read().collect()) == before


# ---------------------------------------------------------------- rebuild


def test_rebuild_is_whole_or_not_at_all(spark, monkeypatch):
    prepare_session(spark)
    folder = workspace.new_folder(spark, "rebuild-test")
    versions = TableVersions(spark, f"{folder}/t", ANALYTICS_SCHEMA)
    raw = [("a", "05-03-2024", "shop", "1", "USD", None), ("b", "soon", "x", "-2.5", None, "Fuel"), ("b", "05-13-2024", "x", "1", None, None), (None, "", "", "NaN", None, None)]
    raw = spark.createDataFrame(raw, RAW_SCHEMA)
    old = spark.createDataFrame([stored("b", "X", "Fees"), stored("gone", "X", "Fees")], ANALYTICS_SCHEMA)
    table = maintenance.rebuild(raw, versions, old, f"{folder}/q1")
    first = {r["transaction_id"]: r for r in table.read().collect()}
    assert set(first) == {"a", "b"}
    assert (first["b"]["posting_date"], first["b"]["user_feedback_cat"], first["b"]["ingestion_timestamp"]) == (NOW.date(), "Fees", NOW)
    assert Counter(r["reason"] for r in spark.read.parquet(f"{folder}/q1").collect()) == {"bad_date": 1, "bad_amount": 1, "missing_id": 1}

    with monkeypatch.context() as stopped:
        stopped.setattr(workspace, "touch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            maintenance.rebuild(raw.limit(1), versions, old, f"{folder}/q2")
    assert versions.current().path == table.path
    again = maintenance.rebuild(raw, versions, table.read(), f"{folder}/q3")
    assert versions.current().path == again.path != table.path
    assert {r["transaction_id"]: r for r in again.read().collect()} == first


def test_the_catalog_follows_the_current_version(spark):
    prepare_session(spark)
    versions = TableVersions(spark, workspace.new_folder(spark, "versions") + "/t", ANALYTICS_SCHEMA)
    for count in (1, 3):
        rows = [stored(str(i), "X", None, i) for i in range(count)]
        versions.replace(spark.createDataFrame(rows, ANALYTICS_SCHEMA), catalog_name="versioned_analytics")
        assert spark.table("versioned_analytics").count() == count


# ---------------------------------------------------------------- monitoring


def broken(number, date, amount) -> set[str]:
    found = {"missing_id"} if number is None else set()
    text = (amount or "").strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text) or abs(float(text)) >= 1e29:
        found.add("bad_amount")
    if re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", date or ""):
        try:
            dt.datetime.strptime(date, "%d-%m-%Y")
        except ValueError:
            found.add("bad_date")
    return found
