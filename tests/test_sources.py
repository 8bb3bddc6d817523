"""Table setup and the taxonomy configuration file."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerlens import workspace
from ledgerlens.operators import incremental
from ledgerlens.plans.reporting import publish_view, report_rows, setup_tables, taxonomy_membership
from ledgerlens.schemas import RAW_SCHEMA
from ledgerlens.sources.catalog import ensure_tables
from ledgerlens.sources.taxonomy import read_taxonomy_json


def test_setup_is_idempotent(spark):
    root = workspace.new_folder(spark, "setup")
    history, table = ensure_tables(spark, root)
    assert table.read().count() == 0 and history.read().count() == 0
    history.write_load(spark.createDataFrame([("T1", "01-01-2024", "x", "1", "USD", None)], RAW_SCHEMA), "first")
    history2, table2 = ensure_tables(spark, root)
    assert history2.read().count() == 1 and table2.read().count() == 0


def test_namespace_keeps_rows_and_its_view_follows(spark, small_dir):
    found = setup_tables(spark, small_dir).collect()
    assert len(found) == 6 + 9 + 9
    given = spark.read.parquet(f"{small_dir}/transaction_analytics.parquet").count()
    assert {r["rows"] for r in found if r["object_name"] != "raw_transactions"} == {given}


def test_published_view_shows_later_appends(spark):
    path = workspace.new_folder(spark, "view-test")
    row = spark.createDataFrame([("T1", None, None)], "transaction_id string, user_feedback_cat string, predicted_category string")
    columns = ["posting_date", "normalized_desc", "transaction_amount", "confidence_score"]
    row = row.withColumns({c: F.lit(1) for c in columns})
    row.write.parquet(path)
    view = publish_view(spark, path, "view_test")
    assert view.count() == 1
    row.write.mode("append").parquet(path)
    assert spark.table("view_test").count() == 2
    row.withColumn("user_feedback_cat", F.lit("Fuel")).write.mode("overwrite").parquet(path)
    assert [r["final_category"] for r in spark.table("view_test").collect()] == ["Fuel"]


def test_taxonomy_from_json_changes_membership(spark, tmp_path):
    path = tmp_path / "taxonomy.json"
    path.write_text(json.dumps({"Groceries": [], "Fuel": ["petro"], "Dining": []}))
    taxonomy = read_taxonomy_json(spark, str(path))
    assert sorted(r["category"] for r in taxonomy.collect()) == ["Dining", "Fuel", "Groceries"]
    rows = spark.createDataFrame(
        [("a", None, "Fuel"), ("b", "groceries", None), ("c", None, None)],
        "transaction_id string, user_feedback_cat string, predicted_category string",
    )
    for c in ["posting_date", "normalized_desc", "transaction_amount", "confidence_score"]:
        rows = rows.withColumn(c, rows["transaction_id"].cast("string").substr(0, 0))
    got = {r["final_category"]: r["in_taxonomy"] for r in taxonomy_membership(report_rows(rows), taxonomy).collect()}
    assert got == {"Fuel": True, "groceries": False, None: None}
    path.write_text(json.dumps({"groceries": []}))
    got = {r["final_category"]: r["in_taxonomy"] for r in taxonomy_membership(report_rows(rows), read_taxonomy_json(spark, str(path))).collect()}
    assert got == {"Fuel": False, "groceries": True, None: None}
    assert incremental.ID == "transaction_id"
