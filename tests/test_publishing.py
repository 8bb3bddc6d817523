"""Changes of the reporting view between runs. All rows but those of the last test are made up."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerlens import workspace
from ledgerlens.operators.incremental import LoadRejected
from ledgerlens.plans import publishing
from ledgerlens.plans.loading import copy_analytics
from ledgerlens.plans.common import prepare_session
from ledgerlens.plans.reporting import report_rows
from ledgerlens.sources.tables import MODEL_SCORES, RAW, read_table

SCHEMA = "transaction_id string, final_category string, confidence_score double"


def test_changes_are_multisets_of_rows_by_id(spark):
    before = [("same", "A", 0.5), ("same", "A", 0.5), ("fewer", "A", None), ("fewer", "A", None), ("new value", None, None), (None, "A", 1.0), ("twin", "B", 0.1)]
    after = [("same", "A", 0.5), ("same", "A", 0.5), ("fewer", "A", None), ("new value", "B", 0.9), (None, "A", 1.0), (None, "C", 1.0), ("twin", "B", 0.1), ("new", "C", None), ("new", "C", None)]
    found = publishing.view_changes(spark.createDataFrame(before, SCHEMA), spark.createDataFrame(after, SCHEMA)).collect()
    assert Counter(map(tuple, found)) == Counter([
        ("fewer", "A", None, "update"), ("new value", "B", 0.9, "update"), (None, "A", 1.0, "update"), (None, "C", 1.0, "update"),
        ("new", "C", None, "insert"), ("new", "C", None, "insert"),
    ])


def test_a_copy_of_the_view_follows_the_published_changes(spark, small_dir):
    prepare_session(spark)
    table = copy_analytics(spark, small_dir, "publishing-test")
    raw, scores = (read_table(spark, small_dir, name) for name in (RAW, MODEL_SCORES))
    feed = publishing.ViewFeed(spark, workspace.new_folder(spark, "feed-test"))
    old = [tuple(r) for r in feed.publish(report_rows(table.read())).drop("change").collect()]
    assert len(old) == table.read().count()
    garbage = spark.createDataFrame([("BAD", "01-01-2024", "X", "free", None, None)], raw.schema)
    with pytest.raises(LoadRejected):
        publishing.load_and_publish(table, garbage, scores, feed)
    assert feed.latest() == 1
    changes = publishing.load_and_publish(table, raw, scores, feed).collect()
    ids, stored = {r["transaction_id"] for r in changes}, {row[0] for row in old}
    assert all((r["change"] == "update") == (r["transaction_id"] in stored) for r in changes)
    assert {r["change"] for r in changes} == {"insert", "update"}
    copied = Counter(row for row in old if row[0] not in ids) + Counter(tuple(r)[:-1] for r in changes)
    assert copied == Counter(map(tuple, report_rows(table.read()).collect()))
    assert publishing.load_and_publish(table, raw, scores, feed).count() == 0
