"""Repairs of posting dates and vectors from stored data. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens import workspace
from ledgerlens.plans import repairs
from ledgerlens.plans.common import prepare_session
from ledgerlens.plans.loading import analytics_store
from ledgerlens.schemas import ANALYTICS_SCHEMA
from ledgerlens.sources.table_store import StageInterrupted
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

RUN = dt.datetime(2024, 5, 1, 9)


def table_of(spark, rows: list[tuple]):
    """A table of (id, date, description, ingestion time, vector)."""
    prepare_session(spark)
    table = analytics_store(spark, workspace.new_folder(spark, "repairs-test") + "/t")
    full = [(key, day, desc, Decimal("1"), None, None, None, seen, vector) for key, day, desc, seen, vector in rows]
    table.create(spark.createDataFrame(full, ANALYTICS_SCHEMA))
    return table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repairs_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(repairs.repair_posting_dates(spark, folder), folder, repairs.REPAIR_POSTING_DATES_SQL)
    assert_same_rows(repairs.reuse_stored_vectors(spark, folder), folder, repairs.REUSE_STORED_VECTORS_SQL)


def test_date_forms(spark):
    prepare_session(spark)
    texts = {
        " 5-3-2024\t": dt.date(2024, 3, 5), "05/03/2024": dt.date(2024, 3, 5), "5 mAr 2024": dt.date(2024, 3, 5), "2024-02-29": dt.date(2024, 2, 29),
        "29-02-2023": None, "5-3/2024": None, "2024-3-5": None, "5 March 2024": None, "5  Mar 2024": None, "": None, "x": None,
    }
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {r[0]: r[1] for r in rows.select("text", repairs.written_date("text")).collect()} == texts


def test_a_stopped_date_repair_is_finished_by_the_next(spark):
    """The run date loses all its rows, so its partition must be empty afterwards."""
    day, other = RUN.date(), dt.date(2024, 3, 5)
    table = table_of(spark, [("a", day, "X", RUN, None), ("b", day, "Y", RUN, None), ("c", other, "Z", RUN, None), ("d", dt.date(2024, 4, 1), "Z", RUN, None)])
    raw = spark.createDataFrame(
        [("a", "5 Mar 2024"), ("a", "05/03/2024"), ("b", "2024-04-30"), ("b", None), ("c", "1-1-2024"), (None, "1-1-2024")],
        "transaction_id string, posting_date string",
    )
    with pytest.raises(StageInterrupted):
        repairs.repair_dates(table, raw, interrupt_after_stage=True)
    assert table.read().where("posting_date = '2024-05-01'").count() == 2
    assert repairs.repair_dates(table, raw) == 0
    found = {r["transaction_id"]: r["posting_date"] for r in table.read().collect()}
    assert found == {"a": other, "b": dt.date(2024, 4, 30), "c": other, "d": dt.date(2024, 4, 1)}
    assert table.read().count() == 4


def test_several_offers_leave_the_date(spark):
    table = table_of(spark, [("a", RUN.date(), "X", RUN, None), ("b", RUN.date(), "X", RUN, None)])
    raw = spark.createDataFrame([("a", "1-1-2024"), ("a", "2-1-2024"), ("b", "1-5-2024")], "transaction_id string, posting_date string")
    assert repairs.repair_dates(table, raw) == 0


def test_the_latest_usable_vector_is_reused(spark):
    late, day = dt.datetime(2024, 6, 1), dt.date(2024, 1, 1)
    table = table_of(spark, [
        ("a", day, "X", RUN, [1.0, 0.0]), ("b", day, "X", late, [0.5, 0.5]), ("b", day, "X", late, [0.5, 0.7]), ("a", day, "X", late, [9.0, 9.0]),
        ("z", day, "X", dt.datetime(2024, 7, 1), [0.0, 0.0]), ("y", day, "X", dt.datetime(2024, 7, 1), [1.0, None]),
        ("n", day, "X", dt.datetime(2024, 7, 1), [float("nan"), 1.0]), ("w", dt.date(2024, 2, 1), "X", RUN, None),
        ("v", dt.date(2024, 2, 2), "X", RUN, []), ("u", dt.date(2024, 2, 3), "Y", RUN, None), ("t", dt.date(2024, 2, 3), None, RUN, None),
    ])
    assert repairs.reuse_vectors(table, dim=2) == 2
    found = {r["transaction_id"]: r["text_embedding"] for r in table.read().where("posting_date > '2024-01-31'").collect()}
    assert found == {"w": [0.5, 0.7], "v": [0.5, 0.7], "u": None, "t": None}
    assert repairs.reuse_vectors(table, dim=2) == 0


def test_reused_vectors_join_their_rows_after_the_shuffle(spark, monkeypatch):
    day = dt.date(2024, 1, 1)
    table = table_of(spark, [("a", day, "X", RUN, [1.0, 0.0]), ("b", day, "X", RUN, None), ("c", day, "X", RUN, []), ("d", day, "Y", RUN, None)])
    gathered, rewrite = {}, table.rewrite_partitions

    def watched(contents, *args, **more):
        gathered.update((r["transaction_id"], r["text_embedding"]) for r in contents.collect())
        rewrite(contents, *args, **more)

    monkeypatch.setattr(table, "rewrite_partitions", watched)
    assert repairs.reuse_vectors(table, dim=2) == 1
    assert gathered == {"b": None, "c": [], "d": None}
    found = {r["transaction_id"]: r["text_embedding"] for r in table.read().collect()}
    assert found == {"a": [1.0, 0.0], "b": [1.0, 0.0], "c": [1.0, 0.0], "d": None}
