"""Cleaning rules on small hand-made rows, including malformed ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)
from pyspark.sql import functions as F

from ledgerlens.functions import cleaning

RUN_DATE = dt.date(2025, 1, 1)


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_posting_date_shapes(spark):
    texts = ["29-02-2024", "2024-02-29", "1-2-2024", "01/02/2024", " 01-02-2024", "01-02-2024\n", "", None, "05 Mar 2024"]
    out = one_col(spark, texts).select(cleaning.parse_posting_date("v", RUN_DATE)).collect()
    assert [r[0] for r in out] == [dt.date(2024, 2, 29)] + [RUN_DATE] * 8


@pytest.mark.parametrize("text", ["31-02-2024", "12-25-2024", "01-17-2024"])
def test_impossible_posting_date_fails(spark, text):
    with pytest.raises(SPARK_ERRORS):
        one_col(spark, [text]).select(cleaning.parse_posting_date("v", RUN_DATE)).collect()


def test_date_fallback_reasons(spark):
    texts = ["01-02-2024", None, "", "   ", " 01-02-2024 ", "2024-02-01", "31-02-2024"]
    out = [r[0] for r in one_col(spark, texts).select(cleaning.date_fallback_reason("v")).collect()]
    assert out == ["parsed", "null_date", "empty", "empty", "padded", "other_shape", "parsed"]


def test_description_normalisation(spark):
    texts = ["  pos  Cafe #1 ", "\ta\n", "   ", None, "straße é", " x ", 'say "hi", ok\r\n']
    out = [r[0] for r in one_col(spark, texts).select(cleaning.normalize_description("v")).collect()]
    assert out == ["POS  CAFE #1", "A", "", None, "STRASSE É", "X", 'SAY "HI", OK']
    again = [r[0] for r in spark.createDataFrame([(o,) for o in out], "v string").select(
        cleaning.normalize_description("v")).collect()]
    assert again == out


def test_amounts(spark):
    texts = ["-12.5", " 12.5 ", "1e3", "0.0000000005", ".5", "+7", "-0"]
    out = [r[0] for r in one_col(spark, texts).select(cleaning.normalize_amount("v")).collect()]
    assert out == [Decimal("12.5"), Decimal("12.5"), Decimal("1000"), Decimal("0.000000001"),
                   Decimal("0.5"), Decimal("7"), Decimal("0")]


@pytest.mark.parametrize("text", ["$5", "1,234.50", "12d", "NaN", "inf", "1e30", "1e29", None, "", "12.50d"])
def test_bad_amount_fails(spark, text):
    with pytest.raises(SPARK_ERRORS):
        one_col(spark, [text]).select(cleaning.normalize_amount("v")).collect()


def test_amount_validity_flags(spark):
    texts = ["$5.00", "1,234.50", "NaN", "12.50d", "", None, "9.99e28", "-3"]
    out = [r[0] for r in one_col(spark, texts).select(cleaning.is_valid_amount("v")).collect()]
    assert out == [False, False, False, False, False, False, True, True]


def test_required_column_guard(spark):
    with pytest.raises(SPARK_ERRORS):
        one_col(spark, [None]).select(cleaning.require_not_null(F.col("v"), "v")).collect()
