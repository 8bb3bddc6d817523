"""Cleaning rules for raw transaction text, as Spark column expressions.

All of these stay inside the JVM (regular expressions, casts and
``raise_error``), so they run under whole-stage code generation and behave the
same whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.schemas import AMOUNT_TYPE

# Leading or trailing Unicode white space (spaces, tabs, CR, LF, NBSP, ...).
# \A and \z anchor at the true ends: Java's $ would also match before a final
# line break.
EDGE_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"

# The one date shape the export promises: dd-mm-yyyy in ASCII digits, nothing around it.
DAY_MONTH_YEAR = r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
# The same shape with white space around it (counted as "padded").
PADDED_DAY_MONTH_YEAR = r"\A\p{IsWhite_Space}*[0-9]{2}-[0-9]{2}-[0-9]{4}\p{IsWhite_Space}*\z"

# A plain decimal number: optional sign, digits with an optional fraction (or
# a fraction alone) and an optional exponent.
PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# DECIMAL(38,9) holds values below 10^29.
AMOUNT_LIMIT = 1e29


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), EDGE_WHITE_SPACE, "")


def normalize_description(c: Column | str) -> Column:
    """Trim surrounding white space and upper-case by full Unicode rules (ß -> SS)."""
    return F.upper(strip_white_space(c))


def is_day_month_year(c: Column | str) -> Column:
    """True when the text is exactly dd-mm-yyyy (false for NULL)."""
    return F.coalesce(_col(c).rlike(DAY_MONTH_YEAR), F.lit(False))


def day_month_year(c: Column | str) -> Column:
    """The date of a dd-mm-yyyy text, NULL when the shape is wrong or the date impossible."""
    c = _col(c)
    return F.when(is_day_month_year(c), F.try_to_date(c, "dd-MM-yyyy"))


def parse_posting_date(c: Column | str, run_date: dt.date) -> Column:
    """dd-mm-yyyy gives its date; any other text gives ``run_date``; an impossible date fails."""
    c = _col(c)
    parsed = F.try_to_date(c, "dd-MM-yyyy")
    return (
        F.when(~is_day_month_year(c), F.lit(run_date))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit("impossible posting date: "), c)))
        .otherwise(parsed)
    )


def date_fallback_reason(c: Column | str) -> Column:
    """Why a posting date text is or is not read: parsed, null_date, empty, padded, other_shape."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null_date"))
        .when(c.rlike(DAY_MONTH_YEAR), F.lit("parsed"))
        .when(strip_white_space(c) == "", F.lit("empty"))
        .when(c.rlike(PADDED_DAY_MONTH_YEAR), F.lit("padded"))
        .otherwise(F.lit("other_shape"))
    )


def signed_amount(c: Column | str) -> Column:
    """The amount text as a double when it has the plain-number shape, else NULL."""
    text = strip_white_space(c)
    return F.when(F.coalesce(text.rlike(PLAIN_NUMBER), F.lit(False)), text.try_cast("double"))


def is_valid_amount(c: Column | str) -> Column:
    """True when the amount text is a plain number whose absolute value is below 10^29."""
    return F.coalesce(F.abs(signed_amount(c)) < F.lit(AMOUNT_LIMIT), F.lit(False))


def amount_decimal(c: Column | str, absolute: bool) -> Column:
    """DECIMAL(38,9) (rounded half up) of a valid amount text, NULL for an invalid one."""
    value = signed_amount(c)
    if absolute:
        value = F.abs(value)
    return F.when(is_valid_amount(c), value.try_cast(AMOUNT_TYPE))


def normalize_amount(c: Column | str) -> Column:
    """Absolute amount as DECIMAL(38,9); anything but a plain number below 10^29 fails the job."""
    c = _col(c)
    return F.when(is_valid_amount(c), amount_decimal(c, absolute=True)).otherwise(
        F.raise_error(F.concat(F.lit("bad amount: "), F.coalesce(c, F.lit("NULL"))))
    )


def require_not_null(c: Column | str, name: str) -> Column:
    """Pass the value through, failing the job on NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {name}"))).otherwise(c)


def broken_rules() -> Column:
    """The load rules that a raw row breaks: an array of missing_id, bad_amount and bad_date."""
    impossible_date = is_day_month_year("posting_date") & day_month_year("posting_date").isNull()
    rules = {"missing_id": F.col("transaction_id").isNull(), "bad_amount": ~is_valid_amount("amount_ccy"), "bad_date": impossible_date}
    return F.array_compact(F.array(*(F.when(broken, F.lit(name)) for name, broken in rules.items())))
