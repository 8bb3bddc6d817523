"""Joins that stay balanced when one key holds a large share of the rows.

A merchant descriptor can be a tenth or a third of all transactions. Joining
per-description results (one row per description) back to the transactions
on the description would send every row of that descriptor to one task.
``salted_lookup_join`` splits each hot key over several tasks: the rows of a
hot key get a salt in ``[0, splits)``, derived from the row's own columns so
that it is stable under task retries, and the single lookup row of that key is
replicated ``splits`` times. Keys that are not hot get salt 0 and join as usual.

Hot keys come from exact per-key counts that the caller already has (the
distinct step that produced the lookup side). They stay a DataFrame, whatever
their number: it is broadcast when its measured size allows, and otherwise
joined like any table, where adaptive execution splits the skewed side. A
lookup side whose counted size bound is small is broadcast instead, which needs
no salting at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_SPLIT = 500_000
# A lookup side is broadcast when its size bound is under this limit: the
# measured bytes of its keys plus (number of keys) x (bound for the rest of a
# row); the default bound covers a 768-double vector and row overhead.
DEFAULT_LOOKUP_ROW_BYTES = 768 * 8 + 64
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def hot_keys(key_counts: DataFrame, key: str, count_col: str, rows_per_split: int) -> DataFrame:
    """Keys with more than ``rows_per_split`` rows and their number of splits."""
    return key_counts.where(F.col(count_col) > rows_per_split).select(
        key, F.ceil(F.col(count_col) / F.lit(rows_per_split)).cast("int").alias("__splits")
    )


def table_bytes(keys: DataFrame, key: str, row_bytes: int) -> int:
    """Measured bytes of the key column plus ``row_bytes`` for the rest of each row."""
    size = keys.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length(key)), F.lit(0)).alias("key_bytes")).first()
    return size["key_bytes"] + size["n"] * row_bytes


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    key_counts: DataFrame,
    count_col: str = "rows",
    how: str = "inner",
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    lookup_row_bytes: int = DEFAULT_LOOKUP_ROW_BYTES,
    broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join ``rows`` with ``lookup`` (one row per key) on ``key``, splitting hot keys.

    ``key_counts`` holds the number of ``rows`` per key in ``count_col``. When
    the measured key bytes plus the number of keys times ``lookup_row_bytes``
    (the bound for the rest of a lookup row) fit ``broadcast_limit_bytes``, the
    lookup is broadcast and no side is shuffled; otherwise the join is a
    shuffle join with hot keys salted.
    """
    if table_bytes(key_counts, key, lookup_row_bytes) <= broadcast_limit_bytes:
        return rows.join(F.broadcast(lookup), on=key, how=how)
    hot = hot_keys(key_counts, key, count_col, rows_per_split)
    hot_bytes = table_bytes(hot, key, 64)
    if not hot_bytes:
        return rows.join(lookup, on=key, how=how)
    if hot_bytes <= broadcast_limit_bytes:
        hot = F.broadcast(hot)
    splits = F.coalesce(F.col("__splits"), F.lit(1))
    row_cols = [F.col(c) for c in rows.columns]
    salted_rows = rows.join(hot, on=key, how="left").withColumn(
        "__salt", F.pmod(F.xxhash64(*row_cols), splits.cast("long")).cast("int")
    )
    salted_lookup = lookup.join(hot, on=key, how="left").withColumn(
        "__salt", F.explode(F.sequence(F.lit(0), splits - 1))
    )
    return salted_rows.join(salted_lookup.drop("__splits"), on=[key, "__salt"], how=how).drop("__salt", "__splits")
