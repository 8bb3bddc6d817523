"""Expressions over embedding vectors and class-probability lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vector_length(c: Column | str = "text_embedding") -> Column:
    """Number of elements; NULL for a NULL vector, 0 for []."""
    return F.array_size(_col(c))


def has_vector(c: Column | str = "text_embedding") -> Column:
    """True for a vector with at least one element (an all-zero fallback counts)."""
    return F.coalesce(F.array_size(_col(c)), F.lit(0)) > 0


def is_zero_vector(c: Column | str = "text_embedding") -> Column:
    """True for a non-empty vector whose elements all equal 0.0."""
    c = _col(c)
    return has_vector(c) & F.coalesce(F.forall(c, lambda x: x == F.lit(0.0)), F.lit(False))


def zero_vector(dim: int) -> Column:
    """An array of ``dim`` zeros: the fallback for a failed embedding."""
    return F.array_repeat(F.lit(0.0), dim)


def with_zero_fallback(c: Column | str, dim: int) -> Column:
    """The vector when it has elements, else ``dim`` zeros."""
    c = _col(c)
    return F.when(has_vector(c), c).otherwise(zero_vector(dim))


def top_probability(probs: Column | str) -> Column:
    """The largest non-NULL ``prob`` in an array of (label, prob); NULL when there is none."""
    return F.array_max(F.transform(_col(probs), lambda p: p["prob"]))


def top_label(probs: Column | str) -> Column:
    """A label holding the largest prob (ties: the smallest label)."""
    best = F.array_min(
        F.transform(
            F.filter(_col(probs), lambda p: p["prob"].isNotNull()),
            lambda p: F.struct((-p["prob"]).alias("neg_prob"), p["label"].alias("label")),
        )
    )
    return best["label"]
