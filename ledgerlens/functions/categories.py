"""Category rules of the reporting view: a human label always beats a prediction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HISTORICAL = "Historical"
PREDICTED = "Predicted"
UNCATEGORIZED = "Uncategorized"


def final_category(label: Column | str = "user_feedback_cat", predicted: Column | str = "predicted_category") -> Column:
    """The human label when present ('' included), else the prediction."""
    return F.coalesce(F.col(label) if isinstance(label, str) else label,
                      F.col(predicted) if isinstance(predicted, str) else predicted)


def category_source(label: Column | str = "user_feedback_cat", predicted: Column | str = "predicted_category") -> Column:
    """'Historical' for a label, else 'Predicted' for a prediction, else 'Uncategorized'."""
    label = F.col(label) if isinstance(label, str) else label
    predicted = F.col(predicted) if isinstance(predicted, str) else predicted
    return (
        F.when(label.isNotNull(), F.lit(HISTORICAL))
        .when(predicted.isNotNull(), F.lit(PREDICTED))
        .otherwise(F.lit(UNCATEGORIZED))
    )


def has_prediction(predicted: Column | str = "predicted_category") -> Column:
    """True for a stored, non-empty prediction."""
    predicted = F.col(predicted) if isinstance(predicted, str) else predicted
    return F.coalesce(predicted, F.lit("")) != ""
