"""Column expressions for predictions with a ``y_true`` label and a ``y_score`` probability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from stintwise.functions.numbers import is_finite

DECISION_THRESHOLD = 0.5


def is_usable_score() -> Column:
    """Return whether the row has a valid label and a finite score."""
    return col("y_true").isin(0, 1) & is_finite("y_score")


def predicted_label() -> Column:
    return (col("y_score") >= DECISION_THRESHOLD).cast("int")


def is_misclassified() -> Column:
    return predicted_label() != col("y_true")
