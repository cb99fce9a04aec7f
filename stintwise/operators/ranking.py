"""ROC AUC, average precision and their curves, for any grouping of scored rows.

Spark's ``BinaryClassificationEvaluator`` handles one group at a time, downsamples the curve, and
interpolates the area under the precision-recall curve, which is not average precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    floor,
    lit,
    struct,
    try_divide,
    when,
)

from stintwise.functions.numbers import clip, is_true
from stintwise.functions.predictions import DECISION_THRESHOLD
from stintwise.operators.ordered import GroupWindows, cumulative_counts
from stintwise.sources.scratch import materialize

SCORE_BINS = 2048


def _label_conditions(label_col: str) -> dict[str, Column]:
    return {"positives": col(label_col) == 1, "negatives": col(label_col) == 0}


def _pair_fraction(pair_count: Column) -> Column:
    """Return the fraction of all positive-negative pairs, using doubles to avoid long overflow."""
    return try_divide(
        F.sum(pair_count), F.sum("positives").cast("double") * F.sum("negatives")
    )


def _mean_over_positives(value: Column) -> Column:
    return try_divide(F.sum(col("positives") * value), F.sum("positives"))


def _precision() -> Column:
    return try_divide(
        "positives_so_far", col("positives_so_far") + col("negatives_so_far")
    )


def _roc_auc() -> Column:
    # For each negative, count the positives with a higher score plus half of the tied positives.
    return _pair_fraction(
        col("negatives") * (col("positives_so_far") - col("positives") / 2)
    )


def rank_metrics(
    df: DataFrame,
    keys: Sequence[str] = (),
    score_col: str = "y_score",
    label_col: str = "y_true",
    few_ties: bool = False,
) -> DataFrame:
    """Compute exact ranking metrics and the confusion matrix for each group.

    ``roc_auc`` is null unless both labels occur, and ``pr_auc`` (average precision) is null without
    positives. Scores must be finite or null; rows with a null score are ignored.
    ``few_ties`` selects a plan optimized for many scores that are mostly distinct within a group.
    """
    conditions = _label_conditions(label_col)
    cumulative_df = cumulative_counts(
        df, keys, score_col, conditions, descending=True, few_ties=few_ties
    )
    predicted_positive = col(score_col) >= DECISION_THRESHOLD

    def sum_if(name: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(name))), lit(0))

    metrics = cumulative_df.groupBy(*keys).agg(
        sum_if("positives", predicted_positive).alias("true_pos"),
        sum_if("negatives", predicted_positive).alias("false_pos"),
        sum_if("positives", ~predicted_positive).alias("false_neg"),
        sum_if("negatives", ~predicted_positive).alias("true_neg"),
        _roc_auc().alias("roc_auc"),
        _mean_over_positives(_precision()).alias("pr_auc"),
    )
    n_positive = col("true_pos") + col("false_neg")
    n_negative = col("false_pos") + col("true_neg")
    n_errors = col("false_pos") + col("false_neg")
    return metrics.withColumns(
        {
            "n_rows": n_positive + n_negative,
            "n_positive": n_positive,
            "n_negative": n_negative,
            "n_errors": n_errors,
            "error_rate": try_divide(n_errors, n_positive + n_negative),
            "pos_rate": try_divide(n_positive, n_positive + n_negative),
        }
    )


def curve_points(
    df: DataFrame,
    keys: Sequence[str] = (),
    score_col: str = "y_score",
    label_col: str = "y_true",
) -> DataFrame:
    """Return each group's ROC and precision-recall curves, with one point per distinct score."""
    cumulative_df = cumulative_counts(
        df, keys, score_col, _label_conditions(label_col), descending=True
    )
    return cumulative_df.filter(col("positives") + col("negatives") > 0).select(
        *keys,
        col(score_col).alias("threshold"),
        col("positives_so_far").alias("true_pos"),
        col("negatives_so_far").alias("false_pos"),
        try_divide("positives_so_far", "positives_total").alias("recall"),
        try_divide("negatives_so_far", "negatives_total").alias("false_pos_rate"),
        _precision().alias("precision_at"),
    )


def _binned_metrics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate the metrics by treating scores in a bin as tied, and add their error bounds."""
    conditions = _label_conditions("y_true")
    score_bin = floor(clip("y_score", 0.0, 1.0) * SCORE_BINS).alias("score_bin")
    histogram = df.groupBy(*keys, score_bin).agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
        (F.min("y_score") < F.max("y_score")).cast("double").alias("order_unknown"),
    )
    cumulative_df = GroupWindows(keys, [desc("score_bin")]).running(
        histogram, {f"{name}_so_far": col(name) for name in conditions}
    )
    positives = col("positives")
    negatives = col("negatives")
    order_unknown = col("order_unknown")
    true_pos = col("positives_so_far")
    false_pos = col("negatives_so_far")
    max_precision = try_divide(true_pos, true_pos + false_pos - negatives)
    min_precision = (true_pos - positives + 1) / (true_pos - positives + 1 + false_pos)
    return cumulative_df.groupBy(*keys).agg(
        F.sum(positives + negatives).alias("n_rows"),
        F.sum(positives).alias("n_positive"),
        _roc_auc().alias("roc_auc"),
        _mean_over_positives(_precision()).alias("pr_auc"),
        _pair_fraction(order_unknown * positives * negatives / 2).alias(
            "roc_auc_error"
        ),
        _mean_over_positives(order_unknown * (max_precision - min_precision)).alias(
            "pr_auc_error"
        ),
    )


def estimate_rank_metrics(
    df: DataFrame,
    keys: Sequence[str],
    roc_tolerance: float = 0.002,
    pr_tolerance: float = 0.01,
) -> DataFrame:
    """Estimate ROC AUC and average precision within guaranteed absolute tolerances.

    Uses a fixed-bin histogram per group to avoid sorting all scores. The histogram also provides
    error bounds, and only groups whose bounds exceed a tolerance fall back to exact computation.
    """
    output_cols = [*keys, "n_rows", "n_positive", "roc_auc", "pr_auc"]
    estimates = materialize(_binned_metrics(df, keys))
    exceeds_tolerance = is_true(
        (col("roc_auc_error") > roc_tolerance) | (col("pr_auc_error") > pr_tolerance)
    )
    accepted_df = estimates.filter(~exceeds_tolerance).select(*output_cols)
    fallback_groups = estimates.filter(exceeds_tolerance).select(
        struct(*keys).alias("_group")
    )
    if fallback_groups.isEmpty():
        return accepted_df
    fallback_df = df.join(fallback_groups, struct(*keys) == col("_group"), "left_semi")
    return accepted_df.unionByName(
        rank_metrics(fallback_df, keys, few_ties=True).select(*output_cols)
    )
