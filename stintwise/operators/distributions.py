"""Medians, percentiles, correlations and label separation of numeric columns.

All operators expect finite or null values and ignore nulls on a per-column basis.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from stintwise.functions.numbers import clip_upper, pearson
from stintwise.operators.frames import create_literal_df, fill_missing_groups
from stintwise.operators.ordered import cumulative_counts
from stintwise.operators.ranking import rank_metrics

# The relative rank error of a percentile sketch is 1 / accuracy.
SKETCH_ACCURACY = 2000


def unpivot_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format: ``id_cols``, ``feature`` and ``value``."""
    numeric_df = df.select(*id_cols, *[col(name).cast("double") for name in columns])
    return numeric_df.unpivot(list(id_cols), list(columns), "feature", "value")


def _value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return cumulative_counts(df, keys, value_col, {"n": lit(True)}).filter(col("n") > 0)


def _median_from_counts(value_col: str, count_col: str = "n") -> Column:
    twice_cumulative = 2 * col(f"{count_col}_so_far")
    total = col(f"{count_col}_total")
    lower = F.min(when(twice_cumulative >= total, col(value_col)))
    upper = F.min(when(twice_cumulative > total, col(value_col)))
    return lower / 2 + upper / 2


def subset_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, subsets: Mapping[str, Column]
) -> DataFrame:
    """Compute the exact median per group for each named subset, or null if it has no values.

    Values are counted and sorted once for all subsets. Spark's built-in median aggregate would
    buffer an entire group in a single task.
    """
    medians = [_median_from_counts(value_col, name).alias(name) for name in subsets]
    return cumulative_counts(df, keys, value_col, subsets).groupBy(*keys).agg(*medians)


def outlier_profile(
    df: DataFrame, keys: Sequence[str], value_col: str, cap: float
) -> DataFrame:
    """Compute the mean, median and maximum per group, and the effect of clipping at ``cap``."""
    n = col("n")
    return (
        _value_counts(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_values"),
            (F.sum(n * col(value_col)) / F.sum(n)).alias("mean"),
            _median_from_counts(value_col).alias("median"),
            F.max(value_col).alias("max"),
            F.sum(when(col(value_col) > cap, n).otherwise(0)).alias("n_over_cap"),
            (F.sum(n * clip_upper(value_col, cap)) / F.sum(n)).alias("capped_mean"),
        )
    )


def approximate_percentiles(
    df: DataFrame, columns: Sequence[str], group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per column and group in a single pass using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = (
        unpivot_values(df, columns, [group_col])
        .groupBy("feature", group_col)
        .agg(
            count("value").alias("n_values"),
            percentile_approx("value", probabilities, SKETCH_ACCURACY).alias("values"),
        )
    )
    return sketches.select(
        "*", posexplode("values").alias("place", "approx_value")
    ).select(
        "feature",
        group_col,
        get(lit(list(percentiles)), "place").alias("percentile_no"),
        "n_values",
        "approx_value",
    )


def label_separation(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each column's univariate ROC AUC and its ``separation``, max(AUC, 1 - AUC)."""
    metrics = rank_metrics(
        unpivot_values(df, columns, [label_col]), ["feature"], "value", label_col
    )
    count_cols = ["n_positive", "n_negative"]
    separation = greatest("roc_auc", 1 - col("roc_auc")).alias("separation")
    return fill_missing_groups(
        metrics.select("feature", *count_cols, "roc_auc", separation),
        "feature",
        columns,
        count_cols,
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column pair's Pearson correlation over the ``n_rows`` where both are non-null.

    Pairs are stacked and aggregated map-side, so each task shuffles one partial result per pair.
    A separate aggregate expression per pair would make the plan too wide for code generation.
    """
    pairs = [
        {"pair": pair_id, "name_a": a, "name_b": b}
        for pair_id, (a, b) in enumerate(combinations(sorted(columns), 2))
    ]
    stack_args = ", ".join(
        "{pair}, `{name_a}`, `{name_b}`".format(**pair) for pair in pairs
    )
    correlations = (
        df.select(*[col(name).cast("double") for name in columns])
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .dropna()
        .groupBy("pair")
        .agg(count("*").alias("n_rows"), pearson(col("a"), col("b")).alias("pearson_r"))
    )
    pairs_df = create_literal_df(
        df.sparkSession, pairs, "pair int, name_a string, name_b string"
    )
    return (
        pairs_df.join(correlations, "pair", "left").drop("pair").fillna(0, ["n_rows"])
    )
