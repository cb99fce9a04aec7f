"""Positive label rates: overall, by category and by bin of a numeric column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, lit, stddev_samp, when

from stintwise.functions.binning import bin_index, equal_width_edges


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot non-null ``columns`` into ``dimension`` and ``category``, keeping ``id_cols``."""
    string_df = df.select(*id_cols, *[col(name).cast("string") for name in columns])
    categories = string_df.unpivot(
        list(id_cols), list(columns), "dimension", "category"
    )
    return categories.filter(col("category").isNotNull())


def label_aggregates(label_col: str) -> list[Column]:
    """Return the ``n_laps``, ``n_positive`` and ``pit_next_rate`` aggregates for a binary label."""
    return [
        count("*").alias("n_laps"),
        F.sum(label_col).alias("n_positive"),
        avg(label_col).alias("pit_next_rate"),
    ]


def label_distribution(laps: DataFrame, label_col: str) -> DataFrame:
    """Return the count and share of laps with a negative, positive, missing or invalid label."""
    label = col(label_col)
    label_class = (
        when(label.isNull(), "missing")
        .when(label == 0, "negative")
        .when(label == 1, "positive")
        .otherwise("invalid")
    )
    counts = laps.groupBy(label_class.alias("label_class")).agg(
        count("*").alias("n_laps")
    )
    all_classes_window = Window.partitionBy()
    return counts.withColumn(
        "lap_share", col("n_laps") / F.sum("n_laps").over(all_classes_window)
    )


def rates_by_category(
    laps: DataFrame, columns: Sequence[str], label_col: str, flag_col: str
) -> DataFrame:
    """Compute the label rate and pit stop rate per category of each column in one aggregation."""
    return (
        unpivot_categories(laps, columns, [label_col, flag_col])
        .groupBy("dimension", "category")
        .agg(*label_aggregates(label_col), avg(flag_col).alias("pit_stop_rate"))
    )


def rate_spread(laps: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute unweighted summary statistics of the label rate across each column's categories."""
    return (
        unpivot_categories(laps, columns, [label_col])
        .groupBy("dimension", "category")
        .agg(avg(label_col).alias("rate"))
        .groupBy("dimension")
        .agg(
            count("*").alias("n_categories"),
            avg("rate").alias("mean_rate"),
            stddev_samp("rate").alias("std_rate"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
    )


def rates_by_bin(
    laps: DataFrame, column: str, label_col: str, n_bins: int
) -> DataFrame:
    """Compute the label rate in equal-width bins over the range of a column's non-null values."""
    non_null_df = laps.filter(col(column).isNotNull())
    min_value, max_value = non_null_df.agg(F.min(column), F.max(column)).first()
    edges = equal_width_edges(float(min_value or 0), float(max_value or 0), n_bins)
    rates = non_null_df.groupBy(bin_index(col(column), edges[1:]).alias("bin_no")).agg(
        *label_aggregates(label_col)
    )
    return rates.select(
        "bin_no",
        get(lit(edges), col("bin_no") - 1).alias("lower_edge"),
        get(lit(edges), "bin_no").alias("upper_edge"),
        *rates.columns[1:],
    )
