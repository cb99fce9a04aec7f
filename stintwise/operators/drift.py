"""Distribution drift between two tables, or between one group and the rest of its table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode_outer,
    expr,
    greatest,
    grouping_id,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from stintwise.functions.numbers import clip, kolmogorov_sf
from stintwise.operators.distributions import SKETCH_ACCURACY, unpivot_values
from stintwise.operators.frames import fill_missing_groups
from stintwise.operators.ordered import cumulative_counts
from stintwise.operators.rates import unpivot_categories
from stintwise.sources.scratch import materialize

SKETCH_POINTS = 1000


def _union_train_test(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    train = train.select(*columns, lit(True).alias("in_train"))
    return train.unionByName(test.select(*columns, lit(False).alias("in_train")))


def ks_tests(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic and asymptotic p-value per column."""
    values = unpivot_values(
        _union_train_test(train, test, columns), columns, ["in_train"]
    )
    in_train = col("in_train")
    counts = cumulative_counts(
        values, ["feature"], "value", {"train": in_train, "test": ~in_train}
    )
    cdf_diff = try_divide("train_so_far", "train_total") - try_divide(
        "test_so_far", "test_total"
    )
    statistics = counts.groupBy("feature").agg(
        F.sum("train").alias("n_train"),
        F.sum("test").alias("n_test"),
        F.max(F.abs(cdf_diff)).alias("ks_stat"),
    )
    n_train = col("n_train").cast("double")
    n_test = col("n_test")
    z = col("ks_stat") * sqrt(try_divide(n_train * n_test, n_train + n_test))
    results = statistics.withColumn("z", z).withColumn(
        "p_value", kolmogorov_sf(col("z"))
    )
    return fill_missing_groups(
        results.drop("z"), "feature", columns, ["n_train", "n_test"]
    )


def estimate_group_drift(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Estimate each group's one-vs-rest Kolmogorov-Smirnov distance to within 0.003.

    A single pass reduces each group and column to ``SKETCH_POINTS`` equally weighted quantiles,
    whose CDF is within 0.0015 of the true CDF. The window functions run only on those points.
    """
    probabilities = ", ".join(
        f"{i / SKETCH_POINTS}D" for i in range(1, SKETCH_POINTS + 1)
    )
    quantiles = percentile_approx(
        "value", expr(f"array({probabilities})"), SKETCH_ACCURACY
    )
    points = (
        unpivot_values(df, columns, [group_col])
        .groupBy("feature", group_col)
        .agg(count("value").alias("n_group"), quantiles.alias("points"))
        .withColumn("n_all", F.sum("n_group").over(Window.partitionBy("feature")))
        .select(
            "feature",
            group_col,
            "n_group",
            (col("n_all") - col("n_group")).alias("n_others"),
            explode_outer("points").alias("value"),
        )
    )

    def cdf_diff(order: Column) -> Column:
        weight = F.sum("n_group")
        group_sum = weight.over(Window.partitionBy("feature", group_col).orderBy(order))
        rest_sum = weight.over(Window.partitionBy("feature").orderBy(order)) - group_sum
        return (
            try_divide(group_sum, "n_group") - try_divide(rest_sum, "n_others")
        ) / SKETCH_POINTS

    # The CDF difference peaks at one of the group's own points, in ascending or descending order.
    diffs = points.withColumn(
        "gap", greatest(cdf_diff(asc("value")), cdf_diff(desc("value")))
    )
    return diffs.groupBy(group_col, "feature", "n_group", "n_others").agg(
        clip(F.max("gap"), 0.0, 1.0).alias("approx_ks")
    )


def category_shares(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each category's share of train and test, and the maximum difference per column."""
    counts = materialize(
        unpivot_categories(
            _union_train_test(train, test, columns), columns, ["in_train"]
        )
        .groupBy("dimension", "category")
        .agg(
            count_if("in_train").alias("n_train"),
            count_if(~col("in_train")).alias("n_test"),
        )
    )

    def share(split: str) -> Column:
        return coalesce(try_divide(f"n_{split}", f"all_{split}"), lit(0.0))

    # Both broadcast tables have one row per compared column.
    totals = counts.groupBy("dimension").agg(
        F.sum("n_train").alias("all_train"), F.sum("n_test").alias("all_test")
    )
    shares = counts.join(broadcast(totals), "dimension").select(
        *counts.columns,
        share("train").alias("share_train"),
        share("test").alias("share_test"),
        F.abs(share("train") - share("test")).alias("abs_diff"),
    )
    max_diffs = shares.groupBy("dimension").agg(F.max("abs_diff").alias("max_abs_diff"))
    return shares.join(broadcast(max_diffs), "dimension")


def value_coverage(
    train: DataFrame, test: DataFrame, dimensions: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count each dimension's distinct values found in train only, in test only and in both.

    A dimension is a single column or a tuple of columns.
    """
    columns = list(
        dict.fromkeys(name for names in dimensions.values() for name in names)
    )

    def matches_dimension(names: Sequence[str]) -> Column:
        # The grouping ID is a bitmask with one bit set for each column the grouping set omits.
        set_id = sum(
            1 << bit for bit, name in enumerate(columns[::-1]) if name not in names
        )
        is_not_null = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))
        return (col("set_id") == set_id) & is_not_null

    dimension = coalesce(
        *[when(matches_dimension(dimensions[name]), name) for name in dimensions]
    )
    in_train = col("in_train")
    in_test = col("in_test")
    counts = (
        _union_train_test(train, test, columns)
        .groupingSets([list(names) for names in dimensions.values()], *columns)
        .agg(
            grouping_id().alias("set_id"),
            bool_or(~in_train).alias("in_test"),
            bool_or(in_train).alias("in_train"),
        )
        .groupBy(dimension.alias("dimension"))
        .agg(
            count_if(in_train & in_test).alias("n_both"),
            count_if(~in_test).alias("n_train_only"),
            count_if(~in_train).alias("n_test_only"),
        )
    )
    counts = fill_missing_groups(
        counts, "dimension", list(dimensions), counts.columns[1:]
    )
    return counts.withColumn(
        "same_values", col("n_train_only") + col("n_test_only") == 0
    )
