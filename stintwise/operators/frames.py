"""DataFrame utilities shared by the other operators."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    desc,
    from_json,
    inline,
    isnan,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from stintwise.errors import DataCheckError
from stintwise.functions.numbers import finite_or_null
from stintwise.session import (
    max_broadcast_rows,
    max_distinct_values,
    max_task_rows,
    shuffle_partitions,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def struct_array_literal(records: Iterable[Mapping], schema: str) -> Column:
    """Build a literal array of structs with the given ``schema`` from a small set of records."""
    return from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of summary records.

    The records are embedded in the query plan as a single literal, because ``createDataFrame``
    would start a Python worker on every core each time the DataFrame is evaluated.
    """
    return spark.range(1, numPartitions=1).select(
        inline(struct_array_literal(records, schema))
    )


def content_checksum(df: DataFrame) -> str:
    """Compute a checksum independent of row order and partitioning. Rows must be distinct."""
    return "{}-{}".format(*df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first())


def floating_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in ("double", "float")]


def with_non_finite_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.withColumns({name: finite_or_null(name) for name in floating_columns(df)})


def with_nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, preserving infinities."""
    return df.withColumns(
        {name: when(~isnan(name), col(name)) for name in floating_columns(df)}
    )


def collect_bounded_summary(summary: DataFrame, column: str) -> list[Row]:
    """Collect a summary with one row per ``column`` value; raise above the cardinality limit."""
    limit = max_distinct_values(summary.sparkSession)
    rows = summary.take(limit + 1)
    if len(rows) > limit:
        raise DataCheckError(
            f"{column} has more than {limit} values; clean it, or raise "
            "spark.stintwise.maxDistinctValues"
        )
    return rows


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, such as a fold."""
    return sorted(
        row[0]
        for row in collect_bounded_summary(
            df.select(column).dropna().distinct(), column
        )
    )


def fill_missing_groups(
    summary: DataFrame, column: str, values: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return one summary row for each of ``values``, with zero ``count_cols`` for missing groups."""
    spark = summary.sparkSession
    groups_df = create_literal_df(
        spark, [{column: value} for value in values], f"{column} string"
    )
    return groups_df.join(summary, column, "left").fillna(0, list(count_cols))


def task_count(spark: SparkSession, n_rows: float) -> int:
    """Return a task count that keeps the cores busy and respects the per-task row limit."""
    min_tasks = min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return max(min_tasks, math.ceil(n_rows / max_task_rows(spark)))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input to bound partition size.

    Grouping by these keys then needs no further shuffle. This suits groups of only a few rows, for
    which Spark's partial aggregation would build a hash table as large as an entire file split.
    ``df`` is counted first, so it should be cheap to compute.
    """
    return df.repartition(task_count(df.sparkSession, df.count()), *keys)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, aggregating map-side before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_cols)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], size_col: str
) -> DataFrame:
    """Join one summary row per group back to ``df`` using a skew-tolerant join.

    ``size_col`` is the summary's group size column and is dropped from the result. Summaries of the
    largest groups are broadcast, up to a fixed limit, so those groups are not shuffled. Only the
    remaining groups, none of which can be a hot key, are shuffled by key.
    """
    keys = list(keys)
    summary = summary.withColumnRenamed(size_col, "_size")
    limit = max_broadcast_rows(df.sparkSession)
    if summary.count() <= limit:
        return df.join(broadcast(summary), keys).drop("_size")
    largest_groups = broadcast(summary.orderBy(desc("_size"), *keys).limit(limit))
    remaining_df = df.join(largest_groups, keys, "left_anti").join(summary, keys)
    return df.join(largest_groups, keys).unionByName(remaining_df).drop("_size")
