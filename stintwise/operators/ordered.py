"""Skew-tolerant window computations over ordered groups of any size.

A window function processes each group in a single task. That is the cheapest plan for one driver's
race of a few dozen laps, but not for a placeholder driver code covering a third of the table, or
for all of a model's scores. Such skewed groups are split into consecutive chunks that run in
parallel, with a small amount of state carried across chunk boundaries. Both plans return the same
rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    rank,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
)

from stintwise.functions.keys import SEED, seeded_hash
from stintwise.functions.numbers import is_true
from stintwise.operators.frames import task_count
from stintwise.session import max_window_rows, shuffle_partitions
from stintwise.sources.scratch import materialize

POSITION, SIZE = "_position", "_size"
GROUP, CHUNK = "_group", "_chunk"
# Chunks are hash-partitioned, so using several per shuffle partition balances task sizes.
CHUNKS_PER_PARTITION = 8
# Expected sample size per chunk, or per group whose size is exactly at the window limit.
N_SKEW_PROBES = 200

Columns = Mapping[str, Column]
WindowColumns = Callable[[WindowSpec], Columns]


class GroupWindows:
    """Window computations over groups that each fit in a single task."""

    def __init__(self, keys: Sequence[str], order: Sequence[Column]):
        self.window = Window.partitionBy(*keys).orderBy(*order)

    def nearby(
        self, df: DataFrame, max_offset: int, build_columns: WindowColumns
    ) -> DataFrame:
        """Add window columns that read at most ``max_offset`` preceding or following rows."""
        return df.withColumns(dict(build_columns(self.window)))

    def running(
        self, df: DataFrame, sums: Columns, maxima: Columns | None = None
    ) -> DataFrame:
        """Add running sums and maxima per group, up to and including the current row.

        Summed expressions must be non-null. Each sum also adds its group total as ``<name>_total``.
        """
        cumulative = _cumulative_frame(self.window)
        unbounded = _unbounded_frame(self.window)
        columns = {
            name: F.max(value).over(cumulative)
            for name, value in (maxima or {}).items()
        }
        for name, amount in sums.items():
            columns[name] = F.sum(amount).over(cumulative)
            columns[f"{name}_total"] = F.sum(amount).over(unbounded)
        return df.withColumns(columns)


class ChunkedWindows(GroupWindows):
    """Window computations partitioned by ``GROUP`` and a ``CHUNK`` that increases in sort order."""

    def __init__(self, order: Sequence[Column], chunk_rows: int | None = None):
        """``nearby`` requires ``chunk_rows``, the number of consecutive positions per chunk."""
        super().__init__([GROUP, CHUNK], order)
        self.chunk_rows = chunk_rows

    def chunk_of(self, position: Column) -> Column:
        return floor(position / self.chunk_rows)

    def nearby(
        self, df: DataFrame, max_offset: int, build_columns: WindowColumns
    ) -> DataFrame:
        # Replicate boundary rows into adjacent chunks as window context, then drop the copies.
        position = col(POSITION)
        chunk_ids = sequence(
            self.chunk_of(position - max_offset), self.chunk_of(position + max_offset)
        )
        # Fix the partition count: sorted rows compress so well that AQE would coalesce the chunks.
        n_tasks = shuffle_partitions(df.sparkSession)
        replicated_df = df.withColumn(CHUNK, explode(chunk_ids)).repartition(
            n_tasks, GROUP, CHUNK
        )
        windowed_df = super().nearby(replicated_df, max_offset, build_columns)
        return windowed_df.filter(col(CHUNK) == self.chunk_of(position))

    def running(
        self, df: DataFrame, sums: Columns, maxima: Columns | None = None
    ) -> DataFrame:
        chunk_window = Window.partitionBy(GROUP).orderBy(CHUNK)
        preceding_chunks = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_exprs, adjusted_exprs = {}, {}
        for name, value in (maxima or {}).items():
            carry_exprs[f"_before_{name}"] = F.max(F.max(value)).over(preceding_chunks)
            adjusted_exprs[name] = greatest(name, f"_before_{name}")
        for name, amount in sums.items():
            carry_exprs[f"_before_{name}"] = F.sum(F.sum(amount)).over(preceding_chunks)
            carry_exprs[f"_all_{name}"] = F.sum(F.sum(amount)).over(
                _unbounded_frame(chunk_window)
            )
            adjusted_exprs[name] = col(name) + coalesce(f"_before_{name}", lit(0))
            adjusted_exprs[f"{name}_total"] = col(f"_all_{name}")
        carry_df = df.groupBy(GROUP, CHUNK).agg(
            *[c.alias(name) for name, c in carry_exprs.items()]
        )
        per_chunk_df = super().running(df, sums, maxima)
        # A shuffle hash join reuses the window's partitioning. Without the hint, Spark may treat
        # the highly compressed rows as the smaller side and broadcast them to carry_df's only task.
        joined_df = per_chunk_df.join(carry_df.hint("shuffle_hash"), [GROUP, CHUNK])
        return joined_df.withColumns(adjusted_exprs).drop(*carry_exprs)


def apply_group_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    row_id: str,
    compute: Callable[[DataFrame, GroupWindows], DataFrame],
) -> DataFrame:
    """Apply ``compute`` to ordered groups, splitting those that are too large for one task.

    ``row_id`` breaks ties in the sort order. Rows that share it are assumed to be identical and are
    deduplicated. The input to ``compute`` includes each row's 1-based ``POSITION`` and its group's
    ``SIZE``. Groups that fit in a single task need only one shuffle and one sort.
    """
    order = [*order, col(row_id)]
    windows = GroupWindows(keys, order)
    small_df, large_df, n_large = _split_skewed_groups(df, keys)

    window = windows.window
    is_first_copy = row_number().over(window) == rank().over(window)
    numbered_df = (
        small_df.withColumns(
            {POSITION: dense_rank().over(window), "_is_first": is_first_copy}
        )
        .filter("_is_first")
        .drop("_is_first")
        .withColumn(POSITION, col(POSITION).cast("bigint"))
        .withColumn(SIZE, count("*").over(_unbounded_frame(window)))
    )
    result = compute(numbered_df, windows)
    if large_df is not None:
        n_chunks = _chunk_count(df, n_large)
        chunked_windows = ChunkedWindows(
            [col(POSITION)], chunk_rows=math.ceil(n_large / n_chunks)
        )
        numbered_df = _with_distributed_row_number(large_df.distinct(), order, n_chunks)
        numbered_df = numbered_df.withColumn(
            CHUNK, chunked_windows.chunk_of(col(POSITION))
        )
        result = result.unionByName(
            compute(numbered_df, chunked_windows).drop(GROUP, CHUNK)
        )
    return result.drop(POSITION, SIZE)


def cumulative_counts(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    conditions: Columns,
    descending: bool = False,
    few_ties: bool = False,
) -> DataFrame:
    """Return cumulative counts in value order, with one row per group and distinct finite value.

    For each named condition in ``conditions``, the result has ``<name>`` (rows with this value),
    ``<name>_so_far`` (rows up to and including it) and ``<name>_total``. Null values are not
    counted, but their group still appears in the result. Ties are aggregated before the shuffle and
    high-cardinality groups are split at quantiles, so no value distribution overloads a task.

    ``few_ties`` returns the same rows using a plan tuned for mostly distinct values: only hot
    values are pre-aggregated, and the task count scales with the input to bound task size.
    """
    is_not_null = col(value_col).isNotNull()
    filled_value = coalesce(col(value_col).cast("double"), lit(0.0))
    indicators = [
        is_true(is_not_null & cond).cast("bigint").alias(name)
        for name, cond in conditions.items()
    ]
    counts, n_tasks = df.select(*keys, filled_value.alias(value_col), *indicators), 0

    def aggregate_ties(counts_df: DataFrame) -> DataFrame:
        group_cols = [name for name in counts_df.columns if name not in conditions]
        return counts_df.groupBy(*group_cols).agg(
            *[F.sum(name).alias(name) for name in conditions]
        )

    def maybe_repartition_and_aggregate(
        counts_df: DataFrame, *partition_cols: str
    ) -> DataFrame:
        return (
            aggregate_ties(counts_df.repartition(n_tasks, *partition_cols))
            if few_ties
            else counts_df
        )

    counts = materialize(counts if few_ties else aggregate_ties(counts))
    if few_ties:
        n_tasks = task_count(df.sparkSession, counts.count())
        counts, hot_values_df, _ = _split_skewed_groups(
            counts, [*keys, value_col], n_tasks
        )
        if hot_values_df is not None:
            counts = counts.unionByName(
                materialize(aggregate_ties(hot_values_df.drop(GROUP)))
            )
    order = [desc(value_col) if descending else asc(value_col)]
    sums = {f"{name}_so_far": col(name) for name in conditions}
    small_df, large_df, n_large = _split_skewed_groups(counts, keys, n_tasks)

    result = GroupWindows(keys, order).running(
        maybe_repartition_and_aggregate(small_df, *keys), sums
    )
    if large_df is not None:
        chunked_df = with_quantile_chunks(
            large_df, n_large, value_col, descending, n_tasks
        )
        chunked_df = maybe_repartition_and_aggregate(chunked_df, GROUP, CHUNK)
        result = result.unionByName(
            ChunkedWindows(order).running(chunked_df, sums).drop(GROUP, CHUNK)
        )
    return result.withColumnsRenamed(
        {f"{name}_so_far_total": f"{name}_total" for name in conditions}
    )


def with_shuffled_position(
    df: DataFrame, keys: Sequence[str], row_id: str, seed: int, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, in a reproducible random order.

    Row hashes are uniformly distributed, so their leading bits split each group into even chunks.
    """
    row_hash = seeded_hash(seed, row_id)
    n_bits = (CHUNKS_PER_PARTITION * shuffle_partitions(df.sparkSession)).bit_length()
    chunked_df = df.withColumns(
        {GROUP: struct(*keys), CHUNK: shiftright(row_hash, 64 - n_bits)}
    )
    numbered_df = ChunkedWindows([row_hash, col(row_id)]).running(
        chunked_df, {output_col: lit(1)}
    )
    return numbered_df.select(*df.columns, output_col)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class _SkewSplit(NamedTuple):
    small: DataFrame
    large: DataFrame | None = None
    n_large: float = 0


def _split_skewed_groups(
    df: DataFrame, keys: Sequence[str], n_tasks: int = 0
) -> _SkewSplit:
    """Split off the rows of any skewed groups and tag them with a ``GROUP`` id.

    A group is skewed if it exceeds both the window limit and half an average shuffle partition.
    There are therefore at most two per partition, which bounds the broadcast size. Group sizes are
    estimated from a sample, which affects the choice of plan but never the result. ``n_tasks``
    overrides the session's shuffle partition count.
    """
    spark = df.sparkSession
    limit = max_window_rows(spark)
    fraction = min(1.0, N_SKEW_PROBES / limit)
    # Wrap the keys in a struct to make the join null-safe.
    group_key = struct(lit(0), *keys)
    sample_df = df.select(group_key.alias("_members_of")).sample(fraction, SEED)
    sizes = sample_df.groupBy("_members_of").agg((count("*") / fraction).alias("n"))
    if sizes.filter(col("n") > limit).isEmpty():
        return _SkewSplit(df)

    half_partition_rows = sizes.agg(F.sum("n")).scalar() / (
        2 * (n_tasks or shuffle_partitions(spark))
    )
    skewed_groups = sizes.filter(col("n") > greatest(lit(limit), half_partition_rows))
    skewed_groups = materialize(
        skewed_groups.withColumn(GROUP, monotonically_increasing_id())
    )
    n_large = skewed_groups.agg(F.sum("n")).first()[0]
    if n_large is None:
        return _SkewSplit(df)
    skewed_keys = broadcast(skewed_groups.drop("n"))
    join_condition = group_key == col("_members_of")
    large_df = df.join(skewed_keys, join_condition).drop("_members_of")
    return _SkewSplit(
        df.join(skewed_keys, join_condition, "left_anti"), large_df, n_large
    )


def _chunk_count(df: DataFrame, n_rows: float, n_tasks: int = 0) -> int:
    spark = df.sparkSession
    n_tasks = min(
        math.ceil(n_rows / max_window_rows(spark)), n_tasks or shuffle_partitions(spark)
    )
    return CHUNKS_PER_PARTITION * n_tasks


def with_quantile_chunks(
    df: DataFrame, n_rows: float, value_col: str, descending: bool, n_tasks: int = 0
) -> DataFrame:
    """Add a ``CHUNK`` by bucketing on approximate quantiles. The edges do not affect results."""
    n_chunks = _chunk_count(df, n_rows, n_tasks)
    sample_df = df.select(value_col).sample(
        min(1.0, N_SKEW_PROBES * n_chunks / n_rows), SEED
    )
    probabilities = [i / n_chunks for i in range(1, n_chunks)]
    edges = {
        -math.inf,
        *sample_df.approxQuantile(value_col, probabilities, 0.25 / n_chunks),
        math.inf,
    }
    chunked_df = Bucketizer(
        splits=sorted(edges), inputCol=value_col, outputCol=CHUNK
    ).transform(df)
    return chunked_df.withColumn(
        CHUNK, col(CHUNK).cast("int") * (-1 if descending else 1)
    )


def _with_distributed_row_number(
    df: DataFrame, order: Sequence[Column], n_partitions: int
) -> DataFrame:
    """Add ``POSITION`` and ``SIZE`` using a range-partitioned sort and per-partition offsets."""
    # Range boundaries are nondeterministic across attempts, so materialize before any use.
    sorted_df = materialize(
        df.repartitionByRange(n_partitions, GROUP, *order)
        .sortWithinPartitions(GROUP, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_index": monotonically_increasing_id()}
        )
    )
    range_window = Window.partitionBy(GROUP).orderBy("_range")
    n_rows = F.sum(count("*"))
    # Small enough to broadcast: at most one row per partition plus one per group.
    offsets = sorted_df.groupBy(GROUP, "_range").agg(
        (n_rows.over(_cumulative_frame(range_window)) - F.max("_index")).alias(
            "_offset"
        ),
        n_rows.over(_unbounded_frame(range_window)).alias(SIZE),
    )
    return (
        sorted_df.join(broadcast(offsets), [GROUP, "_range"])
        .withColumn(POSITION, col("_index") + col("_offset"))
        .drop("_range", "_index", "_offset")
    )
