"""Audits of per-car lap sequence consistency and of look-ahead leakage in features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from stintwise.functions.numbers import is_true
from stintwise.operators.features import (
    DRIVER_RACE_SEQUENCE,
    FeatureBuilder,
    SequenceSpec,
    with_lag_columns,
)
from stintwise.operators.ordered import POSITION, SIZE, GroupWindows
from stintwise.sources.schemas import EVENT_COLUMNS
from stintwise.sources.scratch import materialize

# Maximum rounding error of the source data: half a unit in its last decimal place.
DIFFERENCE_TOLERANCE = 0.0005
FEATURE_TOLERANCE = 1e-9


def _lag_diff(column: str) -> Column:
    return col(column).cast("double") - col(f"previous_{column}")


def _aggregate_to_rows(
    df: DataFrame, key_col: str, aggs_by_key: Mapping[str, list[Column]]
) -> DataFrame:
    """Compute lists of aggregates that share a schema in one pass, returning one row per key."""
    structs = [
        struct(lit(key).alias(key_col), *aggs) for key, aggs in aggs_by_key.items()
    ]
    return df.agg(array(*structs).alias("records")).select(inline("records"))


def audit_duplicate_lap_numbers(laps: DataFrame) -> DataFrame:
    """Report each event's longest sequence and its count of duplicate lap numbers within a car."""
    record_count = col("records")
    sequence_stats = (
        DRIVER_RACE_SEQUENCE.select(laps, [])
        .distinct()
        .groupBy(*DRIVER_RACE_SEQUENCE.keys, DRIVER_RACE_SEQUENCE.order)
        .agg(F.count("*").alias("records"))
        .groupBy(*DRIVER_RACE_SEQUENCE.keys)
        .agg(
            count_if(record_count > 1).alias("clashes"),
            F.sum(record_count - 1).alias("surplus"),
            F.sum(record_count).alias("records"),
        )
    )
    return sequence_stats.groupBy(*EVENT_COLUMNS).agg(
        F.sum(record_count).alias("n_records"),
        F.count("*").alias("n_sequences"),
        F.max(record_count).alias("max_sequence_rows"),
        F.min(struct(-record_count, "driver"))["driver"].alias("longest_driver"),
        F.sum("clashes").alias("n_clashing_laps"),
        F.sum("surplus").alias("n_surplus_records"),
    )


def audit_label_alignment(
    laps: DataFrame, label_col: str, offsets: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Measure how often the label matches the pit stop flag at each lap offset, per season.

    ``laps`` must be deduplicated. Records with the same lap number are aggregated first to avoid
    join fan-out.
    """
    flag = col("flag")
    lap_number = col(DRIVER_RACE_SEQUENCE.order)
    lap_counts = materialize(
        laps.groupBy(
            *DRIVER_RACE_SEQUENCE.keys,
            lap_number.cast("bigint").alias(DRIVER_RACE_SEQUENCE.order),
        ).agg(
            count_if(col(label_col) == 1).alias("ones"),
            count_if(col(label_col) == 0).alias("zeros"),
            F.max(when(col("pit_stop").isin(0, 1), col("pit_stop"))).alias("flag"),
        )
    ).withColumn("lap_offset", explode(lit(list(offsets))))
    join_keys = [*DRIVER_RACE_SEQUENCE.keys, DRIVER_RACE_SEQUENCE.order, "lap_offset"]
    n_labelled = col("ones") + col("zeros")
    shifted_flags = lap_counts.withColumn(
        DRIVER_RACE_SEQUENCE.order, lap_number - col("lap_offset")
    ).select(*join_keys, flag)

    def sum_if(count: Column, condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    n_matching = col("n_compared") - col("n_label_only") - col("n_flag_only")
    return (
        lap_counts.drop("flag")
        .filter(n_labelled > 0)
        # Force a sort-merge join: this data compresses so well that Spark would underestimate its
        # size and broadcast it.
        .join(shifted_flags.hint("merge"), join_keys, "left")
        .groupBy("race_year", "lap_offset")
        .agg(
            F.sum(n_labelled).alias("n_laps"),
            sum_if(n_labelled, flag.isNotNull()).alias("n_compared"),
            sum_if(col("ones"), flag == 1).alias("n_both"),
            sum_if(col("ones"), flag == 0).alias("n_label_only"),
            sum_if(col("zeros"), flag == 1).alias("n_flag_only"),
        )
        .withColumn("agreement", try_divide(n_matching, "n_compared"))
    )


def audit_decreases(
    laps: DataFrame,
    columns: Sequence[str],
    sequence: SequenceSpec = DRIVER_RACE_SEQUENCE,
) -> DataFrame:
    """Report how often and by how much each column decreases between adjacent sequence rows."""
    sequence_stats = (
        with_lag_columns(laps, columns, sequence)
        .groupBy(*sequence.keys)
        .agg(
            *[count_if(_lag_diff(name) < 0).alias(f"drops_{name}") for name in columns],
            *[F.max(-_lag_diff(name)).alias(f"fall_{name}") for name in columns],
        )
    )

    def build_aggs(name: str) -> list[Column]:
        has_decrease = col(f"drops_{name}") > 0
        return [
            F.count("*").alias("n_sequences"),
            count_if(has_decrease).alias("n_dropping"),
            avg(has_decrease.cast("int")).alias("dropping_share"),
            coalesce(F.sum(f"drops_{name}"), lit(0)).alias("n_drops"),
            F.max(when(has_decrease, col(f"fall_{name}"))).alias("largest_drop"),
        ]

    return _aggregate_to_rows(
        sequence_stats, "column_name", {name: build_aggs(name) for name in columns}
    )


def audit_lap_gaps(
    laps: DataFrame, sequence: SequenceSpec = DRIVER_RACE_SEQUENCE
) -> DataFrame:
    """Count how often each ``lap_step`` between adjacent rows occurs, and in how many sequences."""
    step_counts = materialize(
        with_lag_columns(laps, [sequence.order], sequence)
        .groupBy(
            *sequence.keys, _lag_diff(sequence.order).cast("int").alias("lap_step")
        )
        .count()
        .filter(col("lap_step").isNotNull())
        .groupBy("lap_step")
        .agg(F.sum("count").alias("n_pairs"), F.count("*").alias("n_sequences"))
    )
    total_pairs = step_counts.agg(F.sum("n_pairs")).scalar()
    return step_counts.withColumn("pair_share", col("n_pairs") / total_pairs)


def audit_difference_mismatches(
    laps: DataFrame,
    delta_sources: Mapping[str, str],
    sequence: SequenceSpec = DRIVER_RACE_SEQUENCE,
) -> DataFrame:
    """Count mismatches between each delta column and the row-to-row change in its source column.

    Consecutive laps are counted separately: a column that matches only on those was derived from
    laps that are missing from the table.
    """
    lagged_df = with_lag_columns(
        laps, [sequence.order, *delta_sources, *delta_sources.values()], sequence
    )
    spacing = when(_lag_diff(sequence.order) == 1, "consecutive").otherwise("other")
    mismatch_flags = [
        (F.abs(col(delta_col) - _lag_diff(source_col)) > DIFFERENCE_TOLERANCE).alias(
            delta_col
        )
        for delta_col, source_col in delta_sources.items()
    ]
    return (
        lagged_df.select(spacing.alias("spacing"), *mismatch_flags)
        .unpivot("spacing", None, "column_name", "mismatches")
        .dropna()
        .groupBy("column_name", "spacing")
        .agg(
            F.count("*").alias("n_compared"),
            count_if("mismatches").alias("n_mismatched"),
            avg(col("mismatches").cast("int")).alias("mismatch_share"),
        )
    )


def audit_resets_at_stops(
    laps: DataFrame,
    columns: Sequence[str],
    flag_col: str,
    sequence: SequenceSpec = DRIVER_RACE_SEQUENCE,
) -> DataFrame:
    """Report how often each column decreases on the rows where ``flag_col`` is 1."""
    stops = with_lag_columns(laps, [*columns, flag_col], sequence).filter(
        col(flag_col) == 1
    )

    def build_aggs(name: str) -> list[Column]:
        is_reset = _lag_diff(name) < 0
        return [
            F.count("*").alias("n_stops"),
            F.count(is_reset).alias("n_compared"),
            count_if(is_reset).alias("n_resets"),
            avg(is_reset.cast("int")).alias("reset_share"),
        ]

    return _aggregate_to_rows(
        stops, "column_name", {name: build_aggs(name) for name in columns}
    )


def audit_future_sensitivity(
    laps: DataFrame,
    build_features: FeatureBuilder,
    features: Sequence[str],
    replacements: Mapping[str, object],
    sequence: SequenceSpec = DRIVER_RACE_SEQUENCE,
) -> DataFrame:
    """Count the feature values that change when the second half of each sequence is perturbed.

    ``replacements`` maps every input column of ``build_features`` to its value in those rows.
    ``leaks`` is true if the feature changes in the first half. Both versions are computed on the
    same rows, so they share one shuffle and need no join.
    """

    def build_both_versions(df: DataFrame, windows: GroupWindows) -> DataFrame:
        df = df.withColumn("is_future", 2 * col(POSITION) > col(SIZE) + 1)
        original_df = build_features(df, windows).withColumnsRenamed(
            {f: f"original_{f}" for f in features}
        )
        perturbed_inputs = {
            name: when(col("is_future"), value).otherwise(col(name))
            for name, value in replacements.items()
        }
        return build_features(original_df.withColumns(perturbed_inputs), windows)

    def build_aggs(name: str) -> list[Column]:
        original = col(f"original_{name}")
        perturbed = col(name)
        is_future = col("is_future")
        exceeds_tolerance = is_true(F.abs(perturbed - original) > FEATURE_TOLERANCE)
        is_changed = exceeds_tolerance | (original.isNull() != perturbed.isNull())
        return [
            count_if(~is_future).alias("n_past"),
            count_if(is_future).alias("n_future"),
            count_if(~is_future & is_changed).alias("n_past_changed"),
            count_if(is_future & is_changed).alias("n_future_changed"),
        ]

    comparison_df = sequence.apply(
        sequence.select(laps, list(replacements)), build_both_versions
    )
    counts = _aggregate_to_rows(
        comparison_df, "feature", {name: build_aggs(name) for name in features}
    )
    return counts.withColumn("leaks", col("n_past_changed") > 0)
