"""Jobs that audit source columns and engineered features for target and look-ahead leakage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lead, lit, when

from stintwise.errors import DataCheckError
from stintwise.operators import sequence_audits as audits
from stintwise.operators.distributions import label_separation
from stintwise.operators.features import (
    CANDIDATE_FEATURES,
    DRIVER_RACE_SEQUENCE,
    HISTORY_FEATURES,
    compute_features,
)
from stintwise.operators.frames import union_all
from stintwise.operators.ordered import GroupWindows
from stintwise.operators.validation import has_leakage_hint
from stintwise.sources.schemas import LABEL, NUMERIC_COLUMNS, SEQUENCE_COLUMNS
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import (
    LAP_TABLES,
    read_distinct_laps,
    read_labelled_laps,
    read_table,
)
from stintwise.sources.workspace import Workspace

# Expected behaviour of the source columns within a driver's race, as implied by their names.
MONOTONIC_COLUMNS = ("stint", "race_progress")
RESETTING_COLUMNS = ("tyre_life", "cumulative_degradation")
DELTA_SOURCE_COLUMNS = {
    "position_change": "track_position",
    "lap_time_delta": "lap_time_s",
}

# A single column that separates the classes this well almost certainly leaks the label.
LEAKAGE_SEPARATION_THRESHOLD = 0.95
# Tolerated violation rate, since lap gaps and recording errors also affect valid columns.
MAX_VIOLATION_RATE = 0.1

FUTURE_REPLACEMENT_VALUES = {"lap_time_s": 999.0, "tyre_life": 0.0, "pit_stop": 1}
LEAKY_CONTROL_FEATURE = "next_lap_time"


def sequence_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each driver code identifies one car per event, across train and test."""
    tables = [read_table(spark, data_dir, name) for name in LAP_TABLES.values()]
    return audits.audit_duplicate_lap_numbers(
        union_all(DRIVER_RACE_SEQUENCE.select(laps, []) for laps in tables)
    )


def monotonicity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often stint and race progress decrease; both should be non-decreasing."""
    return audits.audit_decreases(
        read_table(spark, data_dir, "laps_train"), MONOTONIC_COLUMNS
    )


def lap_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lap gaps between rows that history features treat as consecutive."""
    return audits.audit_lap_gaps(read_table(spark, data_dir, "laps_train"))


def derived_column_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source's delta columns with the differences between consecutive rows."""
    return audits.audit_difference_mismatches(
        read_table(spark, data_dir, "laps_train"), DELTA_SOURCE_COLUMNS
    )


def reset_coincidence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that tyre age and degradation reset on rows flagged as pit stops."""
    laps = read_table(spark, data_dir, "laps_train")
    return audits.audit_resets_at_stops(laps, RESETTING_COLUMNS, "pit_stop")


def implied_race_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the race length implied by ``race_progress`` varies in a driver's race."""
    laps = read_distinct_laps(
        spark, data_dir, *SEQUENCE_COLUMNS, "lap_number", "race_progress"
    )
    race_length = col("lap_number") / col("race_progress")
    return (
        laps.filter(col("race_progress") > 0)
        .groupBy(*SEQUENCE_COLUMNS)
        .agg(
            count("*").alias("n_laps"),
            F.min(race_length).alias("min_length"),
            F.max(race_length).alias("max_length"),
            (F.max(race_length) - F.min(race_length)).alias("length_spread"),
        )
    )


def _compute_features_with_control(laps: DataFrame, windows: GroupWindows) -> DataFrame:
    return windows.nearby(
        compute_features(laps, windows),
        1,
        lambda window: {LEAKY_CONTROL_FEATURE: lead("lap_time_capped").over(window)},
    )


def future_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perturb each driver's later laps and fail if any feature of an earlier lap changes.

    A positive control that deliberately reads the next lap shows that the audit detects leakage.
    """
    features = [*HISTORY_FEATURES, *CANDIDATE_FEATURES, LEAKY_CONTROL_FEATURE]
    laps = read_table(spark, data_dir, "laps_train")
    report = materialize(
        audits.audit_future_sensitivity(
            laps, _compute_features_with_control, features, FUTURE_REPLACEMENT_VALUES
        )
    )
    leaky_features = {row.feature for row in report.filter("leaks").collect()} - {
        LEAKY_CONTROL_FEATURE
    }
    if leaky_features:
        raise DataCheckError(
            f"these features look ahead: {', '.join(sorted(leaky_features))}"
        )
    return report


def leakage_checklist_review(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Use the audit results to decide which source columns are safe to use as features.

    A column that almost perfectly predicts the label is excluded. A column whose name suggests it
    is derived from other laps is excluded unless it can be recomputed from the recorded laps,
    because its lineage is otherwise unknown. A direct observation is available at the end of its
    lap and is included; if it fails the consistency checks, it is flagged for an ablation.
    """
    columns = [
        name for name in NUMERIC_COLUMNS if name not in DRIVER_RACE_SEQUENCE.columns
    ]
    separation = label_separation(
        read_labelled_laps(spark, data_dir, *columns), columns, LABEL
    )
    mismatches = (
        derived_column_consistency(spark, data_dir)
        .groupBy("column_name")
        .agg((F.sum("n_mismatched") / F.sum("n_compared")).alias("mismatch_share"))
    )
    audit_results = reduce(
        lambda acc, df: acc.join(df, "column_name", "left"),
        [
            separation.select(col("feature").alias("column_name"), "separation"),
            monotonicity_audit(spark, data_dir).select("column_name", "dropping_share"),
            reset_coincidence_audit(spark, data_dir).select(
                "column_name", "reset_share"
            ),
            mismatches,
        ],
    )

    is_derived = col("column_name").isin(*filter(has_leakage_hint, columns))
    violation_rate = greatest(
        "dropping_share", 1 - col("reset_share"), "mismatch_share"
    )
    is_inconsistent = violation_rate > MAX_VIOLATION_RATE
    is_unverifiable = col("mismatch_share").isNull()
    rules = [
        (
            col("separation") >= LEAKAGE_SEPARATION_THRESHOLD,
            "exclude",
            "all but reveals the label",
        ),
        (
            is_derived & is_inconsistent,
            "exclude",
            "derived, and at odds with the recorded laps",
        ),
        (
            is_derived & is_unverifiable,
            "exclude",
            "derived in a way that cannot be retraced",
        ),
        (is_derived, "include", "derived from the recorded earlier laps"),
        (is_inconsistent, "ablate", "known when the lap ends, but unreliable"),
        (lit(True), "include", "known when the lap ends"),
    ]
    review = audit_results.select(
        "*",
        is_derived.alias("is_derived"),
        coalesce(
            *[when(condition, decision) for condition, decision, _ in rules]
        ).alias("decision"),
        coalesce(*[when(condition, reason) for condition, _, reason in rules]).alias(
            "reason"
        ),
    ).withColumn("may_be_feature", col("decision") != "exclude")
    return Workspace.open(spark, work_dir).publish("leakage_checklist", review)


def label_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per season whether the label aligns with a pit stop zero, one or two laps ahead."""
    laps = read_distinct_laps(
        spark,
        data_dir,
        *DRIVER_RACE_SEQUENCE.keys,
        DRIVER_RACE_SEQUENCE.order,
        "pit_stop",
        LABEL,
    )
    return audits.audit_label_alignment(laps, LABEL)
