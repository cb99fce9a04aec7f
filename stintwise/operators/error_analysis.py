"""Error analysis of model predictions by row, segment and score bin."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    avg,
    col,
    count,
    lit,
    struct,
    when,
)

from stintwise.functions.binning import bin_index, equal_width_integer_bin, bin_label
from stintwise.functions.numbers import clip
from stintwise.functions.predictions import is_misclassified, predicted_label
from stintwise.operators.frames import join_group_summary
from stintwise.operators.ranking import rank_metrics
from stintwise.operators.rates import unpivot_categories
from stintwise.operators.segment_ranking import segment_rank_metrics
from stintwise.session import max_window_rows
from stintwise.sources.scratch import materialize

SEGMENT_COLUMNS = (
    "race",
    "race_year",
    "compound",
    "stint",
    "track_position",
    "race_progress",
)
SEGMENTATIONS = (
    "race",
    "race_year",
    "compound",
    "stint",
    "track_position",
    "race_phase",
)
RANGE_SEGMENTATIONS = ("stint", "track_position")
N_RANGES = 5

# Race phase labels and their bin edges, as fractions of the race distance.
RACE_PHASES = ("early", "mid", "late")
RACE_PHASE_EDGES = (0.0, 0.33, 0.67, 1.0)

# Score thresholds for a confident true positive and a clear false negative.
CONFIDENT_SCORE = 0.9
MISSED_SCORE = 0.3


def build_error_rows(scores: DataFrame, laps: DataFrame) -> DataFrame:
    """Inner-join scores to their laps' segment columns and add the prediction and error flag."""
    return scores.join(laps.select("id", *SEGMENT_COLUMNS), "id").select(
        "run_name",
        "id",
        "fold_idx",
        *SEGMENT_COLUMNS,
        "y_true",
        "y_score",
        predicted_label().alias("y_pred"),
        is_misclassified().cast("int").alias("is_error"),
        clip("y_score", 0.0, 1.0).alias("confidence"),
    )


def segment_metrics(df: DataFrame) -> DataFrame:
    """Compute error and ranking metrics per run and segment, for all segmentations.

    ``df`` is the output of :func:`build_error_rows`. It is scanned several times, because the stint
    and position bins are derived from each run's own minimum and maximum.
    """
    run_bounds = df.groupBy("run_name").agg(
        count("*").alias("n_rows"),
        *[F.min(name).alias(f"least_{name}") for name in RANGE_SEGMENTATIONS],
        *[F.max(name).alias(f"greatest_{name}") for name in RANGE_SEGMENTATIONS],
    )
    segment_exprs = {
        name: equal_width_integer_bin(
            col(name), col(f"least_{name}"), col(f"greatest_{name}"), N_RANGES
        )
        for name in RANGE_SEGMENTATIONS
    }
    segment_exprs["race_phase"] = bin_label(
        col("race_progress"), RACE_PHASE_EDGES, RACE_PHASES
    )
    segmented_df = join_group_summary(
        df, materialize(run_bounds), ["run_name"], "n_rows"
    )
    segmented_df, n_rows = segmented_df.withColumns(segment_exprs), segmented_df.count()
    if n_rows > max_window_rows(df.sparkSession):
        return _format_segment_metrics(
            segment_rank_metrics(segmented_df, SEGMENTATIONS, n_rows)
        )
    return _metrics_by_segment(segmented_df, SEGMENTATIONS)


def driver_and_confidence_metrics(df: DataFrame) -> DataFrame:
    """Compute error and ranking metrics per run and ``driver``, and per run and score bin."""
    return _metrics_by_segment(
        df.withColumn("confidence", _score_bin()), ("driver", "confidence")
    )


def _score_bin(n_bins: int = 10) -> Column:
    return bin_index(
        clip("y_score", 0.0, 1.0), [i / n_bins for i in range(1, n_bins + 1)]
    )


def _metrics_by_segment(df: DataFrame, segmentations: Sequence[str]) -> DataFrame:
    unpivoted_df = unpivot_categories(
        df, segmentations, ["run_name", "y_true", "y_score"]
    )
    return _format_segment_metrics(
        rank_metrics(unpivoted_df, ["run_name", "dimension", "category"], few_ties=True)
    )


def _format_segment_metrics(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        "run_name",
        col("dimension").alias("segmentation"),
        col("category").alias("segment"),
        col("n_rows").alias("n_samples"),
        "n_errors",
        "error_rate",
        "pos_rate",
        "roc_auc",
        "pr_auc",
    )


def format_segment_report(metrics: DataFrame, segmentation: str) -> DataFrame:
    """Filter the metrics to one segmentation and sort them for display.

    Nominal segments are sorted by ROC AUC, worst first. Ordinal segments keep their natural order.
    """
    if segmentation in ("race", "compound", "driver"):
        order = asc_nulls_last("roc_auc")
    elif segmentation == "race_phase":
        order = array_position(lit(list(RACE_PHASES)), col("segment"))
    else:
        order = col("segment").try_cast("int")
    filtered_df = metrics.filter(col("segmentation") == segmentation)
    return filtered_df.orderBy("run_name", order, "segment")


def calibration_curve(scores: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute the mean score and observed positive rate per run and equal-width score bin."""
    score = clip("y_score", 0.0, 1.0)
    return scores.groupBy("run_name", _score_bin(n_bins).alias("bin_no")).agg(
        count("*").alias("n_rows"),
        avg(score).alias("mean_score"),
        avg("y_true").alias("pos_rate"),
    )


def select_example_laps(scores: DataFrame, drift_year: int) -> DataFrame:
    """Select a confident true positive and a false negative from ``drift_year`` for each run.

    The qualifying lap with the lowest id is selected. If none qualifies, the example is flagged
    ``is_fallback`` and is, respectively, the highest-scoring pit stop or the lap with the largest
    error in that season.
    """
    score = col("y_score")
    is_stop = col("y_true") == 1

    def select_example(
        is_candidate: Column, qualifies: Column, fallback_score: Column
    ) -> Column:
        sort_key = struct(
            (~qualifies).alias("is_fallback"),
            when(qualifies, 0.0).otherwise(-fallback_score).alias("shortfall"),
            "id",
            "fold_idx",
            "race_year",
            "y_true",
            "y_score",
        )
        return F.min(when(is_candidate, sort_key))

    confident_hit = select_example(is_stop, score > CONFIDENT_SCORE, score)
    drift_miss = select_example(
        col("race_year") == drift_year,
        is_stop & (score < MISSED_SCORE),
        F.abs(col("y_true") - score),
    )
    return (
        scores.groupBy("run_name")
        .agg(confident_hit.alias("confident_hit"), drift_miss.alias("drift_miss"))
        .unpivot("run_name", None, "example", "lap")
        .filter(col("lap").isNotNull())
        .select("run_name", "example", "lap.*")
        .select(
            "run_name", "example", "id", "race_year", "y_true", "y_score", "is_fallback"
        )
    )
