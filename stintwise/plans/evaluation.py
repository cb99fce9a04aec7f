"""Per-run evaluation jobs for the predicted probabilities in ``model_scores``.

Unless a job states otherwise, rows are deduplicated, and those without a valid label or a finite
score are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stintwise.functions.keys import safe_folder_name
from stintwise.operators import error_analysis, ranking
from stintwise.session import run_concurrently
from stintwise.sources.schemas import DRIFT_YEAR
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import (
    read_distinct_scores,
    read_copartitioned_scores_and_laps,
    read_valid_scores,
)
from stintwise.sources.workspace import Workspace


def run_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, average precision and confusion matrix for each run."""
    return ranking.rank_metrics(
        read_distinct_scores(spark, data_dir), ["run_name"]
    ).select(
        "run_name",
        "n_rows",
        "true_pos",
        "false_pos",
        "false_neg",
        "true_neg",
        "error_rate",
        "roc_auc",
        "pr_auc",
    )


def approx_rank_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC within 0.002 and average precision within 0.01, per run and season."""
    scores = read_distinct_scores(spark, data_dir, "race_year")
    estimates = ranking.estimate_rank_metrics(scores, ["run_name", "race_year"])
    return estimates.withColumnsRenamed(
        {"roc_auc": "approx_roc_auc", "pr_auc": "approx_pr_auc"}
    )


def roc_pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each run's ROC and precision-recall curves."""
    return ranking.curve_points(read_distinct_scores(spark, data_dir), ["run_name"])


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's predicted probabilities with the observed pit rate in ten score bins."""
    return error_analysis.calibration_curve(read_distinct_scores(spark, data_dir))


def explanation_example_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select laps to explain per run: a confident true positive and a drift-season error."""
    return error_analysis.select_example_laps(
        read_valid_scores(spark, data_dir), DRIFT_YEAR
    )


def _load_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, laps = read_copartitioned_scores_and_laps(
        spark, data_dir, *error_analysis.SEGMENT_COLUMNS
    )
    return error_analysis.build_error_rows(scores, laps)


def scored_error_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write every prediction with its lap's segment columns and error flag, partitioned by run."""
    error_rows = _load_error_rows(spark, data_dir).withColumn(
        "run", safe_folder_name(col("run_name"))
    )
    table = Workspace.open(spark, work_dir).table("scored_errors")
    return table.replace(error_rows, partition_by=["run"]).drop("run")


def _publish_by_segmentation(
    workspace: Workspace, folder: str, metrics: DataFrame, segmentations: Sequence[str]
) -> DataFrame:
    metrics = materialize(metrics)

    def publish(name: str) -> None:
        workspace.publish(
            f"{folder}/by_{name}", error_analysis.format_segment_report(metrics, name)
        )

    run_concurrently(workspace.spark, publish, segmentations)
    return metrics


def publish_segment_tables(
    workspace: Workspace, folder: str, error_rows: DataFrame
) -> DataFrame:
    """Publish one table per segmentation of materialized error rows; return all the metrics."""
    metrics = error_analysis.segment_metrics(error_rows)
    return _publish_by_segmentation(
        workspace, folder, metrics, error_analysis.SEGMENTATIONS
    )


def segment_error_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each run's errors by race, season, compound, stint, position and race phase."""
    error_rows = _load_error_rows(spark, data_dir).select(
        "run_name", *error_analysis.SEGMENT_COLUMNS, "y_true", "y_score"
    )
    workspace = Workspace.open(spark, work_dir)
    return publish_segment_tables(workspace, "segment_errors", materialize(error_rows))


def driver_confidence_errors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each run's errors by driver code and across ten score bins."""
    scores, laps = read_copartitioned_scores_and_laps(spark, data_dir, "driver")
    metrics = error_analysis.driver_and_confidence_metrics(scores.join(laps, "id"))
    workspace = Workspace.open(spark, work_dir)
    return _publish_by_segmentation(
        workspace, "segment_errors", metrics, ("driver", "confidence")
    )
