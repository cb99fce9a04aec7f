"""Jobs that audit, compare, gate and blend the runs in ``model_scores``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    lit,
)

from stintwise.functions.keys import group_key
from stintwise.functions.numbers import is_finite
from stintwise.models.stacking import stack_on_same_folds
from stintwise.operators import comparison, coverage
from stintwise.operators.ranking import rank_metrics
from stintwise.plans.study import Study
from stintwise.session import holdout_year
from stintwise.sources.schemas import EVENT_COLUMNS, LABEL
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import (
    read_distinct_laps,
    read_distinct_scores,
    read_table,
    read_valid_scores,
)
from stintwise.sources.workspace import Workspace

INCUMBENT = "boost_main"
BASE_RUNS = (INCUMBENT, "boost_depthwise", "boost_ordered", "forest_wide")


def _fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_distinct_scores(spark, data_dir)
    metrics = rank_metrics(scores, ["run_name", "fold_idx"], few_ties=True)
    return metrics.select(
        "run_name", "fold_idx", "n_rows", "n_positive", "roc_auc", "pr_auc"
    )


def oof_coverage_audit(
    spark: SparkSession, data_dir: str, *, incumbent: str = INCUMBENT
) -> DataFrame:
    """Check that each run scored every development lap exactly once and no holdout laps."""
    scores = read_table(spark, data_dir, "model_scores").filter(is_finite("y_score"))
    is_holdout = col("race_year") == holdout_year(spark)
    laps = read_distinct_laps(spark, data_dir, "race_year", LABEL).select(
        "id",
        is_holdout.alias("is_holdout"),
        (~is_holdout & col(LABEL).isin(0, 1)).alias("is_expected"),
    )
    return coverage.lap_coverage(scores, laps, incumbent)


def fold_group_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folds that share an event with another fold of the same run, regardless of scores."""
    return coverage.fold_overlaps(
        read_table(spark, data_dir, "model_scores"), EVENT_COLUMNS
    )


def run_error_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error overlap between pairs of runs; blending only helps where errors differ."""
    return coverage.error_overlap(read_valid_scores(spark, data_dir))


def fold_level_scores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each run's per-fold metrics and evaluation status, and report runs with no status."""
    workspace = Workspace.open(spark, work_dir)
    statuses = read_table(spark, data_dir, "outside_runs")
    fold_metrics = workspace.publish(
        "fold_scores", comparison.with_status(_fold_scores(spark, data_dir), statuses)
    )
    runs_without_status = (
        fold_metrics.filter(col("evaluation_status").isNull())
        .select("run_name")
        .distinct()
    )
    workspace.report_findings("runs_without_status", runs_without_status)
    return fold_metrics


def cv_summary_by_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    incumbent: str = INCUMBENT,
) -> DataFrame:
    """Aggregate each run's fold metrics, rank the runs and compare them with the incumbent."""
    summary = comparison.summarize_folds(_fold_scores(spark, data_dir)).withColumns(
        {
            "delta_vs_incumbent": comparison.delta_to_run(incumbent),
            "run_rank": comparison.run_rank(),
        }
    )
    return Workspace.open(spark, work_dir).publish("run_comparison", summary)


def paired_fold_deltas(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    incumbent: str = INCUMBENT,
) -> DataFrame:
    """Compare each run with the incumbent per fold, and report runs with mismatched folds."""
    workspace = Workspace.open(spark, work_dir)
    deltas = comparison.deltas_to_incumbent(
        materialize(_fold_scores(spark, data_dir)), incumbent
    )
    deltas = workspace.publish(
        "paired_deltas",
        comparison.with_status(deltas, read_table(spark, data_dir, "outside_runs")),
    )
    mismatched_runs = deltas.filter(col("n_unpaired") > 0).select(
        "run_name", "n_unpaired"
    )
    workspace.report_findings("runs_with_other_folds", mismatched_runs)
    return deltas.select(
        "run_name",
        *comparison.STATUS_COLUMNS,
        "n_folds",
        "n_folds_won",
        "mean_delta",
        "median_delta",
        "min_delta",
        "max_delta",
    )


def challenger_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each challenger against the acceptance gates of its registered policy."""
    return comparison.evaluate_acceptance_gates(
        read_table(spark, data_dir, "challenger_policies"),
        _fold_scores(spark, data_dir),
        read_table(spark, data_dir, "outside_runs"),
    )


def critical_group_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare challenger and incumbent ROC AUC on each event their policy marks as critical."""
    roles = ("challenger", "incumbent")
    critical_events = read_table(spark, data_dir, "challenger_policies").select(
        "policy_id",
        *roles,
        explode(array_distinct(array_compact("critical_groups"))).alias("event_key"),
    )
    group_keys = ["run_name", "event_key"]
    required_groups = critical_events.select(
        explode(array(*roles)).alias("run_name"), "event_key"
    )
    scores = read_valid_scores(spark, data_dir).withColumn(
        "event_key", group_key(EVENT_COLUMNS)
    )
    critical_scores = (
        scores.join(required_groups, group_keys, "left_semi")
        .drop(*EVENT_COLUMNS)
        .distinct()
    )
    metrics = materialize(rank_metrics(critical_scores, group_keys))
    for role in roles:
        role_metrics = metrics.select(
            col("run_name").alias(role),
            "event_key",
            col("n_rows").alias(f"n_{role}"),
            col("roc_auc").alias(f"{role}_auc"),
        )
        critical_events = critical_events.join(
            role_metrics, [role, "event_key"], "left"
        ).fillna(0, [f"n_{role}"])
    return critical_events.select(
        "policy_id",
        "event_key",
        *[f"n_{role}" for role in roles],
        *[f"{role}_auc" for role in roles],
        (col("challenger_auc") - col("incumbent_auc")).alias("auc_delta"),
    )


def oof_score_matrix(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    runs: Sequence[str] = BASE_RUNS,
) -> DataFrame:
    """Pivot the runs' scores to one row per lap, and report runs with missing laps."""
    workspace = Workspace.open(spark, work_dir)
    matrix = coverage.score_matrix(read_valid_scores(spark, data_dir), runs)
    matrix = workspace.publish("score_matrix", matrix)
    workspace.report_findings(
        "runs_with_missing_laps", coverage.missing_scores(matrix, runs)
    )
    return matrix


def stack_oof_scores(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    runs: Sequence[str] = BASE_RUNS,
) -> DataFrame:
    """Stack the runs' scores on their original folds, marking the result ineligible for promotion.

    Writes the per-fold metrics and the laps with a missing base score under ``stack/``.
    """
    study = Study.open(spark, data_dir, work_dir)
    matrix = oof_score_matrix(spark, data_dir, study.workspace.path, runs=runs)
    study.workspace.report_findings(
        "stack/left_out", matrix.filter(~col("is_complete"))
    )
    stack = stack_on_same_folds(matrix.filter("is_complete"), runs)

    status = comparison.CONTAMINATED_STATUS._asdict()
    status_cols = {name: lit(value) for name, value in status.items()}
    study.workspace.publish("stack/folds", stack.fold_scores.withColumns(status_cols))
    tags = {**status, "validation": f"folds_of_{runs[0]}"}
    study.log_runs("selection", stack.runs, stack.summary(), tags)
    return stack.scores.withColumns(status_cols).select(
        "id",
        "fold_idx",
        "y_true",
        col("y_score").alias("stack_score"),
        "evaluation_status",
    )
