"""Compare runs by their per-fold scores.

A fold scores table has one row per ``run_name`` and ``fold_idx`` with ``roc_auc`` and ``pr_auc``.
Its size scales with the number of experiments, not the number of laps.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    median,
    row_number,
    stddev_pop,
    when,
)

from stintwise.functions.numbers import is_true
from stintwise.operators.frames import with_non_finite_as_null


class RunStatus(NamedTuple):
    """A run's evaluation status, and whether that evaluation is valid for promotion."""

    evaluation_status: str
    promotion_evaluation_valid: str


INCUMBENT_STATUS = RunStatus("incumbent_reference", "not_applicable")
CHALLENGER_STATUS = RunStatus("valid_challenger", "true")
CONTAMINATED_STATUS = RunStatus("exploratory_contaminated", "false")
STATUS_COLUMNS = RunStatus._fields


def with_status(df: DataFrame, statuses: DataFrame) -> DataFrame:
    """Left join the status columns from a table with one row per run; null for unmatched runs."""
    return df.join(statuses.select("run_name", *STATUS_COLUMNS), "run_name", "left")


def value_of_run(run_name: str, column: str) -> Column:
    """Look up the named run's ``column`` in a table with one row per run; null if it is absent."""
    return F.max(when(col("run_name") == run_name, col(column))).over(
        Window.partitionBy()
    )


def delta_to_run(run_name: str) -> Column:
    """Return each run's mean ROC AUC minus that of the named run, in a run summary."""
    return col("roc_auc_mean") - value_of_run(run_name, "roc_auc_mean")


def run_rank() -> Column:
    """Rank the runs in a summary by descending mean ROC AUC, breaking ties by name."""
    return row_number().over(Window.orderBy(desc("roc_auc_mean"), "run_name"))


def adoption_verdict(is_baseline: Column, delta: Column) -> Column:
    return when(is_baseline, "reference").when(delta > 0, "adopt").otherwise("discard")


def summarize_folds(fold_scores: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each run's mean and population standard deviation over folds with both labels."""
    valid_scores = fold_scores.filter(col("roc_auc").isNotNull())
    # Sum in a fixed order so that runs with identical fold scores get identical means and tie.
    sorted_scores = valid_scores.repartition("run_name").sortWithinPartitions(
        "run_name", "fold_idx"
    )
    return sorted_scores.groupBy("run_name").agg(
        count("*").cast("int").alias("n_folds"),
        avg("roc_auc").alias("roc_auc_mean"),
        stddev_pop("roc_auc").alias("roc_auc_std"),
        avg("pr_auc").alias("pr_auc_mean"),
        stddev_pop("pr_auc").alias("pr_auc_std"),
        *extra_aggs,
    )


def paired_deltas(fold_scores: DataFrame, pairs: DataFrame) -> DataFrame:
    """Summarise per-fold deltas (challenger minus incumbent) for each distinct pair in ``pairs``.

    Scores vary far more between folds than between models, and pairing cancels that out. A fold is
    paired if both runs have a ``roc_auc`` for it; ``n_unpaired`` counts the remaining folds of
    either run. A pair is omitted if neither run has any folds.
    """
    pair_cols = ["challenger", "incumbent"]
    pair_runs = (
        pairs.select(*pair_cols)
        .distinct()
        .withColumn("run_name", explode(array(*pair_cols)))
    )

    def metric_delta(metric: str) -> Column:
        challenger, incumbent = [
            F.max(when(col("run_name") == col(role), col(metric))) for role in pair_cols
        ]
        return challenger - incumbent

    return (
        pair_runs.join(fold_scores, "run_name")
        .groupBy(*pair_cols, "fold_idx")
        .agg(
            metric_delta("roc_auc").alias("delta"),
            metric_delta("pr_auc").alias("pr_delta"),
        )
        .groupBy(*pair_cols)
        .agg(
            count("delta").cast("int").alias("n_folds"),
            count_if(col("delta").isNull()).cast("int").alias("n_unpaired"),
            count_if(col("delta") > 0).cast("int").alias("n_folds_won"),
            avg("delta").alias("mean_delta"),
            median("delta").alias("median_delta"),
            F.min("delta").alias("min_delta"),
            F.max("delta").alias("max_delta"),
            avg(when(col("delta").isNotNull(), col("pr_delta"))).alias("mean_pr_delta"),
        )
    )


def deltas_to_incumbent(fold_scores: DataFrame, incumbent: str) -> DataFrame:
    """Compute :func:`paired_deltas` for every other ``run_name`` against one incumbent."""
    pairs = fold_scores.filter(col("run_name") != incumbent).select(
        col("run_name").alias("challenger"), lit(incumbent).alias("incumbent")
    )
    deltas = paired_deltas(fold_scores, pairs).drop("incumbent")
    return deltas.withColumnRenamed("challenger", "run_name")


def evaluate_acceptance_gates(
    policies: DataFrame, fold_scores: DataFrame, runs: DataFrame
) -> DataFrame:
    """Check each policy's challenger against its gates. A gate that evaluates to null fails."""
    challengers = runs.withColumnRenamed("run_name", "challenger")
    gate_inputs = with_non_finite_as_null(
        policies.join(
            paired_deltas(fold_scores, policies), ["challenger", "incumbent"], "left"
        )
        .join(challengers, "challenger", "left")
        .fillna(0, ["n_folds"])
    )
    latency_budget = col("latency_budget_ms")
    gates = {
        "preregistered": col("registered_at") < col("started_at"),
        "evaluation_ok": (
            col("promotion_evaluation_valid")
            == CHALLENGER_STATUS.promotion_evaluation_valid
        ),
        "leakage_ok": col("leakage_audit_passed"),
        "folds_ok": (col("n_folds") > 0) & (col("n_unpaired") == 0),
        "gain_ok": col("mean_delta") >= col("roc_auc_mpe"),
        "pr_ok": col("mean_pr_delta") >= -col("pr_auc_tolerance"),
        "latency_ok": latency_budget.isNull()
        | (col("predict_ms_per_1k_rows") <= latency_budget),
    }
    return gate_inputs.select(
        "policy_id",
        "challenger",
        "incumbent",
        "n_folds",
        col("mean_delta").alias("mean_roc_delta"),
        "mean_pr_delta",
        *[is_true(gate).alias(name) for name, gate in gates.items()],
    ).withColumn("all_passed", least(*gates))
