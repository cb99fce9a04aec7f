"""Experiment tracking jobs over the runs that other studies submit as ``run_records``.

If ``work_dir`` is given, the audits read that study's own run log instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from stintwise.operators import run_records
from stintwise.plans.study import Study
from stintwise.sources.tables import read_table


def append_run_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append submitted runs that have all required tags to the run log, skipping duplicates.

    Returns the accept/reject decision for every run; rejections also go to ``rejected_runs``.
    """
    study = Study.open(spark, data_dir, work_dir)
    records = study.input("run_records")
    study.run_log.take_over(records.filter(size(run_records.missing_tags()) == 0))
    decisions = study.workspace.publish(
        "run_admissions", run_records.admissions(records)
    )
    rejected = decisions.filter(~col("accepted")).select(
        "run_id", "run_name", "missing_tags"
    )
    study.workspace.report_findings("rejected_runs", rejected)
    return decisions


def _load_run_records(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    if work_dir is None:
        return read_table(spark, data_dir, "run_records")
    return Study.open(spark, data_dir, work_dir).run_log.as_records()


def run_log_leaderboard(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find each study's best tuning run per model family and its top two families."""
    return run_records.tuning_leaderboard(_load_run_records(spark, data_dir, work_dir))


def logged_ablation_deltas(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report whether each feature experiment outperformed its study's raw-feature baseline."""
    return run_records.ablation_deltas(_load_run_records(spark, data_dir, work_dir))


def rerun_reproducibility(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Check that each rerun matches its original run within the original's declared tolerance."""
    return run_records.rerun_differences(_load_run_records(spark, data_dir, work_dir))


def holdout_reuse_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find studies that evaluated on their final holdout more than once."""
    return run_records.holdout_touches(_load_run_records(spark, data_dir, work_dir))
