"""A single job that builds the full exploratory data analysis (EDA) report for the lap data."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stintwise.operators.frames import create_literal_df
from stintwise.plans import drift, exploration, leakage
from stintwise.session import run_concurrently
from stintwise.sources.scratch import short_lived_scratch
from stintwise.sources.tables import materialize_deduplicated_laps
from stintwise.sources.workspace import Workspace

REPORT_JOBS = (
    exploration.label_balance,
    exploration.pit_rate_by_category,
    exploration.pit_rate_spread,
    exploration.pit_rate_by_progress_bin,
    exploration.pit_flag_label_crosstab,
    exploration.univariate_auc,
    exploration.numeric_correlations,
    drift.train_test_ks_drift,
    drift.category_share_drift,
    drift.train_test_coverage,
    leakage.monotonicity_audit,
    leakage.derived_column_consistency,
)


def eda_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each report job's result under ``eda/`` and return a summary of the tables."""
    workspace = Workspace.open(spark, work_dir)

    def publish(laps_dir: str, job: Callable[[SparkSession, str], DataFrame]) -> dict:
        published_df = workspace.publish(f"eda/{job.__name__}", job(spark, laps_dir))
        return {
            "report_table": job.__name__,
            "n_rows": published_df.count(),
            "n_cols": len(published_df.columns),
        }

    with short_lived_scratch():
        laps_dir = materialize_deduplicated_laps(spark, data_dir)
        table_summaries = run_concurrently(
            spark, partial(publish, laps_dir), REPORT_JOBS
        )
    return create_literal_df(
        spark, table_summaries, "report_table string, n_rows bigint, n_cols int"
    )
