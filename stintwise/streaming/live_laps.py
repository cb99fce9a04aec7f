"""Streaming jobs that maintain the lap, feature and score tables for the timing feed.

Corrections can arrive days late and must still be applied, so there is no watermark. The state
holds one row per lap. Values that depend on multiple laps are recomputed from the stored table for
the affected laps only. Each job returns a snapshot of its table when the stream terminates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stintwise.models.families import with_score
from stintwise.operators.corrections import recompute_affected_features
from stintwise.operators.features import DRIVER_RACE_SEQUENCE, HISTORY_FEATURES
from stintwise.plans.study import Study
from stintwise.sources.lap_table import LapTable
from stintwise.sources.workspace import Workspace
from stintwise.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_latest_laps_stream,
    run_update_stream,
)


def stream_lap_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest version of each lap into ``live_laps``, handling out-of-order messages."""
    workspace = Workspace.open(spark, work_dir)
    table = LapTable.open(workspace, "live_laps")
    run_update_stream(
        read_latest_laps_stream(spark, data_dir, pace),
        workspace,
        "live_laps",
        table.update,
        pace,
    )
    return table.read()


def _maintain_feature_table(
    workspace: Workspace,
    data_dir: str,
    name: str,
    pace: Pace,
    postprocess: Callable[[DataFrame], DataFrame] = lambda features: features,
) -> DataFrame:
    table = LapTable.open(workspace, name)

    def upsert_batch(incoming: DataFrame) -> None:
        table.update(
            incoming,
            lambda existing: postprocess(
                recompute_affected_features(existing, incoming)
            ),
        )

    run_update_stream(
        read_latest_laps_stream(workspace.spark, data_dir, pace),
        workspace,
        name,
        upsert_batch,
        pace,
    )
    return table.read()


def stream_lap_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain lap features in ``live_features``, recomputing the laps after a late arrival."""
    features = _maintain_feature_table(
        Workspace.open(spark, work_dir), data_dir, "live_features", pace
    )
    return features.select(*DRIVER_RACE_SEQUENCE.columns, *HISTORY_FEATURES)


def stream_score_laps(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score live laps with the saved model and upsert pit stop probabilities to ``live_scores/``.

    Each model version has its own table and checkpoint, so their scores are never mixed.
    """
    study = Study.with_model(spark, data_dir, work_dir)
    model = study.final_model()
    scores = _maintain_feature_table(
        study.workspace,
        data_dir,
        f"live_scores/model_{model.version}",
        pace,
        lambda features: with_score(model.pipeline, features, "score"),
    )
    return scores.select(
        "id",
        "revision",
        *DRIVER_RACE_SEQUENCE.keys,
        DRIVER_RACE_SEQUENCE.order,
        "score",
    )
