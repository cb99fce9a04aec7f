"""Streaming jobs that maintain small aggregate tables for live race and model monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from stintwise.functions.numbers import clip_upper
from stintwise.functions.predictions import is_usable_score, is_misclassified
from stintwise.operators.corrections import get_affected_groups
from stintwise.operators.features import LAP_TIME_CAP
from stintwise.sources.lap_table import LapTable
from stintwise.sources.schemas import EVENT_COLUMNS, SCORE_SCHEMA
from stintwise.sources.workspace import Workspace
from stintwise.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_latest_laps_stream,
    read_stream,
    run_update_stream,
)

WINDOW_MICROSECONDS = 10 * 60 * 1_000_000
WINDOW_KEY = [*EVENT_COLUMNS, "window_start"]


def _assign_windows(laps: DataFrame) -> DataFrame:
    # Keep laps with no timestamp, with a null window: they may need retracting from a previous one.
    completed_micros = unix_micros("completed_at")
    window_start = timestamp_micros(
        completed_micros - pmod(completed_micros, lit(WINDOW_MICROSECONDS))
    )
    capped_time = clip_upper("lap_time_s", LAP_TIME_CAP).alias("capped_time")
    return laps.select(
        "id",
        *EVENT_COLUMNS,
        window_start.alias("window_start"),
        "pit_stop",
        capped_time,
    )


def _recompute_affected_windows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Reaggregate the windows that incoming laps enter or leave. Emptied ones get zero counts."""
    affected_windows = get_affected_groups(existing, incoming, WINDOW_KEY).dropna()
    unchanged_laps = existing.join(affected_windows, WINDOW_KEY, "left_semi").join(
        incoming, "id", "left_anti"
    )
    window_laps = unchanged_laps.unionByName(incoming.dropna(subset="window_start"))
    n_laps = count("id")
    n_stops = count_if(col("pit_stop") == 1)
    return (
        window_laps.unionByName(affected_windows, allowMissingColumns=True)
        .groupBy(*WINDOW_KEY)
        .agg(
            n_laps.alias("n_laps"),
            n_stops.alias("n_stops"),
            try_divide(n_stops, n_laps).alias("stop_rate"),
            avg("capped_time").alias("mean_capped_time"),
        )
    )


def stream_pit_rate_windows(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each race's pit stop rate and mean lap time in ten-minute tumbling windows.

    Windows are based on lap completion time. A correction can move a lap to another window, which
    a windowed streaming aggregation cannot retract. Each lap's window assignment is therefore
    stored too, and the affected windows are recomputed.
    """
    workspace = Workspace.open(spark, work_dir)
    windows_table = workspace.table("pit_rate_windows", key=WINDOW_KEY)
    assignments_table = LapTable.open(workspace, "pit_rate_window_laps")

    def upsert_batch(laps: DataFrame) -> None:
        incoming = _assign_windows(laps)

        def update_windows(existing: DataFrame | None) -> DataFrame:
            # Write aggregates first, so a replayed batch still finds its laps' previous windows.
            windows_table.add(
                _recompute_affected_windows(
                    incoming.limit(0) if existing is None else existing, incoming
                )
            )
            return incoming

        assignments_table.update(incoming, update_windows)

    run_update_stream(
        read_latest_laps_stream(spark, data_dir, pace),
        workspace,
        "pit_rate_windows",
        upsert_batch,
        pace,
    )
    return windows_table.read().filter(col("n_laps") > 0)


def stream_event_error_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the error rate and the predicted and observed pit stop rates per run and event."""
    workspace = Workspace.open(spark, work_dir)
    key = ["run_name", *EVENT_COLUMNS]
    event_metrics = (
        read_stream(spark, data_dir, "model_scores", SCORE_SCHEMA, pace)
        .filter(is_usable_score())
        .dropDuplicates(["id", "run_name", "fold_idx"])
        .groupBy(*key)
        .agg(
            count("*").alias("n_rows"),
            count_if(is_misclassified()).alias("n_errors"),
            avg(is_misclassified().cast("int")).alias("error_rate"),
            avg("y_true").alias("pos_rate"),
            avg("y_score").alias("mean_score"),
        )
    )
    table = workspace.table("event_errors", key)
    run_update_stream(event_metrics, workspace, "event_errors", table.add, pace)
    return table.read()
