"""Tests that stored tables are identical regardless of input batching, ordering or interruptions."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from stintwise.plain_sql import load_job_sql
from stintwise.plans.corrections import merge_lap_corrections, refresh_changed_features
from stintwise.sources.lap_table import LapTable
from stintwise.sources.workspace import Workspace
from stintwise.streaming import live_laps, monitors
from stintwise.streaming.runner import Pace
from tests.helpers import (
    assert_matches_sql,
    assert_records_equal,
    collect_records,
    run_sql,
)
from tests.made_up import START_TIME, make_lap, make_dirty_tables, write_tables

STREAMS = [
    (live_laps.stream_lap_ingest, "lap_feed"),
    (live_laps.stream_lap_features, "lap_feed"),
    (monitors.stream_pit_rate_windows, "lap_feed"),
    (monitors.stream_event_error_monitor, "model_scores"),
]


def split_into_batches(table: str, n_batches: int) -> list[list[dict]]:
    rows = make_dirty_tables()[table]
    random.Random(4).shuffle(rows)
    return [rows[start::n_batches] for start in range(n_batches)]


@pytest.mark.parametrize(("job", "table"), STREAMS)
def test_stream_without_input_files_returns_empty_table(spark, tmp_path, job, table):
    (tmp_path / f"{table}.parquet").mkdir()
    assert job(spark, str(tmp_path)).isEmpty()


def test_window_is_deleted_when_correction_removes_its_only_lap(spark, tmp_path):
    window_counts = []
    for revision, completed_at in enumerate([START_TIME, None]):
        message = make_lap(
            1, message_id=revision, revision=revision, completed_at=completed_at
        )
        data_dir = write_tables(tmp_path, lap_feed=[message])
        windows = monitors.stream_pit_rate_windows(
            spark, data_dir, str(tmp_path / "study")
        )
        window_counts.append(windows.count())
    assert window_counts == [1, 0]


def test_running_stream_ingests_new_files_until_stopped(spark, tmp_path):
    def publish_lap(lap_id: int) -> str:
        # Stage and rename, because files must appear in the source directory atomically.
        write_tables(
            tmp_path / "draft",
            lap_feed=[make_lap(lap_id, message_id=lap_id, revision=0)],
        )
        (staged_file,) = tmp_path.glob("draft/*/*.parquet")
        (tmp_path / "lap_feed.parquet").mkdir(exist_ok=True)
        staged_file.rename(tmp_path / "lap_feed.parquet" / f"{lap_id}.parquet")
        return str(tmp_path)

    workspace = Workspace.open(spark, tmp_path / "study")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            live_laps.stream_lap_ingest,
            spark,
            publish_lap(1),
            workspace.path,
            pace=Pace("1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            assert LapTable.open(workspace, "live_laps").read().count() == 1
            publish_lap(2)
            query.processAllAvailable()
        finally:
            query.stop()
        assert future.result().count() == 2


def run_in_batches(job, spark, work_dir):
    """Run a job on each half of the feed, then replay the first half."""
    first, second = split_into_batches("lap_feed", 2)
    for batch_idx, batch in enumerate([first, second, first]):
        laps = make_dirty_tables()["laps_test"]
        data_dir = write_tables(
            work_dir / str(batch_idx), laps_test=laps, lap_feed=batch
        )
        result = job(spark, data_dir, str(work_dir))
    return result


def test_incremental_merge_matches_single_batch_merge(spark, odd_dir, tmp_path):
    merged = run_in_batches(merge_lap_corrections, spark, tmp_path)
    assert_matches_sql(merged, odd_dir, "merge_lap_corrections")


def assert_features_match_full_rebuild(
    table: LapTable, columns: list[str], data_dir: str
) -> None:
    rebuild_sql = f"""
        WITH laps AS (SELECT 'test' AS side, * FROM ({load_job_sql("merge_lap_corrections")}))
        SELECT {", ".join(columns)} FROM ({load_job_sql("lap_features")})
    """
    assert_records_equal(
        collect_records(table.read().select(*columns)), run_sql(data_dir, rebuild_sql)
    )
