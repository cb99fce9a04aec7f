"""Helpers for reading input tables as streams and writing streams to workspace tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stintwise.operators.corrections import get_latest_laps
from stintwise.sources.schemas import FEED_SCHEMA
from stintwise.sources.scratch import ScratchTable, short_lived_scratch
from stintwise.sources.tables import table_path
from stintwise.sources.workspace import Workspace


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    With an ``interval``, such as ``"30 seconds"``, the query runs until stopped. Without one, it
    processes the available files and terminates. ``max_files`` limits the files per micro-batch.
    """

    interval: str | None = None
    max_files: int = 1000


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Read an input table (a single file or a growing folder) as a stream with the given schema."""
    parent_dir, _, basename = table_path(spark, data_dir, name).rpartition("/")
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    glob_pattern = f"{parent_dir}/{{{basename}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", pace.max_files
    )
    # The default maxFileAge would skip files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(glob_pattern)


def read_latest_laps_stream(
    spark: SparkSession, data_dir: str, pace: Pace
) -> DataFrame:
    """Return the latest version of each lap in the feed, as a streaming aggregation."""
    return get_latest_laps(read_stream(spark, data_dir, "lap_feed", FEED_SCHEMA, pace))


def run_update_stream(
    aggregation: DataFrame,
    workspace: Workspace,
    name: str,
    write_batch: Callable[[DataFrame], object],
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Run an aggregation in update mode, passing each micro-batch's changes to ``write_batch``.

    Offsets and state are checkpointed in the workspace under ``name``. On restart, Spark replays
    the uncommitted batch with the same rows, so ``write_batch`` must be idempotent, e.g. an upsert.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            # Materialize first, so the state is updated only once however often the batch is read.
            write_batch(ScratchTable(workspace.spark).add(batch_df))

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        aggregation.writeStream.outputMode("update")
        .option("checkpointLocation", f"{workspace.path}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not workspace.folder(name).exists():
        write_batch(workspace.spark.createDataFrame([], aggregation.schema))
