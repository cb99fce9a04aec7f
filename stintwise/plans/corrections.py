"""Jobs that apply timing feed updates to the stored test laps and their features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stintwise.operators.corrections import (
    with_null_version,
    get_latest_laps,
    get_laps_to_upsert,
    recompute_affected_features,
)
from stintwise.operators.features import DRIVER_RACE_SEQUENCE, HISTORY_FEATURES
from stintwise.sources.lap_table import LapTable
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import read_table
from stintwise.sources.workspace import Workspace


def merge_lap_corrections(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's laps into ``merged_laps``, initialized from the test laps, and return it.

    Only the buckets of affected events are read and written, and an older message never overwrites
    a newer one.
    """
    table = LapTable.open(Workspace.open(spark, work_dir), "merged_laps")
    if not table.exists():
        laps = with_null_version(read_table(spark, data_dir, "laps_test")).distinct()
        table.update(laps.withColumn("merge_action", lit("kept")))
    updates_df = materialize(get_latest_laps(read_table(spark, data_dir, "lap_feed")))
    table.update(
        updates_df, lambda existing_df: get_laps_to_upsert(existing_df, updates_df)
    )
    return table.read().drop("message_id")


def refresh_changed_features(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh ``test_features`` from the feed, and return the recomputed rows.

    Only sequences that contain, gain or lose a lap from the feed are recomputed.
    """
    table = LapTable.open(Workspace.open(spark, work_dir), "test_features")
    if not table.exists():
        laps = with_null_version(read_table(spark, data_dir, "laps_test"))
        table.update(
            laps, lambda existing_df: recompute_affected_features(existing_df, laps)
        )
    updates_df = materialize(get_latest_laps(read_table(spark, data_dir, "lap_feed")))
    recomputed_df = table.update(
        updates_df,
        lambda existing_df: recompute_affected_features(existing_df, updates_df),
    )
    return recomputed_df.select(*DRIVER_RACE_SEQUENCE.columns, *HISTORY_FEATURES)
