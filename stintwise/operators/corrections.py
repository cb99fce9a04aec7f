"""Apply updates from the timing feed, in which every message is a full snapshot of one lap.

A lap's current version is its message with the highest revision, with ties broken by the highest
message id. Taking a maximum makes updates idempotent and independent of message order and
batching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct, when

from stintwise.operators.features import (
    DRIVER_RACE_SEQUENCE,
    HISTORY_FEATURES,
    with_lap_features,
)
from stintwise.operators.frames import get_latest_per_key, with_non_finite_as_null
from stintwise.sources.schemas import LAP_COLUMNS
from stintwise.sources.scratch import materialize

VERSION_COLUMNS = ("revision", "message_id")
VERSIONED_COLUMNS = (*LAP_COLUMNS, *VERSION_COLUMNS)


def get_latest_laps(feed: DataFrame) -> DataFrame:
    """Return the latest message for each lap, with ``n_messages`` and ``first_received_at``.

    The feed may be a stream, in which case the result is a streaming aggregation.
    """
    message = struct(
        *[name for name in feed.columns if name not in ("id", "received_at")]
    )
    laps = feed.groupBy("id").agg(
        max_by(message, struct(*VERSION_COLUMNS)).alias("current"),
        count("*").alias("n_messages"),
        F.min("received_at").alias("first_received_at"),
    )
    return with_non_finite_as_null(
        laps.select("id", "current.*", "n_messages", "first_received_at")
    )


def with_null_version(laps: DataFrame) -> DataFrame:
    """Add a null version to laps that did not come from the feed, so any message supersedes them."""
    return with_non_finite_as_null(laps.select(*LAP_COLUMNS)).withColumns(
        {"revision": lit(None).cast("int"), "message_id": lit(None).cast("bigint")}
    )


def get_laps_to_upsert(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return incoming laps that are new or supersede their stored version, with ``merge_action``.

    A lap first inserted by the feed stays ``inserted`` through later corrections.
    """
    # The semi join lets a small batch be matched without shuffling the stored table.
    stored_versions = stored_df.join(
        incoming_df.select("id"), "id", "left_semi"
    ).select("id", struct(*VERSION_COLUMNS).alias("stored_version"), "merge_action")
    is_new = col("merge_action").isNull()
    action = when(is_new | (col("merge_action") == "inserted"), "inserted").otherwise(
        "updated"
    )
    return (
        incoming_df.join(stored_versions, "id", "left")
        .filter(is_new | (struct(*VERSION_COLUMNS) > col("stored_version")))
        .select(*VERSIONED_COLUMNS, action.alias("merge_action"))
    )


def get_affected_groups(
    stored_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct group keys of the incoming laps and of their stored versions.

    Both are needed because an update can move a lap to another group.
    """
    matched_df = stored_df.join(incoming_df.select("id"), "id", "left_semi")
    return materialize(
        matched_df.select(*keys).unionByName(incoming_df.select(*keys)).distinct()
    )


def recompute_affected_features(
    stored_df: DataFrame | None, incoming_df: DataFrame
) -> DataFrame:
    """Recompute features for all laps in the sequences affected by ``incoming_df``.

    ``stored_df`` is the existing feature table, which holds each lap's source columns and version
    alongside its features. Upserting the result into it by id is equivalent to a full rebuild.
    """
    laps = incoming_df.select(*VERSIONED_COLUMNS)
    if stored_df is not None:
        affected_groups = get_affected_groups(
            stored_df, incoming_df, DRIVER_RACE_SEQUENCE.keys
        )
        history_df = stored_df.join(
            affected_groups, list(DRIVER_RACE_SEQUENCE.keys), "left_semi"
        ).select(*VERSIONED_COLUMNS)
        laps = materialize(
            get_latest_per_key(history_df.unionByName(laps), ["id"], VERSION_COLUMNS)
        )
    return with_lap_features(laps).select(*VERSIONED_COLUMNS, *HISTORY_FEATURES)
