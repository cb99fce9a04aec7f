"""Tests that skew-handling plans return the same rows as the default plans, in smaller tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    row_number,
    spark_partition_id,
)

from stintwise.functions.keys import seeded_hash
from stintwise.operators.features import (
    HISTORY_FEATURES,
    SequenceSpec,
    with_lap_features,
)
from stintwise.operators.frames import join_group_summary
from stintwise.operators.ordered import (
    CHUNK,
    cumulative_counts,
    apply_group_windows,
    with_shuffled_position,
)
from tests.helpers import (
    LOW_ROW_LIMITS,
    assert_records_equal,
    collect_records,
    settings,
)
from tests.made_up import create_df, make_lap, make_dirty_lap, with_duplicates


def max_partition_share(rows: list[dict]) -> float:
    return max(Counter(row["task"] for row in rows).values()) / len(rows)


@pytest.mark.parametrize("limit", [2, 150])
def test_features_are_independent_of_chunk_size_with_null_keys(spark, limit):
    rng = random.Random(3)
    rows = [
        make_dirty_lap(rng, i) | {"compound": [None, "SOFT"][i % 2]} for i in range(400)
    ]
    laps_df = create_df(
        spark,
        with_duplicates(rng, [*rows, make_dirty_lap(rng, 400) | {"compound": "WET"}]),
    )
    sequence_spec = SequenceSpec(("compound",), "stint")
    expected = collect_records(with_lap_features(laps_df, sequence_spec))
    with settings(spark, {"spark.stintwise.maxWindowRows": limit}):
        assert_records_equal(
            collect_records(with_lap_features(laps_df, sequence_spec)), expected
        )
    assert len(expected) == 401


def test_splits_hot_key_with_constant_order_column(spark):
    df = spark.range(6000).selectExpr("id", "if(id < 3000, -1, id) AS key")

    def with_chunk_id(subset_df, windows):
        return subset_df.withColumn(
            "chunk", col(CHUNK) if CHUNK in subset_df.columns else lit(0)
        )

    with settings(spark, {"spark.stintwise.maxWindowRows": 500}):
        chunked_df = apply_group_windows(df, ["key"], [col("key")], "id", with_chunk_id)
    assert chunked_df.count() == 6000
    assert (
        chunked_df.groupBy("key", "chunk").count().agg(F.max("count")).first()[0] <= 500
    )


@pytest.mark.parametrize("broadcast_limit", ["100k", "1m", "1g"])
def test_spreads_single_large_sequence_across_partitions(spark, broadcast_limit):
    laps_df = create_df(spark, [make_lap(i) for i in range(6000)])
    conf = {
        "spark.stintwise.maxWindowRows": 100,
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with settings(spark, conf):
        features_df = with_lap_features(laps_df).select(*HISTORY_FEATURES)
        rows = collect_records(features_df.withColumn("task", spark_partition_id()))
    assert max_partition_share(rows) < 1 / 3


def test_spreads_distinct_values_in_narrow_range_across_partitions(spark):
    df = spark.range(4000).select((0.5 + col("id") * 1e-14).alias("score"))
    conf = {"spark.stintwise.maxWindowRows": 100, "spark.sql.adaptive.enabled": False}
    with settings(spark, conf):
        counts_df = cumulative_counts(df, [], "score", {"n": lit(True)})
        rows = collect_records(counts_df.withColumn("task", spark_partition_id()))
    rows.sort(key=lambda row: row["score"])
    assert [row["n_so_far"] for row in rows] == list(range(1, 4001))
    assert max_partition_share(rows) < 1 / 3


def test_shuffled_position_matches_row_number(spark):
    df = spark.range(500).withColumn("label", col("id") % 7 == 0)
    window = Window.partitionBy("label").orderBy(seeded_hash(5, "id"))
    assert_records_equal(
        collect_records(with_shuffled_position(df, ["label"], "id", 5, "place")),
        collect_records(df.withColumn("place", row_number().over(window))),
    )


def test_summary_join_broadcasts_only_largest_groups_and_preserves_rows(spark, capsys):
    df = spark.range(90).withColumn("key", greatest(col("id") - 60, lit(0)))
    summary_df = df.groupBy("key").agg(count("*").alias("n"), F.max("id").alias("last"))
    with settings(spark, LOW_ROW_LIMITS | {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = join_group_summary(df, summary_df, ["key"], "n")
        joined_df.explain()
        assert_records_equal(
            collect_records(joined_df),
            collect_records(df.join(summary_df, "key").drop("n")),
        )
    assert "TakeOrderedAndProject(limit=2" in capsys.readouterr().out
