"""Tests that partition sizes stay bounded as the number of scores grows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from stintwise.operators import ordered
from stintwise.sources import tables
from tests.helpers import assert_records_equal, collect_records, settings

N_LAPS, TASK_ROWS = 2000, 200


@pytest.fixture(autouse=True)
def small_tasks(spark):
    limits = {
        "spark.stintwise.maxTaskRows": TASK_ROWS,
        "spark.stintwise.maxWindowRows": 100,
    }
    with settings(spark, limits):
        yield


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("scores")
    laps = spark.range(N_LAPS)
    laps.selectExpr("id", "string(id % 7) AS driver").write.parquet(
        f"{base_dir}/laps_train.parquet"
    )
    laps.selectExpr(
        "id",
        "explode(array('a', 'b')) AS run_name",
        "int(id % 5) AS fold_idx",
        "int(id % 2) AS y_true",
        f"id / {N_LAPS} AS y_score",
    ).write.parquet(f"{base_dir}/model_scores.parquet")
    return str(base_dir)


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("keys", [["key"], []])
def test_cumulative_counts_with_few_ties_matches_default_and_bounds_partition_size(
    spark, keys
):
    df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, NULL, id % 199) AS key",
        "CASE WHEN id < 2000 THEN 0.5D WHEN id > 2100 THEN int(id / 3) / 2000 END AS value",
        "nullif(id % 7, 0) > 3 AS flag",
    )
    args = df, keys, "value", {"hits": col("flag")}
    bounded_df = ordered.cumulative_counts(*args, few_ties=True)
    assert_records_equal(
        collect_records(bounded_df), collect_records(ordered.cumulative_counts(*args))
    )
    assert max_partition_rows(bounded_df) <= 2 * TASK_ROWS


def test_score_lap_join_bounds_partition_size(spark, data_dir):
    scores, laps = tables.read_copartitioned_scores_and_laps(spark, data_dir, "driver")
    joined = scores.join(laps, "id")
    assert joined.count() == 2 * N_LAPS and max_partition_rows(joined) <= 2 * TASK_ROWS


def test_score_deduplication_bounds_partition_size(spark, data_dir):
    scores = tables.read_distinct_scores(spark, data_dir)
    assert scores.count() == 2 * N_LAPS and max_partition_rows(scores) <= 2 * TASK_ROWS
