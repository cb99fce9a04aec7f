import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from stintwise.errors import DataCheckError
from stintwise.operators import splits as operators
from stintwise.operators.checks import (
    require_disjoint_groups,
    require_keys_exactly_once,
)
from stintwise.operators.sampling import stratified_sample
from stintwise.plans.study import Study
from tests.helpers import LOW_ROW_LIMITS, settings
from tests.made_up import create_df, make_dirty_tables, write_tables


def assert_folds_grouped_and_balanced(rows: list[tuple]) -> None:
    """Assert that ``(group, label, fold)`` rows form five group-disjoint, stratified folds."""
    assert len({(group, fold) for group, _, fold in rows}) == len(
        {group for group, _, _ in rows}
    )
    assert {fold for _, _, fold in rows} == set(range(5))
    for target_label in (0, 1):
        group_counts = Counter(
            group for group, label, _ in rows if label == target_label
        )
        fold_counts = Counter(fold for _, label, fold in rows if label == target_label)
        fold_sizes = [fold_counts[fold] for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= max(group_counts.values())


@pytest.mark.parametrize("n_groups", [5, 203])
def test_folds_stay_balanced_when_assigned_by_multiple_tasks(
    spark, monkeypatch, n_groups
):
    monkeypatch.setattr(operators, "HANDS_PER_DECK", 4)
    rng = random.Random(n_groups)
    laps = [
        (group or None, label)
        for group in range(n_groups)
        for label in [1] * rng.randint(1, 6) + [0] * rng.choice([0, 1, 9])
    ]
    with settings(spark, LOW_ROW_LIMITS):
        folds_df = operators.with_group_folds(
            create_df(spark, laps, "part int, y int"), ["part"], "y"
        )
        rows = folds_df.collect()
    assert len(rows) == len(laps)
    assert_folds_grouped_and_balanced(rows)


@pytest.mark.parametrize(
    ("n_positive", "quotas"), [(25, {0: 8, 1: 2}), (1, {0: 10, 1: 1}), (0, {0: 10})]
)
def test_stratum_quotas_round_half_to_even_with_minimum_of_one(
    spark, n_positive, quotas
):
    laps_df = spark.range(100).withColumn("y", (col("id") < n_positive).cast("int"))
    assert (
        Counter(row.y for row in stratified_sample(laps_df, 10, "y").collect())
        == quotas
    )


def test_group_overlap_error_reports_count_and_first_five_groups(spark):
    df = spark.range(14).select(
        (col("id") % 7).alias("part"), col("id").alias("fold_idx")
    )
    with pytest.raises(
        DataCheckError, match=r"7 groups .* \['0', '1', '2', '3', '4'\]"
    ):
        require_disjoint_groups(df, ["part"], "fold_idx")
    with pytest.raises(DataCheckError, match="missing columns: race"):
        operators.with_group_folds(df)


@pytest.mark.parametrize("ids", [[0], [0, 1, 1], [0, 1, 2]])
def test_detects_missing_duplicate_and_extra_keys(spark, ids):
    with pytest.raises(DataCheckError):
        require_keys_exactly_once(
            spark.range(2), create_df(spark, [(row_id,) for row_id in ids], "id bigint")
        )
