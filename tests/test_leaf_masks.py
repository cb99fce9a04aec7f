"""Tests comparing boosted-tree permutation importance with rescoring every permuted lap."""

import pytest
from pyspark.ml import Transformer

from stintwise.models.explain import permutation_importances
from stintwise.models.families import BoostedSpec
from stintwise.models.training import TrainingSet, partition_for_training
from tests.test_binned_trees import FEATURES, make_synthetic_laps


class BlackBoxModel(Transformer):
    """Wrapper that hides a model's structure and exposes only its predictions."""

    def __init__(self, model: Transformer):
        super().__init__()
        self.model = model

    def _transform(self, dataset):
        return self.model.transform(dataset)


@pytest.mark.parametrize(
    ("max_leaves", "by_masks"), [(8, True), (64, True), (256, False)]
)
def test_permutation_importance_matches_black_box_scoring(
    spark, capsys, max_leaves, by_masks
):
    laps = partition_for_training(make_synthetic_laps(spark, 3001))
    spec = BoostedSpec(
        max_trees=3, max_leaves=max_leaves, min_leaf_laps=1, learning_rate=0.5
    )
    model = spec.fit(TrainingSet(laps), FEATURES)
    actual_df, expected_df = [
        permutation_importances(
            scorer, laps, FEATURES[::-1], "pit_next_lap", n_repeats=3
        )
        for scorer in (model, BlackBoxModel(model))
    ]
    actual_df.explain()
    assert ("MapInArrow" in capsys.readouterr().out) == by_masks
    assert actual_df.dtypes == expected_df.dtypes
    actual = sorted(actual_df.collect())
    expected = sorted(expected_df.collect())
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-15
    )
    assert max(row.importance_mean for row in actual) > 0.01
