"""Tests comparing trees trained on blocks of binned laps with Spark ML's built-in estimators."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier

from stintwise.models.families import BoostedSpec, get_tree_stats, with_score
from stintwise.models.training import TrainingSet, partition_for_training
from stintwise.sources.scratch import get_app_scratch_folder
from tests.helpers import settings

FORCE_BINNED_CONF = {"spark.stintwise.maxUnbinnedLaps": 0}
FEATURES = ["tyre_life", "laptime_delta_prev", "stint", "pit_stop", "compound"]


def make_synthetic_laps(spark, n_laps: int):
    return spark.range(n_laps, numPartitions=3).selectExpr(
        "id",
        "int(rand(1) * 40) AS tyre_life",
        "if(rand(2) < 0.1, NULL, randn(3)) AS laptime_delta_prev",
        "int(NULL) AS stint",
        "int(rand(4) < 0.2) AS pit_stop",
        "get(array('HARD', 'MEDIUM', 'SOFT', 'WET'), int(rand(5) * 5)) AS compound",
        "int(tyre_life / 20 + coalesce(laptime_delta_prev, 1) / 2 - pit_stop"
        " + int(coalesce(compound IN ('HARD', 'SOFT'), false)) + randn(6) > 2) AS pit_next_lap",
    )


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet(partition_for_training(make_synthetic_laps(spark, 4001)))


def scores(model, laps) -> np.ndarray:
    return with_score(model, laps).toPandas().sort_values("id").y_score.to_numpy()


def test_large_input_uses_binned_boosting_on_all_rows(spark, monkeypatch):
    monkeypatch.setattr(GBTClassifier, "fit", None)
    model = BoostedSpec(max_trees=2).fit(
        TrainingSet(make_synthetic_laps(spark, 250_000)), FEATURES
    )
    assert get_tree_stats(model) == {"n_trees": 2, "tree_depth": 5}
    for tree in model.stages[-1]._java_obj.trees():
        assert tree.rootNode().impurityStats().rawCount() == 250_000


def test_binned_boosting_matches_unbinned_scores(spark, training, tmp_path):
    spec = BoostedSpec(max_trees=12, max_leaves=16, min_leaf_laps=60)
    unbinned_model = spec.fit(training, FEATURES)
    scratch_dir = Path(urlparse(get_app_scratch_folder(spark)).path)
    temp_dirs_before = set(scratch_dir.glob("temporary-*"))
    with settings(spark, FORCE_BINNED_CONF):
        spec.fit(training, FEATURES).save(str(tmp_path / "model"))
    assert set(scratch_dir.glob("temporary-*")) == temp_dirs_before
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert get_tree_stats(loaded_model) == get_tree_stats(unbinned_model)
    assert scores(loaded_model, training.laps) == pytest.approx(
        scores(unbinned_model, training.laps), abs=1e-6
    )


@pytest.mark.parametrize("chance", [{"row_share": 0.5}, {"features_per_split": "sqrt"}])
def test_row_and_feature_subsampling_is_deterministic_per_seed(spark, training, chance):
    with settings(spark, FORCE_BINNED_CONF):
        specs = [
            BoostedSpec(max_trees=2, max_leaves=8, seed=seed, **chance)
            for seed in (1, 1, 2)
        ]
        baseline, same_seed, other_seed = [
            scores(spec.fit(training, FEATURES), training.laps) for spec in specs
        ]
    assert (baseline == same_seed).all() and (baseline != other_seed).any()


def test_single_class_input_produces_trees_without_splits(spark, training):
    laps = training.laps.where("pit_next_lap = 0")
    unbinned_model = BoostedSpec(max_trees=2).fit(TrainingSet(laps), FEATURES)
    with settings(spark, FORCE_BINNED_CONF):
        binned_model = BoostedSpec(max_trees=2).fit(TrainingSet(laps), FEATURES)
    assert get_tree_stats(binned_model) == {"n_trees": 2, "tree_depth": 0}
    assert scores(binned_model, laps) == pytest.approx(
        scores(unbinned_model, laps), abs=1e-6
    )


def test_fit_parallelizes_across_cores_without_changing_scores(
    spark, training, monkeypatch
):
    partition_counts = []
    original_tree_reduce = RDD.treeReduce

    def tree_reduce_spy(rdd, *args):
        partition_counts.append(rdd.getNumPartitions())
        return original_tree_reduce(rdd, *args)

    spec = BoostedSpec(max_trees=2, max_leaves=4)
    with settings(spark, FORCE_BINNED_CONF):
        baseline_model = spec.fit(training, FEATURES)
        monkeypatch.setattr(RDD, "treeReduce", tree_reduce_spy)
        monkeypatch.setattr("stintwise.models.boosting.MIN_LAPS_PER_TASK", 1000)
        parallel_model = spec.fit(training, FEATURES)
    assert set(partition_counts) == {
        max(2, min(5, spark.sparkContext.defaultParallelism))
    }
    assert (
        scores(parallel_model, training.laps) == scores(baseline_model, training.laps)
    ).all()
