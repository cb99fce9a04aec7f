"""Tests that fits and jobs share computation or run concurrently without mixing up results."""

import pytest
from stintwise.models.families import BoostedSpec, FitRequest
from stintwise.models.training import TrainingSet, partition_for_training
from stintwise.plans.study import Study
from tests.helpers import FAST_BOOSTED, settings
from tests.test_binned_trees import FORCE_BINNED_CONF, make_synthetic_laps, scores

MISSING_COLUMNS = ("lap_number", "track_position")


@pytest.fixture(scope="module")
def laps(spark):
    return partition_for_training(
        make_synthetic_laps(spark, 30_001).selectExpr("*", "int(id % 3) AS fold_idx")
    )


def spy_on_calls(monkeypatch, target, name: str) -> list[tuple]:
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_counts_training_rows_for_all_folds_in_one_pass(spark, laps, monkeypatch):
    training_sets = TrainingSet(laps).without_each([(0,), (1,), (0, 1)]).values()
    count_calls, agg_calls = (
        spy_on_calls(monkeypatch, type(laps), name) for name in ("count", "agg")
    )
    with settings(spark, FORCE_BINNED_CONF):
        BoostedSpec.fit_together(
            [
                FitRequest(FAST_BOOSTED, training, ["tyre_life"])
                for training in training_sets
            ]
        )
    assert len(count_calls) + len(agg_calls) == 1
    assert [training.statistics.n_laps() for training in training_sets] == [
        20_000,
        20_001,
        10_000,
    ]
