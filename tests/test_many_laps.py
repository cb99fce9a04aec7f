"""Tests that large-input optimizations produce the same models and scores as the default path."""

import pytest
from pyspark.ml.functions import vector_to_array

from stintwise.models import boosting, store
from stintwise.models.binning import Bins
from stintwise.models.families import (
    STRICT_TOLERANCE,
    BoostedSpec,
    ForestSpec,
    LogisticSpec,
    PriorSpec,
    with_score,
)
from stintwise.models.training import TrainingSet, partition_for_training
from stintwise.plans.study import Study, run_tags
from stintwise.sources import files
from stintwise.sources.run_log import RunEntry
from stintwise.sources.workspace import Workspace
from tests.helpers import settings
from tests.test_binned_trees import (
    FORCE_BINNED_CONF,
    FEATURES,
    make_synthetic_laps,
    scores,
)
from tests.test_leaf_masks import BlackBoxModel

N_LAPS = 4001
DISCRETE_FEATURES = ["tyre_life", "stint", "pit_stop", "compound"]


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet(partition_for_training(make_synthetic_laps(spark, N_LAPS)))


@pytest.fixture(scope="module")
def n_different(training) -> int:
    return training.laps.select(*DISCRETE_FEATURES, training.label).distinct().count()


@pytest.mark.parametrize("balanced", [False, True])
def test_logistic_regression_aggregates_duplicates_into_weighted_rows(
    spark, training, n_different, balanced
):
    spec = LogisticSpec(
        balanced=balanced, inverse_penalty=0.05, tolerance=STRICT_TOLERANCE
    )
    baseline_model = spec.fit(training, DISCRETE_FEATURES)
    with settings(spark, FORCE_BINNED_CONF):
        weighted_model = spec.fit(training, DISCRETE_FEATURES)
    assert (
        weighted_model.stages[-1].summary.predictions.count()
        == n_different
        < N_LAPS / 4
    )
    assert scores(weighted_model, training.laps) == pytest.approx(
        scores(baseline_model, training.laps), abs=1e-6
    )


@pytest.fixture
def passes(monkeypatch) -> list[int]:
    """Record the total number of rows in the cached blocks on each boosting pass."""
    row_counts = []
    original_tally = boosting._MarginCache.tally

    def tally_spy(cache, tallies):
        row_counts.append(cache.blocks.map(lambda entry: len(entry[1].signs)).sum())
        return original_tally(cache, tallies)

    monkeypatch.setattr(boosting._MarginCache, "tally", tally_spy)
    return row_counts


def test_boosting_aggregates_duplicates_without_changing_scores(
    spark, training, n_different, passes, monkeypatch
):
    spec = BoostedSpec(max_trees=3, max_leaves=8, min_leaf_laps=150)
    repartitioned = TrainingSet(training.laps.repartition(5, "id"))
    monkeypatch.setattr(boosting, "MIN_LAPS_PER_TASK", 1000)
    with settings(spark, FORCE_BINNED_CONF):
        weighted_model = spec.fit(repartitioned, DISCRETE_FEATURES)
        assert n_different <= max(passes) <= 2 * n_different
        monkeypatch.setattr(boosting, "MAX_COMBINATIONS", 0)
        baseline_model = spec.fit(repartitioned, DISCRETE_FEATURES)
    assert passes[-1] == N_LAPS
    assert (
        scores(weighted_model, training.laps) == scores(baseline_model, training.laps)
    ).all()


def test_binning_skips_vector_assembly(training, capsys):
    _, encoded = training.encoded(BoostedSpec().preprocessing(FEATURES))
    assert (
        encoded.filter(vector_to_array("features") == encoded.feature_values).count()
        == N_LAPS
    )
    Bins.of(encoded, N_LAPS, 32, seed=1).packed(encoded, seed=1).explain()
    assert "UDF(struct(" not in capsys.readouterr().out
    encoded.select("features").explain()
    assert "UDF(struct(" in capsys.readouterr().out


def assert_scored_in_batches(model, laps, capsys) -> None:
    unseen_df = laps.replace("WET", "UNSEEN", "compound").replace(7, 700, "tyre_life")
    with_score(model, unseen_df).explain()
    assert "ArrowEvalPython" in capsys.readouterr().out
    assert scores(model, unseen_df) == pytest.approx(
        scores(BlackBoxModel(model), unseen_df), abs=1e-14
    )
    assert with_score(model, laps.filter("id < 0")).collect() == []


@pytest.mark.parametrize(
    "own", [{"max_leaves": 64}, {"min_leaf_laps": 3000}, {"automatic": True}]
)
def test_boosted_batch_scoring_matches_model_transform(spark, training, capsys, own):
    laps = training.laps.selectExpr("*", "string(id % 90) AS driver")
    features = [*FEATURES, "driver"] if "automatic" in own else FEATURES
    with settings(spark, FORCE_BINNED_CONF):
        model = BoostedSpec(max_trees=3, **own).fit(TrainingSet(laps), features)
    assert_scored_in_batches(model, laps, capsys)


def test_forest_batch_scoring_matches_model_transform(spark, training, capsys):
    with settings(spark, FORCE_BINNED_CONF):
        model = ForestSpec(n_trees=20, max_depth=7).fit(training, FEATURES)
    assert_scored_in_batches(model, training.laps, capsys)


def test_saved_model_trained_on_large_input_uses_batch_scoring(
    spark, training, tmp_path, capsys
):
    model_dir = Workspace.open(spark, str(tmp_path)).folder("model")
    with settings(spark, FORCE_BINNED_CONF):
        fitted_model = BoostedSpec(max_trees=3).fit(training, FEATURES)
        comparison_df = store.save_model(
            model_dir, fitted_model, "boosted", {}, training.laps
        )
        loaded_model = store.load_model(model_dir)
    assert (
        comparison_df.filter("score_before = score_after").count()
        == loaded_model.n_laps
        == N_LAPS
    )
    assert_scored_in_batches(loaded_model.pipeline, training.laps, capsys)


@pytest.mark.parametrize("labels", [[0, 1], [0], [1]])
def test_prior_model_trains_on_one_row_per_label(training, labels):
    laps = training.laps.filter(training.laps.pit_next_lap.isin(labels))
    model = PriorSpec().fit(TrainingSet(laps), FEATURES)
    assert model.stages[-1]._java_obj.rootNode().impurityStats().rawCount() == len(
        labels
    )
    assert set(scores(model, laps)) == {
        laps.filter("pit_next_lap = 1").count() / laps.count()
    }


def test_logged_model_trained_on_large_input_uses_batch_scoring(
    spark, training, tmp_path, capsys
):
    run_log = Study.open(spark, str(tmp_path)).run_log
    model_path = str(tmp_path / "model")
    BoostedSpec(max_trees=3).fit(training, FEATURES).save(model_path)
    artifacts = {"model": files.compute_fingerprint(spark, model_path)}
    entry = RunEntry(
        "submission",
        run_tags("final", "boosted"),
        {},
        {"model_rows": N_LAPS},
        artifacts,
    )
    with settings(spark, FORCE_BINNED_CONF):
        loaded_model = store.load_logged_model(
            run_log, run_log.log([entry]).first().run_id
        )
    assert_scored_in_batches(loaded_model, training.laps, capsys)
