import itertools
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Transformer
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, desc, explode, expr, lit, sequence
from stintwise.models.explain import permutation_importances, shapley_values
from stintwise.models.families import (
    GenericClassifierSpec,
    BoostedSpec,
    ForestSpec,
    LogisticSpec,
    ModelSpec,
    PriorSpec,
    get_tree_stats,
    with_score,
)
from stintwise.models.preprocessing import HASHED_WIDTH, vector_width
from stintwise.models.training import TrainingSet, partition_for_training
from stintwise.operators.feature_sets import FULL_FEATURES, RAW_FEATURES
from stintwise.plain_sql import load_job_sql
from stintwise.plans.comparison import BASE_RUNS, stack_oof_scores
from stintwise.plans.study import Study
from tests.helpers import reference_logistic_predict, pairwise_auc, run_sql, settings
from tests.made_up import create_df, make_lap


class ExpressionModel(Transformer):
    """Stub model that computes its predicted probability from a SQL expression."""

    def __init__(self, expression: str):
        super().__init__()
        self.expression = expression

    def _transform(self, dataset):
        p = expr(self.expression).cast("double")
        return dataset.withColumn("probability", array_to_vector(array(1 - p, p)))


@dataclass(frozen=True)
class SpyModel(ModelSpec):
    """Model spec that skips training and records the folds passed to each ``fit`` call."""

    family = "fixed"

    expression: str
    shown: list = field(default_factory=list)

    def fit(self, training, features):
        self.shown.append(sorted({row.fold_idx for row in training.laps.collect()}))
        return ExpressionModel(self.expression)


@pytest.fixture(scope="module")
def laps(spark, odd_dir):
    return Study.with_holdout(spark, odd_dir).folded_laps()


def fit(model: ModelSpec, laps, features=RAW_FEATURES):
    return model.fit(TrainingSet(laps), features)


def scores_by_id(scored_df, column="y_score") -> dict[int, float]:
    return dict(scored_df.select("id", column).collect())


@pytest.mark.parametrize(
    "model",
    [
        LogisticSpec(balanced=True),
        LogisticSpec(automatic=True),
        BoostedSpec(max_trees=3, max_leaves=4),
        ForestSpec(n_trees=20),
        GenericClassifierSpec(
            make_classifier=lambda: DecisionTreeClassifier(maxDepth=3)
        ),
    ],
    ids=lambda model: model.family,
)
def test_model_family_learns_and_handles_nulls_and_unseen_compounds(spark, laps, model):
    fitted = fit(model, laps.where("race_year <> 2024"))
    holdout_pdf = with_score(fitted, laps.where("race_year = 2024")).toPandas()
    assert pairwise_auc(holdout_pdf.pit_next_lap, holdout_pdf.y_score) > 0.7
    edge_cases_df = create_df(
        spark,
        [make_lap(1, compound="UNSEEN"), make_lap(2, **dict.fromkeys(RAW_FEATURES))],
    )
    assert (
        with_score(fitted, edge_cases_df).where("y_score BETWEEN 0 AND 1").count() == 2
    )


@pytest.mark.parametrize(
    "model",
    [
        LogisticSpec(),
        LogisticSpec(automatic=True),
        BoostedSpec(),
        ForestSpec(),
        PriorSpec(),
    ],
)
def test_fits_tiny_dataset_with_all_null_columns(spark, model):
    rows = [
        make_lap(i, pit_next_lap=i % 2, compound=None, stint=None) for i in range(4)
    ]
    df = create_df(spark, rows)
    scored_df = with_score(fit(model, partition_for_training(df)), df)
    assert scored_df.where("y_score BETWEEN 0 AND 1").count() == 4


def test_prior_model_predicts_positive_rate(laps):
    scored_pdf = with_score(fit(PriorSpec(), laps), laps).toPandas()
    assert np.allclose(scored_pdf.y_score, scored_pdf.pit_next_lap.mean())


def test_boosting_grows_all_trees_to_depth_derived_from_max_leaves(laps):
    assert [BoostedSpec(max_leaves=n).max_depth for n in (15, 31, 38, 56, 233)] == [
        4,
        5,
        5,
        6,
        8,
    ]
    weak_model = fit(BoostedSpec(max_trees=12, max_leaves=7), laps, ["track_position"])
    assert get_tree_stats(weak_model) == {"n_trees": 12, "tree_depth": 3}


def test_boosting_matches_gbt_classifier_on_duplicate_rows(laps):
    duplicated_df = laps.withColumn(
        "copy", explode(sequence(lit(0), col("id") % 7 + 2))
    )
    duplicated_df = partition_for_training(
        duplicated_df.withColumn("id", 10 * col("id") + col("copy"))
    )
    model = BoostedSpec(max_trees=3, max_leaves=7, min_leaf_laps=120)
    encoder, encoded_df = TrainingSet(duplicated_df).encoded(
        model.preprocessing(FULL_FEATURES)
    )
    fitted = model.fit_classifier(encoded_df)
    reference = GBTClassifier(
        maxIter=3, maxDepth=3, minInstancesPerNode=120, maxBins=128
    ).fit(encoded_df)
    actual, expected = [
        scores_by_id(with_score(m, encoder.transform(laps)))
        for m in (fitted, reference)
    ]
    assert actual == expected


def test_fit_is_independent_of_input_partitioning_and_order(laps):
    original_df, repartitioned_df = [
        with_score(fit(ForestSpec(n_trees=5), partition_for_training(df)), laps)
        for df in (laps, laps.repartition(5).sortWithinPartitions(desc("id")))
    ]
    assert scores_by_id(original_df) == scores_by_id(repartitioned_df)


def test_automatic_preprocessing_infers_encodings_from_data(spark):
    df = spark.range(200).selectExpr(
        "nullif(id, 3) AS gappy",
        "string(id % 3) AS few",
        "string(nullif(id, 3)) AS many",
        "double(NULL) AS empty",
    )
    encoded_df = (
        LogisticSpec(automatic=True).preprocessing(df.columns).fit(df).transform(df)
    )
    assert (
        vector_width(encoded_df)
        == len(encoded_df.first().features)
        == 2 + 3 + HASHED_WIDTH
    )


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_stacked_scores_match_reference_logistic_regression(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    matrix = pd.DataFrame(run_sql(data_dir, load_job_sql("oof_score_matrix"))).query(
        "is_complete"
    )
    runs, expected = list(BASE_RUNS), {}
    for fold, validation_pdf in matrix.groupby("fold_idx"):
        train_pdf = matrix[matrix.fold_idx != fold]
        predictions = reference_logistic_predict(
            train_pdf[runs].values, train_pdf.y_true.values, validation_pdf[runs].values
        )
        expected.update(zip(validation_pdf.id, predictions, strict=True))
    scores = scores_by_id(stack_oof_scores(spark, data_dir), "stack_score")
    assert scores == pytest.approx(expected, rel=2e-3)


@pytest.mark.parametrize("ring_size", [100, 100_000])
def test_permuting_perfect_feature_drops_accuracy_to_chance(
    spark, monkeypatch, ring_size
):
    df = spark.range(2000).selectExpr(
        "id", "int(id < 500) AS y", "if(id < 500, NULL, 1) AS signal", "id % 9 AS noise"
    )
    monkeypatch.setattr("stintwise.models.explain.RING_LAPS", ring_size)
    importances_df = permutation_importances(
        ExpressionModel("signal IS NULL"), df, ["signal", "noise"], "y"
    )
    noise, signal = sorted(importances_df.collect())
    assert (noise.importance_mean, noise.importance_std, noise.base_accuracy) == (
        0,
        0,
        1,
    )
    assert signal.importance_mean == pytest.approx(2 * 0.25 * 0.75, abs=0.015)
    assert 0 < signal.importance_std < 0.03


def test_shapley_values_match_average_over_all_permutations(spark):
    def predict(a, b, tyre, unused):
        return (a * (b or 0) + 3 * a * (tyre == "SOFT") + (b or 0)) / 100

    features = ["a", "b", "tyre", "unused"]
    schema = "id int, a int, b double, tyre string, unused int"
    instance = (4, 2.5, "SOFT", 1)
    background = [(1, None, "HARD", 2), (2, 7.0, None, 3), (0, 1.0, "SOFT", 4)]
    expected = dict.fromkeys(features, 0.0)
    samples = list(itertools.product(background, itertools.permutations(range(4))))
    for baseline, permutation in samples:
        inputs = list(baseline)
        for feature_idx in permutation:
            previous_score, inputs[feature_idx] = (
                predict(*inputs),
                instance[feature_idx],
            )
            expected[features[feature_idx]] += (
                predict(*inputs) - previous_score
            ) / len(samples)

    # With at most pairwise interactions, one permutation and its reverse give the exact values.
    shapley_df = shapley_values(
        ExpressionModel(
            "(a * coalesce(b, 0) + 3 * a * int(tyre <=> 'SOFT') + coalesce(b, 0)) / 100"
        ),
        create_df(spark, [(9, *instance)], schema),
        create_df(spark, [(i, *row) for i, row in enumerate(background)], schema),
        features,
    )
    attributions = dict(shapley_df.select("feature", "attribution").collect())
    assert attributions == pytest.approx(expected) and attributions["unused"] == 0
