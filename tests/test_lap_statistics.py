"""Tests for feature statistics computed jointly for all cross-validation training sets."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stintwise.errors import DataCheckError
from stintwise.models.lap_statistics import LapStatistics
from stintwise.models.training import TrainingSet
from tests.helpers import settings

HELD_OUT_FOLDS = [(0,), (1,), (2,), (0, 1), (0, 1, 2)]
NUMERIC_FEATURES = ["spread", "tied", "only_in_first", "constant"]


@pytest.fixture(scope="module")
def laps(spark):
    return spark.range(0, 200, numPartitions=2).selectExpr(
        "id % 3 AS fold_idx",
        "IF(id % 7 = 0, NULL, 1e6 + sin(id) * (1 + id % 3)) AS spread",
        "id % 4 - 3 AS tied",
        "IF(id % 3 = 0, id, NULL) AS only_in_first",
        "2.5D AS constant",
        "IF(id = 3, 'WET', IF(id % 3 = 1, '', IF(id > 9, 'SOFT', NULL))) AS compound",
    )


@pytest.mark.parametrize("window_rows", [250_000, 20])
def test_statistics_exclude_held_out_folds(spark, laps, window_rows):
    laps_pdf = laps.toPandas()
    with settings(spark, {"spark.stintwise.maxWindowRows": window_rows}):
        for held_out, training in (
            TrainingSet(laps).without_each(HELD_OUT_FOLDS).items()
        ):
            train_pdf = laps_pdf[~laps_pdf.fold_idx.isin(held_out)]
            assert training.statistics.vocabulary("compound") == sorted(
                {*train_pdf.compound.dropna()}
            )
            numeric_stats = training.statistics.numbers(NUMERIC_FEATURES)
            assert set(numeric_stats) == {
                name for name in NUMERIC_FEATURES if train_pdf[name].notna().any()
            }
            for name, stats in numeric_stats.items():
                values = train_pdf[name].dropna().to_numpy(float)
                assert (stats.median, stats.varies) == (
                    np.median(values),
                    np.ptp(values) > 0,
                )
                expected = len(values) / len(train_pdf), values.mean(), values.var()
                assert (stats.share, stats.mean, stats.variance) == pytest.approx(
                    expected
                )


def test_statistics_are_cached_across_training_sets(spark, laps):
    first, *others = TrainingSet(laps).without_each(HELD_OUT_FOLDS).values()
    first.statistics.numbers(NUMERIC_FEATURES)
    first.statistics.vocabulary("compound")
    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    for training in others:
        training.statistics.numbers(NUMERIC_FEATURES[:2])
        training.statistics.vocabulary("compound")
    assert max(tracker.getJobIdsForGroup()) == last_job_id


def test_empty_input_returns_empty_statistics(laps):
    statistics = LapStatistics.of(laps.where(lit(False)))
    assert (
        statistics.numbers(NUMERIC_FEATURES),
        statistics.vocabulary("compound"),
    ) == ({}, [])


def test_vocabulary_raises_when_cardinality_exceeds_limit(spark, laps):
    with settings(spark, {"spark.stintwise.maxDistinctValues": 2}):
        with pytest.raises(DataCheckError, match="compound"):
            LapStatistics.of(laps).vocabulary("compound")
