"""Partitioning, fold splitting and encoding of training data."""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, lit, pmod

from stintwise.functions.keys import SEED, seeded_hash
from stintwise.models.binned import MAX_COMBINATIONS
from stintwise.models.lap_statistics import LapStatistics
from stintwise.models.preprocessing import FEATURE_VECTOR, Preprocessing, feature_values
from stintwise.session import max_training_laps, max_unbinned_laps
from stintwise.sources.schemas import LABEL
from stintwise.sources.scratch import checkpoint, materialize

# Fitting makes hundreds of passes over the data. Below the minimum, task startup overhead
# dominates; above the maximum, cached partitions put pressure on executor memory.
MIN_LAPS_PER_TASK = 30_000
MAX_LAPS_PER_TASK = 1_000_000

# Declares two classes, which saves a pass and keeps both probabilities if one label is absent.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Number of laps that a deduplicated row represents.
DUPLICATE_COUNT_COLUMN = "n_alike"

Folds = tuple[int, ...]


def partition_for_training(laps: DataFrame) -> DataFrame:
    """Checkpoint laps in balanced partitions whose contents and order depend only on the ids.

    Spark's estimators draw random numbers per partition, so deterministic partitioning makes a fit
    reproducible on any cluster. ``laps`` is evaluated twice and should be cheap to compute.
    """
    n_laps = laps.count()
    # Partition count and size grow at the same rate until the size reaches MAX_LAPS_PER_TASK.
    n_partitions = math.ceil(
        max(1, math.sqrt(n_laps / MIN_LAPS_PER_TASK), n_laps / MAX_LAPS_PER_TASK)
    )
    return checkpoint(laps.repartition(n_partitions, "id").sortWithinPartitions("id"))


class TrainingSet:
    """Labelled laps, with fitted preprocessing cached so that models can share it."""

    def __init__(
        self,
        laps: DataFrame,
        label: str = LABEL,
        statistics: LapStatistics | None = None,
    ):
        self.laps = laps
        self.label = label
        self.statistics = statistics or LapStatistics.of(laps)
        self._encoded: dict[Preprocessing, tuple[PipelineModel, DataFrame]] = {}
        self._subsets: dict[Folds, TrainingSet] = {}
        self._locks: dict[Preprocessing | Folds, threading.Lock] = {}

    def without_each(self, held_out: Sequence[Folds]) -> dict[Folds, TrainingSet]:
        """Return a training set per tuple of held-out folds, computing their statistics together.

        If the session limits the number of training laps, each set is a seeded sample instead.
        """
        train_filters = [~col("fold_idx").isin(*folds) for folds in held_out]
        statistics = LapStatistics.of_subsets(self.laps, train_filters)
        return {
            folds: TrainingSet(
                self.laps.filter(train_filter), self.label, subset_stats
            )._bounded()
            for folds, train_filter, subset_stats in zip(
                held_out, train_filters, statistics, strict=True
            )
        }

    def without_folds(self, *folds: int) -> TrainingSet:
        """Return the subset excluding ``folds``, cached to share statistics and preprocessing."""
        with self._locks.setdefault(folds, threading.Lock()):
            if folds not in self._subsets:
                self._subsets |= self.without_each([folds])
            return self._subsets[folds]

    def _bounded(self) -> TrainingSet:
        if not (max_laps := max_training_laps(self.laps.sparkSession)):
            return self
        hash_bucket = pmod(
            seeded_hash(SEED, lit("training"), "id"), lit(self.laps.count())
        )
        return TrainingSet(
            partition_for_training(self.laps.filter(hash_bucket < max_laps)), self.label
        )

    def encoded(self, preprocessing: Preprocessing) -> tuple[PipelineModel, DataFrame]:
        """Return the fitted preprocessing and the laps as ``id``, ``features`` and ``label``.

        An additional ``feature_values`` column holds the same features as an array.
        """
        with self._locks.setdefault(preprocessing, threading.Lock()):
            if preprocessing not in self._encoded:
                encoder = preprocessing.fit(self.laps, self.statistics)
                self._encoded[preprocessing] = encoder, self._encode(encoder, self.laps)
            return self._encoded[preprocessing]

    def _encode(
        self, encoder: PipelineModel, laps: DataFrame, *extra_cols: str
    ) -> DataFrame:
        label_col = (
            col(self.label)
            .cast("double")
            .alias("label", metadata=BINARY_LABEL_METADATA)
        )
        values_col = feature_values(encoder)
        return encoder.transform(laps).select(
            "id", FEATURE_VECTOR, values_col, label_col, *extra_cols
        )

    def merged(
        self, encoder: PipelineModel, features: Sequence[str]
    ) -> DataFrame | None:
        """Return encoded laps deduplicated by features and label, with ``DUPLICATE_COUNT_COLUMN``.

        Returns ``None`` if the dataset is too small, or feature cardinality too high, to benefit.
        """
        if self.statistics.n_laps() <= max_unbinned_laps(self.laps.sparkSession):
            return None
        cardinalities = self.laps.agg(
            *[approx_count_distinct(name, 0.2) + 1 for name in features]
        )
        if math.prod(cardinalities.first()) > MAX_COMBINATIONS:
            return None
        grouped = self.laps.groupBy(*features, self.label)
        deduplicated_df = materialize(
            grouped.agg(
                F.min("id").alias("id"), count("*").alias(DUPLICATE_COUNT_COLUMN)
            )
        )
        return self._encode(
            encoder, partition_for_training(deduplicated_df), DUPLICATE_COUNT_COLUMN
        )
