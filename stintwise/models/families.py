"""Model family specs, each of which fits a Spark ML pipeline from feature columns to scores."""

from __future__ import annotations

import dataclasses
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, when

from stintwise.errors import DataCheckError
from stintwise.functions.keys import SEED
from stintwise.models.batch_scoring import with_batch_score
from stintwise.models.binning import MAX_BINS, MAX_DEPTH
from stintwise.models.boosting import BoostedFit, fit_boosted
from stintwise.models.forest import fit_forest
from stintwise.models.lap_statistics import LapStatistics
from stintwise.models.preprocessing import (
    FEATURE_VECTOR,
    AutomaticPreprocessing,
    DeclaredPreprocessing,
    EncodingRequirements,
    Preprocessing,
    max_vocabulary_size,
    vector_feature_names,
    vector_width,
)
from stintwise.models.training import DUPLICATE_COUNT_COLUMN, TrainingSet
from stintwise.operators.checks import require_columns
from stintwise.operators.feature_sets import CATEGORICAL_FEATURES, validate_features
from stintwise.session import max_unbinned_laps, run_concurrently
from stintwise.sources.scratch import materialize

# Convergence tolerance for regressions where individual probabilities matter, not just ranking.
STRICT_TOLERANCE = 1e-10


class FitRequest(NamedTuple):
    """A request to fit a model on the given ``features`` of a training set."""

    model: ModelSpec
    training: TrainingSet
    features: Sequence[str]


@dataclass(frozen=True, kw_only=True)
class ModelSpec(ABC):
    """Hyperparameters of an unfitted model."""

    family: ClassVar[str]

    def settings(self) -> dict:
        return dataclasses.asdict(self)

    def effort(self) -> float:
        """Estimate the training cost relative to other specs of the same family."""
        return 1.0

    @abstractmethod
    def fit(self, training_set: TrainingSet, features: Sequence[str]) -> Transformer:
        """Fit a model that appends the standard ``probability`` vector column."""

    def shared_passes(self) -> Hashable | None:
        """Return a grouping key for specs that benefit from batching on large data, or ``None``."""
        return None

    @classmethod
    def fit_together(cls, requests: Sequence[FitRequest]) -> list[Transformer]:
        """Fit a batch of requests of this family, equivalent to calling :meth:`fit` on each."""
        return [
            spec.fit(training_set, features)
            for spec, training_set, features in requests
        ]


@dataclass(frozen=True, kw_only=True)
class PipelineSpec(ModelSpec):
    """Preprocessing plus one classifier. ``automatic`` infers the preprocessing from the data."""

    encoding: ClassVar[EncodingRequirements] = EncodingRequirements.MARKED

    automatic: bool = False

    def preprocessing(self, features: Sequence[str]) -> Preprocessing:
        if self.automatic:
            return AutomaticPreprocessing(tuple(features), self.encoding)
        numeric = tuple(name for name in features if name not in CATEGORICAL_FEATURES)
        categorical = tuple(name for name in features if name in CATEGORICAL_FEATURES)
        return DeclaredPreprocessing(numeric, categorical, self.encoding)

    def _encoded(
        self, training_set: TrainingSet, features: Sequence[str]
    ) -> tuple[PipelineModel, DataFrame]:
        validate_features(features, training_set.label)
        require_columns(training_set.laps, ["id", *features, training_set.label])
        return training_set.encoded(self.preprocessing(features))

    def fit(self, training_set: TrainingSet, features: Sequence[str]) -> PipelineModel:
        """Fit preprocessing and classifier on all training laps, even those with null features."""
        encoder, encoded_df = self._encoded(training_set, features)
        return PipelineModel([*encoder.copy().stages, self.fit_classifier(encoded_df)])

    @abstractmethod
    def fit_classifier(self, encoded_df: DataFrame) -> Transformer:
        """Fit the classifier on the DataFrame returned by :meth:`TrainingSet.encoded`."""


@dataclass(frozen=True, kw_only=True)
class PriorSpec(PipelineSpec):
    """Baseline that predicts the training set's positive rate, using a tree with no splits."""

    family: ClassVar[str] = "prior"

    def fit_classifier(self, encoded_df: DataFrame) -> Transformer:
        # The tree uses no features, so one weighted row per label is equivalent to the full data.
        zeros = array_to_vector(array_repeat(lit(0.0), vector_width(encoded_df)))
        counts_df = materialize(encoded_df.groupBy("label").count()).withColumn(
            FEATURE_VECTOR, zeros
        )
        return DecisionTreeClassifier(maxDepth=0, weightCol="count").fit(counts_df)


@dataclass(frozen=True, kw_only=True)
class LogisticSpec(PipelineSpec):
    """Logistic regression minimising the total log loss plus ``||w||^2 / (2 * inverse_penalty)``.

    The intercept is not penalised. ``balanced`` weights the laps so that both classes contribute
    equally. On large datasets, laps with identical features and label become one weighted row.
    """

    family: ClassVar[str] = "logistic"
    encoding: ClassVar[EncodingRequirements] = EncodingRequirements.LINEAR

    inverse_penalty: float = 1.0
    balanced: bool = False
    max_iterations: int = 1000
    tolerance: float = 1e-6

    def _encoded(
        self, training_set: TrainingSet, features: Sequence[str]
    ) -> tuple[PipelineModel, DataFrame]:
        encoder, encoded_df = super()._encoded(training_set, features)
        deduplicated_df = training_set.merged(encoder, features)
        return encoder, encoded_df if deduplicated_df is None else deduplicated_df

    def fit_classifier(self, encoded_df: DataFrame) -> Transformer:
        is_positive = col("label") == 1
        is_deduplicated = DUPLICATE_COUNT_COLUMN in encoded_df.columns
        weight = col(DUPLICATE_COUNT_COLUMN) if is_deduplicated else lit(1)
        totals = encoded_df.agg(F.sum(weight), F.sum(when(is_positive, weight))).first()
        n_laps, n_positive = (total or 0 for total in totals)
        if not 0 < n_positive < n_laps:
            raise DataCheckError(
                "a logistic regression needs training laps of both labels"
            )
        classifier = LogisticRegression(
            # Spark minimises the mean loss, so the penalty is also divided by the lap count.
            regParam=1 / (self.inverse_penalty * n_laps),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        if self.balanced:
            weight *= (
                n_laps
                / 2
                / when(is_positive, n_positive).otherwise(n_laps - n_positive)
            )
        if self.balanced or is_deduplicated:
            encoded_df = encoded_df.withColumn("weight", weight)
            classifier.setWeightCol("weight")
        return classifier.fit(encoded_df)


@dataclass(frozen=True, kw_only=True)
class BoostedSpec(PipelineSpec):
    """Gradient-boosted trees with log loss. Always fits ``max_trees``, with no validation split.

    Spark grows trees level-wise, so ``max_leaves`` is converted to the depth whose leaf count is
    closest on a log scale. Early stopping is not used because Spark can only stop at the first tree
    that brings no improvement, which hurts accuracy.
    """

    family: ClassVar[str] = "boosted"

    learning_rate: float = 0.1
    max_trees: int = 100
    max_leaves: int = 31
    min_leaf_laps: int = 20
    max_bins: int = 128
    row_share: float = 1.0
    features_per_split: str = "all"
    seed: int = SEED

    @property
    def max_depth(self) -> int:
        return round(math.log2(self.max_leaves))

    def settings(self) -> dict:
        return {**super().settings(), "max_depth": self.max_depth}

    def effort(self) -> float:
        return self.max_trees * self.max_depth

    def shared_passes(self) -> Hashable:
        return type(self)

    def _learner(self, encoded_df: DataFrame) -> GBTClassifier:
        return GBTClassifier(
            stepSize=self.learning_rate,
            maxIter=self.max_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_laps,
            maxBins=_bins(encoded_df, self.max_bins),
            subsamplingRate=self.row_share,
            featureSubsetStrategy=self.features_per_split,
            seed=self.seed,
        )

    def fit_classifier(self, encoded_df: DataFrame) -> Transformer:
        estimator = self._learner(encoded_df)
        if n_laps := _count_binnable_laps(estimator, encoded_df):
            return fit_boosted([BoostedFit(estimator, encoded_df, n_laps)])[0]
        return estimator.fit(encoded_df)

    @classmethod
    def fit_together(cls, requests: Sequence[FitRequest]) -> list[Transformer]:
        def prepare(request: FitRequest) -> tuple[list[Transformer], BoostedFit | None]:
            encoder, encoded_df = request.model._encoded(
                request.training, request.features
            )
            estimator = request.model._learner(encoded_df)
            stages = encoder.copy().stages
            if n_laps := _count_binnable_laps(
                estimator, encoded_df, request.training.statistics
            ):
                shared_df, feature_indices = _shared_encoding(request, requests)
                return stages, BoostedFit(estimator, shared_df, n_laps, feature_indices)
            return [*stages, estimator.fit(encoded_df)], None

        prepared = run_concurrently(
            requests[0].training.laps.sparkSession, prepare, requests
        )
        boosted_models = iter(
            fit_boosted([pending for _, pending in prepared if pending])
        )
        return [
            PipelineModel([*stages, next(boosted_models)] if pending else stages)
            for stages, pending in prepared
        ]


@dataclass(frozen=True, kw_only=True)
class ForestSpec(PipelineSpec):
    """Random forest: averages trees fit on bootstrap samples with random features per split.

    Held-out ROC AUC plateaus at the default depth; deeper trees only add cost.
    """

    family: ClassVar[str] = "forest"
    encoding: ClassVar[EncodingRequirements] = EncodingRequirements.FILLED

    n_trees: int = 200
    max_depth: int = 10
    min_leaf_laps: int = 1
    max_bins: int = 32
    features_per_split: str = "sqrt"
    seed: int = SEED

    def effort(self) -> float:
        return (
            self.n_trees
            * self.max_depth**2
            * (3 if self.features_per_split == "all" else 1)
        )

    def fit_classifier(self, encoded_df: DataFrame) -> Transformer:
        estimator = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_laps,
            maxBins=_bins(encoded_df, self.max_bins),
            featureSubsetStrategy=self.features_per_split,
            seed=self.seed,
        )
        if n_laps := _count_binnable_laps(estimator, encoded_df):
            return fit_forest(estimator, encoded_df, n_laps)
        return estimator.fit(encoded_df)


@dataclass(frozen=True, kw_only=True)
class GenericClassifierSpec(PipelineSpec):
    """Any probabilistic Spark ML classifier, on standardised numeric and one-hot features."""

    family: ClassVar[str] = "custom"
    encoding: ClassVar[EncodingRequirements] = EncodingRequirements.LINEAR

    make_classifier: Callable[[], Estimator]

    def settings(self) -> dict:
        param_map = self.make_classifier().extractParamMap()
        return {param.name: value for param, value in param_map.items()}

    def fit_classifier(self, encoded_df: DataFrame) -> Transformer:
        return self.make_classifier().fit(encoded_df)


DEFAULT_BOOSTED = BoostedSpec()
DEFAULT_FAMILIES = (LogisticSpec(), DEFAULT_BOOSTED, ForestSpec())

# Hyperparameters of the final model.
TUNED_BOOSTED = BoostedSpec(
    learning_rate=0.127, max_trees=152, max_leaves=38, min_leaf_laps=35
)

# Untuned variants: deep trees with a high learning rate, row subsampling, and feature subsampling.
CHALLENGERS = (
    BoostedSpec(learning_rate=0.3, max_leaves=64, min_leaf_laps=1),
    BoostedSpec(max_leaves=16, row_share=0.8),
    BoostedSpec(features_per_split="sqrt"),
)


def _bins(encoded_df: DataFrame, requested_bins: int) -> int:
    """Return the bin count, raised if necessary since Spark's trees need one bin per category."""
    return max(requested_bins, max_vocabulary_size(encoded_df))


def _count_binnable_laps(
    estimator: GBTClassifier | RandomForestClassifier,
    encoded_df: DataFrame,
    statistics: LapStatistics | None = None,
) -> int:
    """Return the lap count if binned training applies, otherwise 0.

    It applies when the dataset is large, a bin index fits in a byte and a tree level in one task.
    """
    if estimator.getMaxBins() <= MAX_BINS and 0 < estimator.getMaxDepth() <= MAX_DEPTH:
        n_laps = statistics.n_laps() if statistics else encoded_df.count()
        if n_laps > max_unbinned_laps(encoded_df.sparkSession):
            return n_laps
    return 0


def _shared_encoding(
    request: FitRequest, requests: Sequence[FitRequest]
) -> tuple[DataFrame, list[int] | None]:
    """Encode the request's training set with the features of all ``requests`` that share it.

    Returns the encoded DataFrame and the vector indices of this request's features. Declared
    preprocessing encodes each feature independently, so the extra features do not affect the fit.
    With automatic preprocessing, the encoding is not shared and the indices are ``None``.
    """
    encoder, encoded_df = request.model._encoded(request.training, request.features)
    if request.model.automatic:
        return encoded_df, None
    peers = [
        peer
        for peer in requests
        if peer.training is request.training and not peer.model.automatic
    ]
    features = dict.fromkeys(name for peer in peers for name in peer.features)
    shared_encoder, encoded_df = request.model._encoded(
        request.training, list(features)
    )
    return encoded_df, list(
        map(vector_feature_names(shared_encoder).index, vector_feature_names(encoder))
    )


def get_tree_stats(model: Transformer) -> dict[str, int]:
    """Return a fitted ensemble's ``n_trees`` and maximum ``tree_depth``; empty for other models."""
    classifier = model.stages[-1] if isinstance(model, PipelineModel) else model
    if not isinstance(
        classifier, GBTClassificationModel | RandomForestClassificationModel
    ):
        return {}
    # Query the JVM objects directly, since ``classifier.trees`` would copy every tree's params.
    depths = [tree.depth() for tree in classifier._java_obj.trees()]
    return {"n_trees": len(depths), "tree_depth": max(depths)}


def with_score(
    model: Transformer, laps: DataFrame, output_col: str = "y_score"
) -> DataFrame:
    """Add a column with the model's predicted probability of label 1."""
    if (scored_df := with_batch_score(model, laps, output_col)) is not None:
        return scored_df
    probability = vector_to_array(col("probability"))[1]
    return model.transform(laps).select(*laps.columns, probability.alias(output_col))
