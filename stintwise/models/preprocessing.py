"""Preprocessing that encodes feature columns into a classifier's feature vector.

Preprocessing is fitted on the same laps as its classifier, so it never sees validation data. The
fitted pipeline contains only built-in Spark stages, so a saved model loads without this library.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    FeatureHasher,
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, bool_or, col, count, count_distinct, struct

from stintwise.models.lap_statistics import LapStatistics

FEATURE_VECTOR = "features"
FEATURE_VALUES = "feature_values"
# Sentinel for missing numeric values. It is below any real value, so a tree can split on it.
MISSING_MARKER = -1e30
# Automatic preprocessing hashes string columns whose cardinality exceeds this.
MAX_CATEGORIES = 40
HASHED_WIDTH = 32


class EncodingRequirements(Enum):
    """The imputation and encoding that a classifier family requires."""

    MARKED = "missing numbers are marked, and categories are numbered"
    FILLED = "missing numbers become the median, and categories are numbered"
    LINEAR = "numbers are filled and standardised, and categories become indicators"


def _add_columns_transformer(expressions: Mapping[str, str]) -> SQLTransformer:
    select_exprs = [
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    ]
    return SQLTransformer(
        statement=f"SELECT {', '.join(['*', *select_exprs])} FROM __THIS__"
    )


def _fill_null_sql(column: str, value: float) -> str:
    return f"coalesce(CAST(`{column}` AS DOUBLE), {value!r}D)"


def _center_and_scale(column_stats: Row, median: float) -> tuple[float, float]:
    """Return a column's mean and standard deviation after median imputation."""
    if not column_stats.varies:
        return median, 1.0
    offset = column_stats.mean - median
    variance = column_stats.share * (
        column_stats.variance + (1 - column_stats.share) * offset**2
    )
    return median + column_stats.share * offset, math.sqrt(variance)


def median_imputation_sql(
    train_stats: LapStatistics, columns: Sequence[str], standardize: bool = False
) -> dict[str, str]:
    """Build SQL per column to impute the exact training median and optionally standardise.

    Spark's ``Imputer`` approximates the median and fails on an all-null column, which is filled
    with 0 here. Its ``StandardScaler`` uses the sample rather than population standard deviation.
    """
    expressions = {name: _fill_null_sql(name, 0.0) for name in columns}
    for name, column_stats in train_stats.numbers(columns).items():
        expressions[name] = imputed_sql = _fill_null_sql(name, column_stats.median)
        if standardize:
            mean, scale = _center_and_scale(column_stats, column_stats.median)
            expressions[name] = f"({imputed_sql} - {mean!r}D) / {scale!r}D"
    return expressions


class Preprocessing(ABC):
    """A preprocessing specification. Models with equal specifications can share one fit."""

    @abstractmethod
    def fit(
        self, laps: DataFrame, statistics: LapStatistics | None = None
    ) -> PipelineModel:
        """Fit a pipeline that adds ``FEATURE_VECTOR``. ``statistics`` must describe ``laps``."""


@dataclass(frozen=True)
class NoPreprocessing(Preprocessing):
    """Assembles non-null numeric columns without transforming them."""

    features: tuple[str, ...]

    def fit(
        self, laps: DataFrame, statistics: LapStatistics | None = None
    ) -> PipelineModel:
        assembler = VectorAssembler(
            inputCols=list(self.features), outputCol=FEATURE_VECTOR
        )
        return PipelineModel([assembler])


@dataclass(frozen=True)
class DeclaredPreprocessing(Preprocessing):
    """Encodes columns declared as numeric or categorical. ``extra`` columns are passed through."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    encoding: EncodingRequirements
    extra: tuple[str, ...] = ()

    def fit(
        self, laps: DataFrame, statistics: LapStatistics | None = None
    ) -> PipelineModel:
        train_stats = statistics or LapStatistics.of(laps)
        if self.encoding is EncodingRequirements.MARKED:
            numeric_exprs = {
                name: _fill_null_sql(name, MISSING_MARKER) for name in self.numeric
            }
        else:
            numeric_exprs = median_imputation_sql(
                train_stats, self.numeric, self.encoding is EncodingRequirements.LINEAR
            )
        expressions = {f"{name}__number": sql for name, sql in numeric_exprs.items()}

        input_cols, encoders = list(expressions), []
        for name in self.categorical:
            if vocabulary := train_stats.vocabulary(name):
                # Add a prefix because Spark rejects the empty string as a category label.
                expressions[f"{name}__text"] = f"concat('=', `{name}`)"
                encoders += self._category_stages(
                    name, [f"={value}" for value in vocabulary]
                )
                input_cols.append(encoders[-1].getOutputCol())
        assembler = VectorAssembler(
            inputCols=[*input_cols, *self.extra], outputCol=FEATURE_VECTOR
        )
        return Pipeline(
            stages=[_add_columns_transformer(expressions), *encoders, assembler]
        ).fit(laps)

    def _category_stages(self, name: str, labels: list[str]) -> list:
        """Build the stages that encode a categorical column.

        Null and unseen values share the last index, which one-hot encodes to all zeros.
        """
        index_col = f"{name}__index"
        stages = [
            StringIndexerModel.from_labels(labels, f"{name}__text", index_col, "keep")
        ]
        if self.encoding is EncodingRequirements.LINEAR:
            stages.append(
                OneHotEncoder(
                    inputCol=index_col, outputCol=f"{name}__flags", dropLast=True
                )
            )
        return stages


@dataclass(frozen=True)
class AutomaticPreprocessing(Preprocessing):
    """Infers each column's preprocessing from its data type and training values.

    String columns are categorical, or hashed if high-cardinality; all others are numeric. All-null
    columns are dropped, and imputed numeric columns get a missing-value indicator.
    """

    features: tuple[str, ...]
    encoding: EncodingRequirements

    def fit(
        self, laps: DataFrame, statistics: LapStatistics | None = None
    ) -> PipelineModel:
        string_cols = [
            name
            for name, dtype in laps.select(*self.features).dtypes
            if dtype == "string"
        ]
        profiles = laps.agg(
            *[
                struct(
                    (count_distinct if name in string_cols else count)(name).alias(
                        "n_values"
                    ),
                    bool_or(col(name).isNull()).alias("has_nulls"),
                ).alias(name)
                for name in self.features
            ]
        ).first()
        non_empty_cols = [name for name in self.features if profiles[name].n_values]
        numeric_cols = tuple(name for name in non_empty_cols if name not in string_cols)
        string_cols = [name for name in non_empty_cols if name in string_cols]
        categorical_cols = tuple(
            name for name in string_cols if profiles[name].n_values <= MAX_CATEGORIES
        )

        missing_indicators = {
            f"{name}__missing": f"CAST(`{name}` IS NULL AS DOUBLE)"
            for name in numeric_cols
            if self.encoding is not EncodingRequirements.MARKED
            and profiles[name].has_nulls
        }
        hashers = [
            FeatureHasher(
                inputCols=[name], outputCol=f"{name}__hashed", numFeatures=HASHED_WIDTH
            )
            for name in string_cols
            if name not in categorical_cols
        ]
        extra_cols = (
            *missing_indicators,
            *(hasher.getOutputCol() for hasher in hashers),
        )
        extra_pipeline = PipelineModel(
            [_add_columns_transformer(missing_indicators), *hashers]
        )
        preprocessing = DeclaredPreprocessing(
            numeric_cols, categorical_cols, self.encoding, extra_cols
        )
        return PipelineModel(
            [
                *extra_pipeline.stages,
                *preprocessing.fit(extra_pipeline.transform(laps), statistics).stages,
            ]
        )


def vector_feature_names(model: PipelineModel) -> list[str] | None:
    """Return the feature name at each vector index, or ``None`` unless they map one-to-one."""
    assemblers = [stage for stage in model.stages if isinstance(stage, VectorAssembler)]
    name_parts = [
        name.rpartition("__") for stage in assemblers for name in stage.getInputCols()
    ]
    if len(assemblers) == 1 and all(
        suffix in ("number", "index") for _, _, suffix in name_parts
    ):
        return [feature for feature, _, _ in name_parts]
    return None


def feature_values(model: PipelineModel) -> Column:
    """Return the model's feature vector as an array, skipping vector assembly where possible."""
    if not vector_feature_names(model):
        return vector_to_array(col(FEATURE_VECTOR)).alias(FEATURE_VALUES)
    assembler = next(
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    )
    return array(*[f"`{name}`" for name in assembler.getInputCols()]).alias(
        FEATURE_VALUES
    )


def vector_width(encoded_df: DataFrame) -> int:
    """Return the size of the feature vector."""
    return encoded_df.schema[FEATURE_VECTOR].metadata["ml_attr"]["num_attrs"]


def vocabulary_sizes(encoded_df: DataFrame) -> dict[int, int]:
    """Return the cardinality of each categorical feature, keyed by vector index."""
    attributes = encoded_df.schema[FEATURE_VECTOR].metadata["ml_attr"].get("attrs", {})
    return {
        feature["idx"]: len(feature["vals"])
        for feature in attributes.get("nominal", [])
    }


def max_vocabulary_size(encoded_df: DataFrame) -> int:
    """Return the highest cardinality of any categorical feature, or 0 if there are none."""
    return max(vocabulary_sizes(encoded_df).values(), default=0)
