"""Vectorized batch scoring for tree models.

Spark's tree models score one row at a time, which costs more than the block-based training does.
Models trained on large datasets are therefore also kept as arrays. Both representations give the
same probabilities up to rounding error, and only the Spark model is saved.
"""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from stintwise.models.binning import to_feature_matrix
from stintwise.models.preprocessing import feature_values
from stintwise.sources.shipping import ship_package

# Maps a (n_features, n_laps) matrix to each lap's positive-class probability.
Scorer = Callable[[np.ndarray], np.ndarray]

_scorers: WeakKeyDictionary[Model, Scorer] = WeakKeyDictionary()


def register_batch_scorer(classifier: Model, scorer: Scorer) -> None:
    """Register ``scorer`` for use in any pipeline whose final stage is ``classifier``."""
    _scorers[classifier] = scorer


def with_batch_score(
    model: Transformer, laps: DataFrame, output_column: str
) -> DataFrame | None:
    """Add the positive-class probability, or return ``None`` if the model has no batch scorer."""
    scorer = (
        _scorers.get(model.stages[-1]) if isinstance(model, PipelineModel) else None
    )
    if scorer is None:
        return None

    @arrow_udf("double")
    def predict_proba(values: pa.Array) -> pa.Array:
        return pa.array(
            scorer(to_feature_matrix(values)) if len(values) else [], pa.float64()
        )

    ship_package(laps.sparkSession)
    encoded_df = PipelineModel(model.stages[:-1]).transform(laps)
    return encoded_df.select(
        *laps.columns, predict_proba(feature_values(model)).alias(output_column)
    )
