"""Named feature sets for model training.

The source's precomputed change, degradation and progress columns are excluded from every set: they
were derived from laps that are not in the dataset, so look-ahead leakage cannot be ruled out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stintwise.errors import DataCheckError
from stintwise.operators.checks import require_columns
from stintwise.sources.schemas import LABEL

RAW_FEATURES = (
    "lap_number",
    "tyre_life",
    "stint",
    "track_position",
    "pit_stop",
    "compound",
)
COUNTER_FEATURES = ("pit_stops_so_far", "recomputed_stint")
TEMPORAL_FEATURES = ("laptime_delta_prev", "laps_since_last_pit")
FULL_FEATURES = RAW_FEATURES + COUNTER_FEATURES + TEMPORAL_FEATURES
CATEGORICAL_FEATURES = ("compound",)

FEATURE_SETS = {
    "raw": RAW_FEATURES,
    "basic": RAW_FEATURES + COUNTER_FEATURES,
    "temporal": RAW_FEATURES + TEMPORAL_FEATURES,
    "full": FULL_FEATURES,
}


def feature_set(name: str) -> tuple[str, ...]:
    if name not in FEATURE_SETS:
        raise ValueError(
            f"unknown feature set {name!r}; choose from {', '.join(FEATURE_SETS)}"
        )
    return FEATURE_SETS[name]


def validate_features(features: Sequence[str], label_col: str = LABEL) -> None:
    """Raise ``DataCheckError`` if the feature list contains the label or the row id."""
    if forbidden := [name for name in features if name in (label_col, "id")]:
        raise DataCheckError(f"not allowed as features: {', '.join(forbidden)}")


def split_features_and_label(
    laps: DataFrame, set_name: str, label_col: str = LABEL
) -> tuple[DataFrame, DataFrame]:
    """Return the named feature set and the label as two DataFrames keyed by ``id``."""
    features = feature_set(set_name)
    require_columns(laps, ["id", *features, label_col])
    return laps.select("id", *features), laps.select("id", label_col)
