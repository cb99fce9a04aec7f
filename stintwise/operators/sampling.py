"""Deterministic fixed-size sampling that selects the rows with the smallest seeded id hash."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, lit, row_number

from stintwise.functions.keys import SEED, seeded_hash
from stintwise.operators.frames import union_all
from stintwise.sources.schemas import LABEL


def _take_lowest_draws(laps: DataFrame, size: int, sort_key: Column) -> DataFrame:
    sample_df = laps.orderBy(sort_key, "id").limit(size)
    return sample_df.withColumn(
        "draw_no", row_number().over(Window.orderBy(sort_key, "id"))
    )


def uniform_sample(laps: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` laps, or all if there are fewer, and add a 1-based ``draw_no``.

    Each task keeps only its local top ``size`` laps, which avoids a full sort or shuffle.
    """
    return _take_lowest_draws(laps, size, seeded_hash(seed, "id"))


def stratified_sample(
    laps: DataFrame, size: int, label_col: str = LABEL, seed: int = SEED
) -> DataFrame:
    """Sample about ``size`` laps, stratified by binary label, with at least one per class present.

    Adds ``draw_no``, the row number within the class, and ``n_label_laps``, the class's input size.
    """
    labels = (0, 1)
    counts = laps.agg(*[count_if(col(label_col) == value) for value in labels]).first()

    def sample_stratum(value: int, n_laps: int) -> DataFrame:
        sample_size = max(1, round(Fraction(size * n_laps, sum(counts) or 1)))
        # Hashing the label too makes this sample independent of a uniform one with the same seed.
        sort_key = seeded_hash(seed, label_col, "id")
        sample_df = _take_lowest_draws(
            laps.filter(col(label_col) == value), sample_size, sort_key
        )
        return sample_df.withColumn("n_label_laps", lit(n_laps).cast("bigint"))

    return union_all(map(sample_stratum, labels, counts))
