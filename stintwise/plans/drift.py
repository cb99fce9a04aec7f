"""Jobs that measure data drift between train and test, and between seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintwise.operators import drift
from stintwise.sources.schemas import EVENT_COLUMNS, NUMERIC_COLUMNS, SEQUENCE_COLUMNS
from stintwise.sources.tables import (
    LAP_TABLES,
    read_distinct_laps,
    read_table,
    read_unlabelled_laps,
)

SHARE_DIMENSIONS = ("compound", "race")
COVERAGE_DIMENSIONS = {
    **{name: (name,) for name in ("id", "driver", "compound", "race", "race_year")},
    "event": EVENT_COLUMNS,
    "sequence": SEQUENCE_COLUMNS,
}


def train_test_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test between train and test for each numeric column."""
    train = read_distinct_laps(spark, data_dir, *NUMERIC_COLUMNS)
    test = read_unlabelled_laps(spark, data_dir, *NUMERIC_COLUMNS)
    return drift.ks_tests(train, test, NUMERIC_COLUMNS)


def category_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of each compound and race between train and test."""
    train = read_distinct_laps(spark, data_dir, *SHARE_DIMENSIONS)
    test = read_unlabelled_laps(spark, data_dir, *SHARE_DIMENSIONS)
    return drift.category_shares(train, test, SHARE_DIMENSIONS)


def train_test_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids, categories, events and sequences in train only, test only or both."""
    train, test = [read_table(spark, data_dir, name) for name in LAP_TABLES.values()]
    return drift.value_coverage(train, test, COVERAGE_DIMENSIONS)


def approx_season_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drift of each numeric column between each season and all other seasons."""
    columns = [name for name in NUMERIC_COLUMNS if name != "race_year"]
    laps = read_distinct_laps(spark, data_dir, *NUMERIC_COLUMNS)
    distances = drift.estimate_group_drift(laps, columns, "race_year")
    return distances.withColumnRenamed("n_group", "n_season")
