"""Exploratory analysis jobs over the deduplicated training laps of all seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, try_divide

from stintwise.functions.numbers import is_true
from stintwise.operators import distributions, rates
from stintwise.operators.features import LAP_TIME_CAP
from stintwise.operators.frames import join_group_summary
from stintwise.sources.schemas import (
    EVENT_COLUMNS,
    LABEL,
    NUMERIC_COLUMNS,
    SEQUENCE_COLUMNS,
)
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import read_distinct_laps, read_labelled_laps

DIMENSIONS = ("race_year", "race", "compound", "driver")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
N_PROGRESS_BINS = 10
STRONG_CORRELATION = 0.7


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the laps with negative, positive, missing and invalid labels."""
    return rates.label_distribution(read_distinct_laps(spark, data_dir, LABEL), LABEL)


def pit_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pit rates by season, race, tyre compound and driver."""
    laps = read_labelled_laps(spark, data_dir, *DIMENSIONS, "pit_stop")
    return rates.rates_by_category(laps, DIMENSIONS, LABEL, "pit_stop")


def pit_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the pit rate varies across seasons, races, compounds and drivers."""
    return rates.rate_spread(
        read_labelled_laps(spark, data_dir, *DIMENSIONS), DIMENSIONS, LABEL
    )


def event_pit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's pit rate with its season's rate and the same race in other years.

    If every event in a season differs sharply from other years, the drift is season-wide.
    """
    events = materialize(
        read_labelled_laps(spark, data_dir, *SEQUENCE_COLUMNS)
        .groupBy(*EVENT_COLUMNS)
        .agg(
            *rates.label_aggregates(LABEL), count_distinct("driver").alias("n_drivers")
        )
    )
    seasons = events.groupBy("race_year").agg(
        count("*").alias("n_events"),
        (F.sum("n_positive") / F.sum("n_laps")).alias("season_rate"),
    )
    race_window = Window.partitionBy("race")
    other_years_positives = F.sum("n_positive").over(race_window) - col("n_positive")
    other_years_laps = F.sum("n_laps").over(race_window) - col("n_laps")
    return join_group_summary(events, seasons, ["race_year"], "n_events").select(
        *EVENT_COLUMNS,
        "n_laps",
        "n_drivers",
        "pit_next_rate",
        "season_rate",
        try_divide(other_years_positives, other_years_laps).alias("other_years_rate"),
    )


def pit_rate_by_progress_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pit rate in ten equal-width bins of race progress."""
    laps = read_labelled_laps(spark, data_dir, "race_progress")
    return rates.rates_by_bin(laps, "race_progress", LABEL, N_PROGRESS_BINS)


def pit_flag_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the current lap's pit flag with the label to check for target leakage."""
    laps = read_labelled_laps(spark, data_dir, "pit_stop").dropna(subset="pit_stop")
    return laps.groupBy("pit_stop").agg(
        count_if(col(LABEL) == 0).alias("n_negative"),
        count_if(col(LABEL) == 1).alias("n_positive"),
        avg(LABEL).alias("pit_next_rate"),
    )


def univariate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric column's univariate class separation; near 1 suggests leakage."""
    laps = read_labelled_laps(spark, data_dir, *NUMERIC_COLUMNS)
    return distributions.label_separation(laps, NUMERIC_COLUMNS, LABEL)


def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric columns and flag the strong ones."""
    laps = read_distinct_laps(spark, data_dir, *NUMERIC_COLUMNS)
    return distributions.pairwise_correlations(laps, NUMERIC_COLUMNS).select(
        col("name_a").alias("feature_a"),
        col("name_b").alias("feature_b"),
        col("n_rows").alias("n_laps"),
        "pearson_r",
        is_true(F.abs("pearson_r") > STRONG_CORRELATION).alias("is_strong"),
    )


def lap_time_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lap time outliers per event, including the effect of capping on the mean."""
    laps = read_distinct_laps(spark, data_dir, *EVENT_COLUMNS, "lap_time_s")
    profile = distributions.outlier_profile(
        laps, EVENT_COLUMNS, "lap_time_s", LAP_TIME_CAP
    )
    unit_renames = {
        name: f"{name}_s" for name in ("mean", "median", "max", "capped_mean")
    }
    return profile.withColumnsRenamed({"n_values": "n_laps", **unit_renames})


def approx_quantiles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each measurement column, grouped by label."""
    columns = [
        name for name in NUMERIC_COLUMNS if name not in ("race_year", "pit_stop")
    ]
    laps = read_labelled_laps(spark, data_dir, *columns)
    return distributions.approximate_percentiles(laps, columns, LABEL, PERCENTILES)
