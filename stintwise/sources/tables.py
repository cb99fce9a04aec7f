"""Readers for the read-only input tables, each a Parquet file or folder ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stintwise.errors import MissingInputError
from stintwise.functions.predictions import is_usable_score
from stintwise.operators.checks import require_columns
from stintwise.operators.frames import (
    repartition_by_keys,
    task_count,
    with_non_finite_as_null,
)
from stintwise.session import holdout_year
from stintwise.sources import files
from stintwise.sources.schemas import LABEL
from stintwise.sources.scratch import create_scratch_folder

LAP_TABLES = {"train": "laps_train", "test": "laps_test"}
SCORED_COLUMNS = ("run_name", "id", "fold_idx", "y_true", "y_score")


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an input table, or raise an error naming the table if it is missing."""
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise MissingInputError(f"input table {name} not found at {path}")
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw input table, including duplicates and invalid values."""
    return spark.read.parquet(table_path(spark, data_dir, name))


class DeduplicatedFolder(str):
    """A ``data_dir`` whose lap tables are already deduplicated."""


def materialize_deduplicated_laps(
    spark: SparkSession, data_dir: str
) -> DeduplicatedFolder:
    """Deduplicate both lap tables and write them to scratch space for reuse across jobs."""
    folder = create_scratch_folder(spark)
    for name in LAP_TABLES.values():
        laps = with_non_finite_as_null(read_table(spark, data_dir, name))
        laps.distinct().write.parquet(f"{folder}/{name}.parquet")
    return DeduplicatedFolder(folder)


def _deduplicate_laps(
    laps: DataFrame, data_dir: str, columns: tuple[str, ...]
) -> DataFrame:
    # Rows sharing an id are exact duplicates, so other columns can be pruned before the shuffle.
    require_columns(laps, ["id", *columns])
    pruned = with_non_finite_as_null(laps.select("id", *columns))
    return pruned if isinstance(data_dir, DeduplicatedFolder) else pruned.distinct()


def read_distinct_laps(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read id and ``columns`` of the deduplicated training laps, with non-finite values as null."""
    return _deduplicate_laps(
        read_table(spark, data_dir, "laps_train"), data_dir, columns
    )


def read_labelled_laps(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Like :func:`read_distinct_laps`, but include the label and keep only laps labelled 0 or 1."""
    return read_distinct_laps(spark, data_dir, LABEL, *columns).filter(
        col(LABEL).isin(0, 1)
    )


def development_laps(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Like :func:`read_labelled_laps`, but exclude the holdout season."""
    laps = read_table(spark, data_dir, "laps_train")
    require_columns(laps, ["race_year"])
    dev_laps = laps.filter(col("race_year") != holdout_year(spark))
    return _deduplicate_laps(dev_laps, data_dir, (LABEL, *columns)).filter(
        col(LABEL).isin(0, 1)
    )


def read_unlabelled_laps(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read id and ``columns`` of the deduplicated test laps, with non-finite values as null."""
    return _deduplicate_laps(
        read_table(spark, data_dir, "laps_test"), data_dir, columns
    )


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``model_scores`` rows with a valid label and a finite score, including duplicates."""
    return read_table(spark, data_dir, "model_scores").filter(is_usable_score())


def read_distinct_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read the key, label, score and extra ``columns`` of the deduplicated valid scores."""
    scores = read_valid_scores(spark, data_dir)
    return repartition_by_keys(
        scores.select(*SCORED_COLUMNS, *columns), "run_name", "id"
    ).distinct()


def read_copartitioned_scores_and_laps(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[DataFrame]:
    """Like :func:`read_distinct_scores` and :func:`read_distinct_laps`, co-partitioned by id.

    Each side is shuffled once into partitions of bounded size, which serves both deduplication and
    the join on id. Neither side is broadcast, however small its compressed files are.
    """
    scores = read_valid_scores(spark, data_dir).select(*SCORED_COLUMNS)
    laps = with_non_finite_as_null(
        read_table(spark, data_dir, "laps_train").select("id", *columns)
    )
    n_partitions = task_count(spark, scores.count() + laps.count())
    return [
        df.repartition(n_partitions, "id").distinct().hint("merge")
        for df in (scores, laps)
    ]
