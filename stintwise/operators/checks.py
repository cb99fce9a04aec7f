"""Data quality checks. Each raises :class:`DataCheckError` with examples of the violations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit

from stintwise.errors import DataCheckError
from stintwise.functions.keys import group_key

N_EXAMPLES = 5


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    existing_cols = set(df.columns)
    if missing_cols := [name for name in columns if name not in existing_cols]:
        raise DataCheckError(f"missing columns: {', '.join(missing_cols)}")


def require_label_only_in_train(
    train_df: DataFrame, test_df: DataFrame, label: str
) -> None:
    if label not in train_df.columns:
        raise DataCheckError(f"the label {label} is absent from the training table")
    if label in test_df.columns:
        raise DataCheckError(f"the label {label} is present in the test table")


def require_keys_exactly_once(
    source_df: DataFrame, result_df: DataFrame, key_columns: Sequence[str] = ("id",)
) -> None:
    """Check that ``result_df`` has each key of ``source_df`` exactly once, and no other keys."""
    expected_keys = source_df.select(*key_columns, lit(False).alias("in_result"))
    key_counts = (
        expected_keys.unionByName(
            result_df.select(*key_columns, lit(True).alias("in_result"))
        )
        .groupBy(*key_columns)
        .agg(
            count_if("in_result").alias("times"),
            bool_and("in_result").alias("unexpected"),
        )
    )
    if violations := key_counts.filter((col("times") != 1) | col("unexpected")).take(
        N_EXAMPLES
    ):
        raise DataCheckError(f"rows were lost, repeated or added, such as {violations}")


def require_disjoint_groups(
    df: DataFrame, group_columns: Sequence[str], split_column: str
) -> None:
    """Check that no group spans multiple values of ``split_column``, such as two folds."""
    require_columns(df, [*group_columns, split_column])
    leaking_groups = (
        df.groupBy(*group_columns)
        .agg((F.min(split_column) != F.max(split_column)).alias("is_divided"))
        .filter("is_divided")
        .select(group_key(group_columns).alias("key"))
    )
    if examples := [row.key for row in leaking_groups.orderBy("key").take(N_EXAMPLES)]:
        raise DataCheckError(
            f"{leaking_groups.count()} groups span several {split_column} values: {examples}"
        )
