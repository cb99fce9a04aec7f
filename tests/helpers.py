"""Assertion helpers and brute-force reference implementations of the metrics."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from stintwise.models.families import BoostedSpec
from stintwise.plain_sql import load_job_sql

# Thresholds low enough that small tables use the query plans intended for large, skewed ones.
LOW_ROW_LIMITS = {
    "spark.stintwise.maxWindowRows": 6,
    "spark.stintwise.maxBroadcastRows": 2,
}

# A minimal model for tests of job wiring, where model quality does not matter.
FAST_BOOSTED = BoostedSpec(max_trees=2, max_leaves=4, min_leaf_laps=5)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def _sort_records(rows: list[dict]) -> list[dict]:
    """Sort rows by their non-float values first, so the order is robust to rounding error."""

    def sort_key(row: dict) -> tuple:
        values = [v.timestamp() if hasattr(v, "timestamp") else v for v in row.values()]
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in values
        ]
        return exact_values, [
            round(value, 9) for value in values if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_records_equal(actual: list[dict], expected: list[dict]) -> None:
    for actual_row, expected_row in zip(
        _sort_records(actual), _sort_records(expected), strict=False
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a statement in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        result = conn.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_matches_sql(result: DataFrame, data_dir: str, job_name: str) -> None:
    assert_records_equal(
        collect_records(result), run_sql(data_dir, load_job_sql(job_name))
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def pairwise_auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((np.sign(margins) + 1) / 2)) if margins.size else None


def average_precision(labels, scores) -> float | None:
    labels, scores = np.asarray(labels), np.asarray(scores)
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return float(np.mean(precisions)) if precisions else None


def reference_logistic_predict(
    x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularized logistic regression (C=1) and predict probabilities for ``x_test``."""
    design = np.column_stack([np.ones(len(x_train)), x_train])
    penalty = np.diag([0.0] + [1.0] * x_train.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (p - y_train) + penalty @ weights
        )
    return 1 / (1 + np.exp(-weights[0] - x_test @ weights[1:]))
