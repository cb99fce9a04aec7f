"""Exact ranking metrics per run and segment, computed for several segmentations at once.

Ranking each segmentation separately would shuffle and sort all scores once per segmentation. Here
they are shuffled once, into chunks of contiguous score ranges. Each chunk only needs the positive
and negative counts per segment from higher-scoring chunks, so this suits a few large segments.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from stintwise.functions.numbers import is_true
from stintwise.functions.predictions import DECISION_THRESHOLD
from stintwise.operators.frames import task_count
from stintwise.operators.ordered import (
    CHUNK,
    CHUNKS_PER_PARTITION,
    GroupWindows,
    with_quantile_chunks,
)
from stintwise.operators.rates import unpivot_categories
from stintwise.sources.shipping import ship_package

SEGMENT_KEYS = ("run_name", "dimension", "category")
LABELS = {"positives": 1, "negatives": 0}


def _rank_chunk(rows: pa.Table, segments: pa.Table) -> pa.Table:
    """Append each segment's concordant ``pairs`` and summed ``precisions`` for this chunk."""
    rows = rows.sort_by([("y_score", "descending")])
    pairs, precisions = np.zeros((2, len(segments)))
    for dimension in segments["dimension"].unique().to_pylist():
        dim_mask = pc.equal(segments["dimension"], dimension).to_numpy()
        dim_segments = segments.filter(dim_mask)
        codes = (
            pc.index_in(rows[dimension], dim_segments["category"])
            .fill_null(-1)
            .to_numpy()
        )
        order = np.argsort(codes, kind="stable")[np.count_nonzero(codes < 0) :]
        codes = codes[order]
        scores = rows["y_score"].to_numpy()[order]
        tie_starts = np.flatnonzero(
            np.r_[True, (codes[1:] != codes[:-1]) | (scores[1:] != scores[:-1])]
        )
        codes = codes[tie_starts]
        counts = {}
        cum_counts = {}
        for label in LABELS:
            counts[label] = np.add.reduceat(rows[label].to_numpy()[order], tie_starts)
            offsets = (
                dim_segments[f"{label}_so_far"].to_numpy()
                - dim_segments[label].to_numpy().cumsum()
            )
            cum_counts[label] = counts[label].cumsum() + offsets[codes]
        positives_above = cum_counts["positives"] - counts["positives"] / 2
        precision = cum_counts["positives"] / np.maximum(
            cum_counts["positives"] + cum_counts["negatives"], 1
        )
        pairs[dim_mask] = np.bincount(codes, counts["negatives"] * positives_above)
        precisions[dim_mask] = np.bincount(codes, counts["positives"] * precision)
    return segments.append_column("pairs", [pairs]).append_column(
        "precisions", [precisions]
    )


def segment_rank_metrics(
    rows: DataFrame, segment_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Compute errors, ROC AUC and average precision per ``SEGMENT_KEYS``, as in ``rank_metrics``.

    ``n_rows`` is the row count of ``rows`` and must be at least 1. ``rows`` is scanned three times,
    so it should be materialized first.
    """
    ship_package(rows.sparkSession)
    score = col("y_score")
    n_tasks = task_count(rows.sparkSession, n_rows)
    counts = rows.select(
        "run_name",
        *[col(name).cast("string") for name in segment_cols],
        coalesce(score.cast("double"), lit(0.0)).alias("y_score"),
        *[
            is_true(score.isNotNull() & (col("y_true") == value))
            .cast("bigint")
            .alias(name)
            for name, value in LABELS.items()
        ],
    )
    # Every chunk is further split by run, so one chunk per task is enough to balance the tasks.
    n_partitions = math.ceil(n_tasks / CHUNKS_PER_PARTITION)
    chunked_df = with_quantile_chunks(counts, n_rows, "y_score", True, n_partitions)
    label_sums = [F.sum(name).alias(name) for name in LABELS]
    chunk_keys = ("run_name", CHUNK)

    error_count = when(score >= DECISION_THRESHOLD, col("negatives")).otherwise(
        col("positives")
    )
    unpivoted_df = unpivot_categories(
        chunked_df, segment_cols, [*chunk_keys, "y_score", *LABELS]
    )
    segments = GroupWindows(SEGMENT_KEYS, [col(CHUNK)]).running(
        unpivoted_df.groupBy(*SEGMENT_KEYS, CHUNK).agg(
            *label_sums, F.sum(error_count).alias("n_errors")
        ),
        {f"{name}_so_far": col(name) for name in LABELS},
    )
    # Pre-aggregating identical rows keeps a chunk small even if a whole run has the same score.
    score_counts = (
        chunked_df.repartition(n_tasks, *chunk_keys)
        .groupBy(*chunk_keys, *segment_cols, score)
        .agg(*label_sums)
    )
    # Both sides share the same lineage, so re-alias their columns to avoid ambiguous references.
    score_counts, segments = (df.toDF(*df.columns) for df in (score_counts, segments))
    chunk_metrics = (
        score_counts.groupBy(*chunk_keys)
        .cogroup(segments.repartition(n_tasks, *chunk_keys).groupBy(*chunk_keys))
        .applyInArrow(
            _rank_chunk, f"{segments.schema.toDDL()}, pairs double, precisions double"
        )
    )
    n_positive = F.sum("positives")
    n_negative = F.sum("negatives")
    return chunk_metrics.groupBy(*SEGMENT_KEYS).agg(
        (n_positive + n_negative).alias("n_rows"),
        try_divide(F.sum("n_errors"), n_positive + n_negative).alias("error_rate"),
        F.sum("n_errors").alias("n_errors"),
        try_divide(n_positive, n_positive + n_negative).alias("pos_rate"),
        try_divide(F.sum("pairs"), n_positive.cast("double") * n_negative).alias(
            "roc_auc"
        ),
        try_divide(F.sum("precisions"), n_positive).alias("pr_auc"),
    )
