"""Right-closed binning, which ``width_bucket`` and ``Bucketizer`` do not support."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


def bin_index(value: Column, upper_edges: Sequence[Column | float]) -> Column:
    """Return the 1-based index of the first edge >= ``value``, or null if there is none."""
    return coalesce(*[when(value <= edge, i) for i, edge in enumerate(upper_edges, 1)])


def bin_label(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the bin ``(edges[i], edges[i + 1]]`` containing ``value``, or null."""
    intervals = zip(edges[:-1], edges[1:], labels, strict=True)
    return coalesce(
        *[
            when((value > lower) & (value <= upper), label)
            for lower, upper, label in intervals
        ]
    )


def equal_width_edges(min_value: float, max_value: float, n_bins: int) -> list[float]:
    """Return ``n_bins + 1`` evenly spaced edges, ending exactly at ``max_value``."""
    width = (max_value - min_value) / n_bins
    return [min_value + i * width for i in range(n_bins)] + [max_value]


def equal_width_integer_bin(
    value: Column, min_value: Column, max_value: Column, n_bins: int
) -> Column:
    """Return an integer's equal-width bin, avoiding division so edge values are binned exactly."""
    min_value = min_value.cast("bigint")
    edges = [i * (max_value - min_value) for i in range(1, n_bins + 1)]
    return bin_index(n_bins * (value - min_value), edges)
