"""Null-safe arithmetic.

Spark orders NaN above every number and propagates it through sums, so doubles are cleaned with
:func:`finite_or_null` before they are compared or aggregated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    exp,
    lit,
    stddev_pop,
    try_divide,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Reject NaN and infinities using a range check that supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), as_column(value))


def clip_upper(value: Column | str, upper: float) -> Column:
    """Cap the value at ``upper``. Unlike ``least``, this preserves nulls."""
    value = as_column(value)
    return when(value > upper, upper).otherwise(value)


def clip(value: Column | str, lower: float, upper: float) -> Column:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    return when(as_column(value) < lower, lower).otherwise(clip_upper(value, upper))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def pearson(a: Column, b: Column) -> Column:
    """Aggregate non-null values into their Pearson correlation.

    Returns null if either column is constant, a case in which ``corr`` fails.
    """
    r = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return when((F.min(a) < F.max(a)) & (F.min(b) < F.max(b)), clip(r, -1.0, 1.0))


def kolmogorov_sf(z: Column) -> Column:
    """Evaluate the survival function of the Kolmogorov distribution at ``z``.

    The alternating series converges slowly near zero, so the equivalent theta-function form is used
    for ``z < 1``. In its respective range, each series reaches double precision within five terms.
    """
    terms = range(1, 6)
    z_squared = z * z
    large_z_sf = 2 * sum((-1) ** (k - 1) * exp(-2 * k * k * z_squared) for k in terms)
    decay = try_divide(lit(-(math.pi**2) / 8), z_squared)
    theta = sum(exp((2 * k - 1) ** 2 * decay) for k in terms)
    small_z_sf = 1 - try_divide(math.sqrt(2 * math.pi) * theta, z)
    return (
        when(z == 0, 1.0)
        .when(z < 1, small_z_sf)
        .when(large_z_sf < 1e-300, 0.0)
        .otherwise(large_z_sf)
    )
