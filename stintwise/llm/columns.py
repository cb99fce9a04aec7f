"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return coalesce(quoted_col(name), lit(""))


def sanitize_text(name: str) -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of a non-negative integer array in log2(n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda value, i: combine(value, zeroifnull(get(acc, i - offset)))
        )

    def prefix_scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(levels, array.cast("array<int>"), scan_step)

    return let(values, prefix_scan)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if it is small enough.

    Tables with more than ``spark.stintwise.maxBroadcastKeys`` rows fall back to a shuffle join.
    """
    max_rows = int(
        keys_df.sparkSession.conf.get("spark.stintwise.maxBroadcastKeys", "1000000")
    )
    return broadcast(keys_df) if keys_df.count() <= max_rows else keys_df


def replicate_to_tiles(df: DataFrame, is_inside: Column, draw: Column) -> DataFrame:
    """Salt each group's rows into blocks by ``draw`` and replicate them per block pair (``tile``).

    The ``outside`` and ``inside`` columns hold the group's block count for each type. Outside
    blocks are paired with every block, while inside blocks need not be paired with each other.
    """
    n_outside = col("outside")
    n_inside = col("inside")
    block = when(is_inside, n_outside + pmod(draw, n_inside)).otherwise(
        pmod(draw, n_outside)
    )
    n_partners = n_outside + when(is_inside, 0).otherwise(n_inside)
    return (
        df.filter(n_outside > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumn("tile", sort_array(F.array("block", "partner")))
    )
