"""Composite keys and deterministic random ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, when, xxhash64

SEED = 42


def group_key(columns: Sequence[str]) -> Column:
    """Build a ``|``-delimited composite key, encoding nulls as the string ``null``."""
    parts = [coalesce(col(name).cast("string"), lit("null")) for name in columns]
    return concat_ws("|", *parts)


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash for each row.

    Unlike ``rand``, it depends only on the seed and the row's values, so it is stable across
    repartitioning and task retries.
    """
    return xxhash64(lit(seed), *columns)


def safe_folder_name(text: Column) -> Column:
    """Return ``text`` if it is a portable directory name, otherwise its MD5 digest."""
    return when(text.rlike(r"\A[A-Za-z0-9_.-]{1,100}\z"), text).otherwise(md5(text))
