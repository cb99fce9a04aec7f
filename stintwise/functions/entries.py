"""Lookups in logged ``array<struct<k, v>>`` columns. Duplicate keys resolve to the last entry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    lit,
    map_from_arrays,
    transform,
    try_element_at,
)


def entry_keys(entries: Column) -> Column:
    """Return the distinct non-null keys, or an empty array if ``entries`` is null."""
    keys = array_distinct(array_compact(entries["k"]))
    return coalesce(keys, array().cast("array<string>"))


def last_value(entries: Column, key: Column | str) -> Column:
    """Return the value of the last entry for ``key``, even if that value is null."""
    return try_element_at(F.filter(entries, lambda entry: entry["k"] == key), lit(-1))[
        "v"
    ]


def entries_to_map(entries: Column) -> Column:
    """Convert entries to a map, keeping the last value for each key."""
    keys = entry_keys(entries)
    return map_from_arrays(keys, transform(keys, lambda key: last_value(entries, key)))


def entries_to_text(entries: Column) -> Column:
    """Format entries in order as ``;``-separated ``k=v``, skipping any with a null key or value."""
    pairs = transform(entries, lambda entry: concat(entry["k"], lit("="), entry["v"]))
    return concat_ws(";", pairs)
