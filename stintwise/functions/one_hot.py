"""One-hot encoding and decoding over a fixed vocabulary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, get, lit, transform


def _vocabulary_array(vocabulary: Sequence[str]) -> Column:
    return lit(list(vocabulary)).cast("array<string>")


def encode_one_hot(value: Column, vocabulary: Sequence[str]) -> Column:
    """Return a 0/1 indicator per category; null and unseen values encode as all zeros."""
    return transform(
        _vocabulary_array(vocabulary), lambda entry: entry.eqNullSafe(value).cast("int")
    )


def decode_one_hot(indicators: Column, vocabulary: Sequence[str]) -> Column:
    """Return the argmax category. Ties, including all zeros, resolve to the first one."""
    position = array_position(indicators, array_max(indicators))
    return get(_vocabulary_array(vocabulary), (position - 1).cast("int"))
