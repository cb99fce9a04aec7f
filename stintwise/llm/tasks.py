"""Helpers for Python code in Spark tasks: package shipping, model broadcast and bounded batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from stintwise.errors import MissingInputError
from stintwise.sources import files
from stintwise.sources.shipping import ship_package

Value = TypeVar("Value")

SLICE_BYTES = 4 << 20
MEMO_BYTES = 64 << 20


class TransientCacheMixin:
    """Exclude private attributes from pickling; they are caches that each worker rebuilds."""

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }


def share(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a model or vocabulary, whose size does not depend on the corpus."""
    ship_package(spark)
    return spark.sparkContext.broadcast(value)


def read_vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file from a local directory or URI, defaulting to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    if ":/" in folder:
        return files.read_bytes(spark, f"{folder}/{name}")
    return Path(folder, name).read_bytes()


def batch_slices(values: pa.Array) -> Iterator[slice]:
    """Split a batch of strings at row boundaries into slices of about ``SLICE_BYTES``."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        stop = int(
            np.searchsorted(end_offsets, end_offsets[start] + SLICE_BYTES, side="right")
        )
        yield slice(start, stop)
        # Arrow's allocator would otherwise retain the working memory of every slice.
        pa.default_memory_pool().release_unused()
        start = stop


def concat_runs(parts: pa.Array, lengths: Sequence[int]) -> pa.Array:
    """Concatenate consecutive byte strings in groups whose sizes are given by ``lengths``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), pa.scalar(b""))


class ArrowCache:
    """Memoize a function of strings, such as word tokenization, in about ``MEMO_BYTES`` of memory.

    Arrow arrays hold five times as many words as a dict of the same size. When the cache is full,
    the newest half is evicted, since frequent words tend to be seen early.
    """

    def __init__(
        self, compute: Callable[[list[str]], Sequence], value_type: pa.DataType
    ):
        self._compute = compute
        self._keys = pa.array([], pa.string())
        self._values = pa.array([], value_type)

    def __call__(self, keys: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > MEMO_BYTES:
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        encoded_keys = keys.dictionary_encode()
        cache_indices = self._places(encoded_keys.dictionary)
        return self._values.take(cache_indices).take(encoded_keys.indices)

    def _places(self, distinct_keys: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct key, computing and storing any cache misses."""
        request_indices = (
            pc.index_in(self._keys, value_set=distinct_keys).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        cache_indices = np.full(len(distinct_keys), -1)
        cache_indices[request_indices[hits]] = hits
        missing_keys = distinct_keys.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
            len(missing_keys)
        )
        new_values = [
            pa.array(
                self._compute(missing_keys[start : start + 4096].to_pylist()),
                self._values.type,
            )
            for start in range(0, len(missing_keys), 4096)
        ]
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        self._values = pa.concat_arrays([self._values, *new_values])
        return cache_indices
