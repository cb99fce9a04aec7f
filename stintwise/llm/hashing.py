"""Word and n-gram hashes that are deterministic across processes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def ngram_hashes(symbols: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes for each n from 1 to ``max_n``. Their high bits are well mixed."""
    hashes = (symbols + GOLDEN_GAMMA) * GOLDEN_GAMMA
    yield hashes
    for offset in range(1, max_n):
        hashes = hashes[:-1] + symbols[offset:]
        hashes *= GOLDEN_GAMMA
        yield hashes


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its offset within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - (np.cumsum(lengths) - lengths)[run_ids]
