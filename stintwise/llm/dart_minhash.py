"""DartMinHash signatures of weighted sets (Christiani, 2020).

For each element, hashing generates a unit-rate Poisson process of points ("darts") in the
weight-rank plane. A dart hits a set if it lies below the set's weight for that element. Each dart
maps to one signature coordinate, which keeps the hit with the minimum rank. The probability that
two sets collide in a coordinate equals their weighted Jaccard similarity.

The weight axis is split into regions that double in width, and each region into unit-size areas.
Only areas below a rank limit are visited, so a signature of k coordinates costs about k log k darts
plus one per element, instead of k hashes per element.
"""

from __future__ import annotations

import math

import numpy as np

from stintwise.llm.hashing import GOLDEN_GAMMA, expand_run_lengths, mix64

# The Poisson(1) CDF, scaled to the range of a 32-bit hash.
POISSON_CDF_THRESHOLDS = np.cumsum(
    [2**32 / math.e / math.factorial(n) for n in range(12)]
).astype(np.uint64)
FIELD_MASK = np.uint64(0xFFFF)


def _spawn_children(
    seeds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive ``counts[i]`` child seeds per seed; return (parent index, child index, child seed)."""
    parent_idx, child_idx = expand_run_lengths(counts)
    return (
        parent_idx,
        child_idx,
        mix64(seeds[parent_idx] + (child_idx + 1).view(np.uint64) * GOLDEN_GAMMA),
    )


def minhash_signature(
    elements: np.ndarray, weights: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return a fingerprint of the minimum-rank dart for each of ``n_hashes`` coordinates.

    ``elements`` must be hashes and ``weights`` must be positive.
    """
    element_idx, region, region_seed = _spawn_children(
        elements, np.ceil(np.log2(weights + 1)).astype(np.int64)
    )
    width = 2.0**region
    coverage = (weights[element_idx] - (width - 1)) / width
    rank_limit = n_hashes * (math.log(n_hashes) + 2) / weights.sum()
    min_ranks = np.full(n_hashes, np.inf)
    while True:
        region_idx, area, area_seed = _spawn_children(
            region_seed, np.ceil(rank_limit * width).astype(int)
        )
        n_darts = POISSON_CDF_THRESHOLDS.searchsorted(area_seed >> np.uint64(32))
        area_idx, _, dart = _spawn_children(area_seed, n_darts)
        dart_region_idx = region_idx[area_idx]
        # Dart bit layout, high to low: rank offset (32), weight offset (16), coordinate (16).
        rank = (area[area_idx] + (dart >> np.uint64(32)) / 2**32) / width[
            dart_region_idx
        ]
        rank[
            (dart >> np.uint64(16) & FIELD_MASK) >= coverage[dart_region_idx] * 2**16
        ] = np.inf
        np.minimum.at(
            min_ranks, (dart & FIELD_MASK).view(np.int64) * n_hashes >> 16, rank
        )
        if min_ranks.max() <= rank_limit:
            return mix64(min_ranks.view(np.uint64))
        rank_limit *= 2


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band to a signed 64-bit key; signatures that match in a band share its key."""
    band_sums = signature.reshape(n_bands, -1).sum(axis=1)
    return mix64(band_sums + np.arange(n_bands, dtype=np.uint64)).view(np.int64)
