"""Bin packing for a single shard: best-fit decreasing, refined by swap-based local search.

The search moves an item, or swaps one or two items for one, between two underfull bins whenever
that increases the sum of squared bin loads. This objective shifts load towards the fuller bins
until others become empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from itertools import combinations

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, placing items longest first into the fullest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    open_bins = []
    n_bins = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        best_fit_idx = bisect_left(open_bins, (length, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def _swap_candidates(
    items: np.ndarray, lengths: np.ndarray
) -> dict[int, tuple[int, ...]]:
    """Return the subsets of zero, one or two items a bin can swap out, keyed by total length."""
    by_length: dict[int, list[int]] = {}
    for item, length in zip(items.tolist(), lengths[items].tolist(), strict=True):
        by_length.setdefault(length, []).append(item)
    candidates = [
        (length, item) for length, group in by_length.items() for item in group[:2]
    ]
    pairs = {a[0] + b[0]: (a[1], b[1]) for a, b in combinations(candidates, 2)}
    return {**pairs, **{length: (item,) for length, item in candidates}, 0: ()}


class SwapSearch:
    """Local search that improves an item-to-bin assignment by swapping items between bins."""

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int):
        self.lengths = lengths
        self.bins = bins.copy()
        self.capacity = capacity
        self.fills = np.bincount(bins, lengths).astype(np.int64)
        # Lower bound on the bin count: max(ceil(total / capacity), items over half the capacity).
        self.fewest = max(
            -(-lengths.sum() // capacity), np.count_nonzero(2 * lengths > capacity)
        )
        self.exchanges = 0
        self.changed_at = np.zeros(len(self.fills), np.int64)
        self.examined_at = np.full(len(self.fills), -1)

    def _improve(self, bin_id: int, movable_items: np.ndarray) -> bool:
        """Apply the best improving swap of up to two of this bin's items for one from another bin.

        Returns whether a swap was made.
        """
        if not 0 < self.fills[bin_id] < self.capacity:
            return False
        item_bins = self.bins[movable_items]
        in_bin = item_bins == bin_id
        # Skip bin pairs that are unchanged since the last check: they still have no improving swap.
        last_examined, self.examined_at[bin_id] = (
            self.examined_at[bin_id],
            self.exchanges,
        )
        has_changed = (
            self.changed_at[bin_id] > last_examined
            or self.changed_at[item_bins] > last_examined
        )
        other_items = movable_items[~in_bin & has_changed]
        if not len(other_items):
            return False
        candidates = _swap_candidates(movable_items[in_bin], self.lengths)
        totals = np.array(sorted(candidates))
        load = self.fills[bin_id]
        other_load = self.fills[self.bins[other_items]]
        incoming = self.lengths[other_items]
        min_out = incoming - (self.capacity - load)
        max_out = incoming + (self.capacity - other_load)
        # The gain is convex in outgoing length, so the smallest or largest feasible one is optimal.
        endpoints = (
            totals.searchsorted(min_out),
            totals.searchsorted(max_out, side="right") - 1,
        )
        outgoing = totals[np.clip(endpoints, 0, len(totals) - 1)]
        delta = incoming - outgoing
        gains = (
            delta
            * (delta + load - other_load)
            * ((min_out <= outgoing) & (outgoing <= max_out))
        )
        endpoint, best_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[endpoint, best_idx] <= 0:
            return False
        other_bin_id = self.bins[other_items[best_idx]]
        self.bins[list(candidates[outgoing[endpoint, best_idx]])] = other_bin_id
        self.bins[other_items[best_idx]] = bin_id
        self.fills[bin_id] += delta[endpoint, best_idx]
        self.fills[other_bin_id] -= delta[endpoint, best_idx]
        self.exchanges += 1
        self.changed_at[[bin_id, other_bin_id]] = self.exchanges
        return True

    def run(self) -> np.ndarray:
        """Swap until a local optimum or the lower bound is reached, and return 0-based bin IDs."""
        improved = True
        sorted_items = np.argsort(self.lengths, kind="stable")
        while improved and np.count_nonzero(self.fills) > self.fewest:
            movable_items = sorted_items[
                self.fills[self.bins[sorted_items]] < self.capacity
            ]
            underfull_bins = np.unique(self.bins[movable_items])
            improved = False
            for bin_id in underfull_bins[
                np.argsort(-self.fills[underfull_bins], kind="stable")
            ]:
                while self._improve(bin_id, movable_items):
                    improved = True
        return np.unique(self.bins, return_inverse=True)[1]


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID. Lengths must be between 1 and ``capacity``."""
    return SwapSearch(lengths, best_fit_decreasing(lengths, capacity), capacity).run()
