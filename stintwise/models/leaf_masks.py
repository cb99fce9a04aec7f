"""Bitmask-based batch scoring of boosted trees, for laps and their single-feature permutations.

Each feature value rules out some leaves of every tree. With one bit per leaf, the leaf that a lap
reaches is the only bit still set after ANDing the masks of all its features. Scoring a permutation
then costs one more ``&`` instead of rerunning preprocessing and traversing every tree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Row

MAX_LEAVES = 64
# Small enough for all the masks of a chunk to fit in the CPU cache.
CHUNK_LAPS = 256


class Node(NamedTuple):
    """The fields of a saved tree node that are needed to build the masks."""

    prediction: float
    leftChild: int
    rightChild: int
    split: tuple[int, list[float], int]


@dataclass(frozen=True)
class LeafMasks:
    """Leaf bitmask lookup tables for a tree ensemble.

    For each feature, ``edges`` holds the split thresholds and ``masks`` the bitmasks, indexed by
    bin and tree. ``values`` holds the weighted predictions, indexed by tree and leaf.
    """

    features: list[str | int]
    edges: list[np.ndarray]
    masks: list[np.ndarray]
    values: np.ndarray

    @classmethod
    def of(
        cls,
        features: Sequence[str | int],
        trees: Sequence[Mapping[int, Row | Node]],
        weights: Sequence[float],
    ) -> LeafMasks | None:
        """Build masks from Spark's saved tree nodes, or ``None`` if a tree has too many leaves."""
        n_leaves = max(len(nodes) + 1 for nodes in trees) // 2
        if n_leaves > MAX_LEAVES:
            return None
        thresholds = [set() for _ in features]
        for feature_idx, split_values, n_categories in (
            n.split for nodes in trees for n in nodes.values()
        ):
            if feature_idx >= 0:
                thresholds[feature_idx].update(
                    split_values if n_categories < 0 else range(n_categories - 1)
                )
        edges = [
            np.array(sorted(feature_thresholds), float)
            for feature_thresholds in thresholds
        ]
        full_mask = 2**n_leaves - 1
        mask_type = np.min_scalar_type(full_mask)
        masks = [
            np.full((len(bin_edges) + 1, len(trees)), full_mask, mask_type)
            for bin_edges in edges
        ]
        values = np.zeros((len(trees), n_leaves))

        def build_subtree_mask(
            tree_idx: int, node: Row | Node, first_leaf_idx: int
        ) -> int:
            if node.leftChild < 0:
                values[tree_idx, first_leaf_idx] = weights[tree_idx] * node.prediction
                return 1 << first_leaf_idx
            left_mask = build_subtree_mask(
                tree_idx, trees[tree_idx][node.leftChild], first_leaf_idx
            )
            right_mask = build_subtree_mask(
                tree_idx, trees[tree_idx][node.rightChild], left_mask.bit_length()
            )
            feature_idx, split_values, n_categories = node.split
            if n_categories < 0:
                goes_left = np.append(edges[feature_idx], np.inf) <= split_values[0]
            else:
                goes_left = np.isin(np.arange(n_categories), split_values)
            masks[feature_idx][goes_left, tree_idx] &= full_mask ^ right_mask
            masks[feature_idx][~goes_left, tree_idx] &= full_mask ^ left_mask
            return left_mask | right_mask

        for tree_idx, nodes in enumerate(trees):
            tree_mask = build_subtree_mask(tree_idx, nodes[0], 0)
            masks[0][:, tree_idx] &= tree_mask
        return cls(list(features), edges, masks, values)

    def with_codes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the last column, ``values``, with ``codes``: each lap's bin indices as bytes."""
        for batch in filter(len, batches):
            columns = batch["values"].flatten().to_numpy().reshape(len(batch), -1).T
            bins = np.array(
                list(map(np.searchsorted, self.edges, columns)), self._code_type
            )
            packed_rows = np.frombuffer(
                bins.T.tobytes(), f"V{len(bins) * bins.itemsize}"
            )
            codes = pa.array(packed_rows.tolist(), pa.binary())
            yield batch.drop_columns(["values"]).append_column("codes", codes)

    @property
    def _code_type(self) -> np.dtype:
        return np.min_scalar_type(max(map(len, self.edges)))

    def _bins(self, codes: pa.Array) -> np.ndarray:
        buffer = b"".join(codes.to_numpy(zero_copy_only=False))
        return np.frombuffer(buffer, self._code_type).reshape(len(codes), -1).T

    def _margins(self, leaf_bits: np.ndarray) -> np.ndarray:
        tree_offsets = np.arange(0, self.values.size, self.values.shape[1])
        leaf_indices = np.bitwise_count(leaf_bits - 1) + tree_offsets
        return self.values.take(leaf_indices, mode="clip").sum(1)

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        """Return each lap's probability of label 1. ``values`` has shape (features, laps)."""
        bins = np.array(list(map(np.searchsorted, self.edges, values)))
        margins = np.empty(bins.shape[1])
        for start in range(0, len(margins), CHUNK_LAPS):
            chunk = slice(start, start + CHUNK_LAPS)
            leaf_bits = self.masks[0].take(bins[0, chunk], 0)
            for mask_table, feature_bins in zip(
                self.masks[1:], bins[1:, chunk], strict=True
            ):
                leaf_bits &= mask_table.take(feature_bins, 0)
            margins[chunk] = self._margins(leaf_bits)
        return 1 - 1 / (1 + np.exp(2 * margins))

    def _variants(
        self, original_bins: np.ndarray, donor_bins: np.ndarray
    ) -> Iterator[tuple]:
        """Per feature, yield the indices and new predictions of laps whose donor bin differs."""
        masks = [
            mask_table.take(bins, 0)
            for mask_table, bins in zip(self.masks, original_bins, strict=True)
        ]
        prefix_mask = ~np.zeros_like(masks[0])
        suffix_masks = list(
            accumulate(masks[:0:-1], np.bitwise_and, initial=prefix_mask.copy())
        )
        for feature_idx, mask_table in enumerate(self.masks):
            changed_rows = (
                original_bins[feature_idx] != donor_bins[feature_idx]
            ).nonzero()[0]
            other_features_mask = suffix_masks.pop()
            other_features_mask &= prefix_mask
            leaf_bits = other_features_mask.take(changed_rows, 0)
            leaf_bits &= mask_table.take(donor_bins[feature_idx][changed_rows], 0)
            yield changed_rows, self._margins(leaf_bits) > 0
            prefix_mask &= masks[feature_idx]

    def losses(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count the net correct predictions ``lost`` per ``feature`` and ``repeat``.

        Each feature in turn is permuted by substituting the donor lap's value.
        """
        totals = Counter()
        for batch in filter(len, batches):
            original_bins = self._bins(batch["codes"])
            donor_bins = self._bins(batch["donor"])
            is_positive, baseline_correct, repeats = (
                batch[name].to_numpy() for name in ("is_one", "was_right", "repeat")
            )
            permuted_correct = np.tile(baseline_correct, (len(original_bins), 1))
            for start in range(0, len(batch), CHUNK_LAPS):
                chunk = slice(start, start + CHUNK_LAPS)
                for feature_idx, (changed_rows, predictions) in enumerate(
                    self._variants(original_bins[:, chunk], donor_bins[:, chunk])
                ):
                    permuted_correct[feature_idx, chunk][changed_rows] = (
                        predictions == is_positive[chunk][changed_rows]
                    )
            for feature, row_losses in zip(
                self.features, baseline_correct - permuted_correct, strict=True
            ):
                for repeat, total in enumerate(np.bincount(repeats, row_losses)):
                    totals[feature, repeat] += int(total)
        if totals:
            features, repeats = zip(*totals, strict=True)
            columns = [features, pa.array(repeats, pa.int32()), list(totals.values())]
            yield pa.record_batch(columns, ["feature", "repeat", "lost"])
