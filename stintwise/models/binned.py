"""Binned lap data (one byte per feature) and histogram-based decision trees built on it.

Thousands of short tasks import this module, so NumPy is its only dependency.
"""

from __future__ import annotations

import gc
import math
import operator
import pickle
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np

# Residuals are quantized to this step so that sums are exact regardless of aggregation order.
RESIDUAL_STEP = 2.0**-22
# Features with few bins share a joint histogram of at most this many cells.
MAX_JOINT_CELLS = 4096
# Small enough for a chunk's residuals to stay in the CPU cache between joint histograms.
MAX_LAPS_PER_CHUNK = 16_384
# Above this many bin combinations, duplicate laps are too rare to be worth merging.
MAX_COMBINATIONS = 2**31


class BinnedBlock(NamedTuple):
    """A block of laps with bin indices per feature, labels as -1 or 1, and boosting margins.

    If ``counts`` is set, it holds the number of identical laps that each entry represents.
    """

    seed: int
    codes: np.ndarray
    signs: np.ndarray
    margins: np.ndarray | None = None
    counts: np.ndarray | None = None

    @classmethod
    def of(cls, matrix: np.ndarray, seed: int) -> BinnedBlock:
        """Build a block from a feature-by-lap matrix of bins with a final row of 0/1 labels."""
        return cls(
            zlib.crc32(matrix, seed), matrix[:-1], 2 * matrix[-1].astype(np.int8) - 1
        )

    def narrowed(self, feature_indices: Sequence[int], seed: int) -> BinnedBlock:
        """Select the features at ``feature_indices``, as if only those had been binned."""
        return BinnedBlock.of(
            np.vstack([self.codes.take(feature_indices, 0), self.signs > 0]), seed
        )


def merged(
    sizes: Sequence[int], block_laps: int, blocks: Iterable[BinnedBlock]
) -> Iterator[BinnedBlock]:
    """Deduplicate laps with identical bins and label into weighted entries.

    Margins are not preserved, so this must run before the first tree is added.
    """
    shape, keys, counts = (*sizes, 2), [], []
    for block in blocks:
        key = np.zeros(len(block.signs), np.uint32)
        for size, codes in zip(shape, [*block.codes, block.signs > 0], strict=True):
            key = key * size + codes
        keys.append(key)
        counts.append(
            np.ones(len(key), np.uint8) if block.counts is None else block.counts
        )
    keys = np.concatenate(keys)
    counts = np.concatenate(counts)
    counts = counts[keys.argsort()]
    keys.sort()
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys = keys[run_starts]
    counts = np.add.reduceat(counts, run_starts, dtype=np.uint64)
    for start in range(0, len(keys), block_laps):
        key = keys[start : start + block_laps]
        block_counts = counts[start : start + block_laps]
        matrix = np.empty((len(shape), len(key)), np.uint8)
        for i in reversed(range(len(shape))):
            key, matrix[i] = np.divmod(key, shape[i])
        signs = 2 * matrix[-1].astype(np.int8) - 1
        yield BinnedBlock(
            0,
            matrix[:-1],
            signs,
            counts=block_counts.astype(np.min_scalar_type(block_counts.max())),
        )


class Tree(NamedTuple):
    """A decision tree as breadth-first node arrays, with lap counts and target sums (``total``).

    ``left`` is the index of a node's left child, or -1 for a leaf; the right child is ``left + 1``.
    ``goes_left`` is a mask of the bins of ``feature`` that are routed left. The last ``n_open``
    nodes have not been evaluated for a split yet.
    """

    n_laps: np.ndarray
    total: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    gain: np.ndarray
    goes_left: np.ndarray
    n_open: int

    @classmethod
    def of_leaves(cls, n_laps: np.ndarray, total: np.ndarray, n_bins: int) -> Tree:
        n = len(n_laps)
        goes_left = np.zeros((n, n_bins), bool)
        return cls(
            n_laps, total, np.full(n, -1), np.full(n, -1), np.zeros(n), goes_left, n
        )

    @classmethod
    def root(cls, n_bins: int) -> Tree:
        return cls.of_leaves(np.zeros(1), np.zeros(1), n_bins)

    @property
    def first_open(self) -> int:
        return len(self.left) - self.n_open

    @property
    def means(self) -> np.ndarray:
        return self.total / np.maximum(self.n_laps, 1)

    @property
    def onward(self) -> np.ndarray:
        """Transition table from (node, bin) to the next node. Leaves map to themselves."""
        left = self.left[:, None]
        node_ids = np.arange(len(self.left))[:, None]
        return np.where(left < 0, node_ids, left + ~self.goes_left)

    def grown(
        self,
        histogram: np.ndarray,
        candidate_features: np.ndarray,
        is_category: np.ndarray,
        min_leaf_laps: int,
    ) -> Tree:
        """Grow one level, applying each open node's best split if it reduces target variance.

        ``histogram`` holds lap counts and target sums by open node, candidate feature and bin.
        Numeric features are split in bin order, and categorical features in order of mean target.
        """
        n_bins = histogram.shape[-1]
        categorical_mask = is_category[candidate_features]
        bin_order = np.tile(np.arange(n_bins), (*candidate_features.shape, 1))
        category_hist = histogram[:, categorical_mask]
        with np.errstate(divide="ignore", invalid="ignore"):
            bin_order[categorical_mask] = np.argsort(
                category_hist[1] / category_hist[0], kind="stable"
            )
            category_hist = np.take_along_axis(
                category_hist, bin_order[None, categorical_mask], -1
            )
            left_stats = histogram.cumsum(-1, dtype=float)
            left_stats[:, categorical_mask] = category_hist.cumsum(-1)
            right_stats = left_stats[..., -1:] - left_stats
            mean_diff = left_stats[1] / left_stats[0] - right_stats[1] / right_stats[0]
            gains = (
                left_stats[0]
                * right_stats[0]
                * (mean_diff / left_stats[0, ..., -1:]) ** 2
            )
        gains = np.where(
            np.minimum(left_stats[0], right_stats[0]) >= min_leaf_laps, gains, 0
        )
        node_gains = gains.reshape(self.n_open, -1)
        to_split = np.flatnonzero(node_gains.max(1) > 0)
        best_candidate, best_bin = np.divmod(node_gains.argmax(1)[to_split], n_bins)

        child_stats = np.stack(
            [
                left_stats[:, to_split, best_candidate, best_bin],
                right_stats[:, to_split, best_candidate, best_bin],
            ],
            -1,
        )
        children = Tree.of_leaves(
            child_stats[0].ravel(), child_stats[1].ravel(), n_bins
        )
        field_pairs = zip(self[:-1], children[:-1], strict=True)
        tree = Tree(*map(np.concatenate, field_pairs), children.n_open)
        level = slice(self.first_open, len(self.left))
        parents = self.first_open + to_split
        tree.n_laps[level], tree.total[level] = left_stats[:, :, 0, -1]
        tree.left[parents] = len(self.left) + 2 * np.arange(len(to_split))
        tree.feature[parents] = candidate_features[to_split, best_candidate]
        tree.gain[parents] = gains[to_split, best_candidate, best_bin]
        tree.goes_left[parents] = (
            np.argsort(bin_order[to_split, best_candidate]) <= best_bin[:, None]
        )
        return tree

    def reached(self, node_values: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the value of each lap's leaf, given a small integer value for every node.

        Best for shallow trees. Holds one array per level, regardless of the number of nodes.
        """
        return np.broadcast_to(self._marks_below(0, node_values, codes), codes.shape[1])

    def _marks_below(
        self, node: int, node_values: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        if (child := self.left[node]) < 0:
            return node_values[node]
        left_values = self._marks_below(child, node_values, codes)
        right_values = self._marks_below(child + 1, node_values, codes)
        feature_codes = codes[self.feature[node]]
        left_bins = self.goes_left[node].nonzero()[0]
        if left_bins[-1] == len(left_bins) - 1:
            is_left = feature_codes < len(left_bins)
        else:
            is_left = np.isin(
                feature_codes, left_bins.astype(feature_codes.dtype), kind="sort"
            )
        # Branchless equivalent of ``np.where(is_left, left_values, right_values)``.
        left_values ^= right_values
        left_values *= is_left.view(np.uint8)
        left_values ^= right_values
        return left_values


def traverse_tree(
    transitions: np.ndarray,
    feature: np.ndarray,
    depth: int,
    codes: np.ndarray,
    lap_indices: np.ndarray,
) -> np.ndarray:
    """Return the node each selected lap reaches after ``depth`` steps. Best for deep trees."""
    if not depth:
        return np.zeros_like(lap_indices)
    feature_offsets = feature.clip(0) * codes.shape[1]
    n_bins = transitions.shape[1]
    nodes = transitions[0].take(codes[max(feature[0], 0)].take(lap_indices))
    for _ in range(depth - 1):
        # Indices are always in range, and wrapping is faster than bounds checking.
        flat_indices = feature_offsets.take(nodes, mode="wrap")
        flat_indices += lap_indices
        nodes *= n_bins
        nodes += codes.take(flat_indices, mode="wrap")
        nodes = transitions.take(nodes, mode="wrap")
    return nodes


def mean_of_trees(
    trees: Sequence[Tree], depth: int, edges: Sequence[np.ndarray], values: np.ndarray
) -> np.ndarray:
    """Average the trees' predictions for each lap, given a feature-by-lap matrix of values."""
    codes = np.array(list(map(np.searchsorted, edges, values)), np.uint8)
    lap_indices = np.arange(codes.shape[1])
    total = np.zeros(codes.shape[1])
    for tree in trees:
        total += tree.means.take(
            traverse_tree(tree.onward, tree.feature, depth, codes, lap_indices)
        )
    return total / len(trees)


def _places(
    tree: Tree, leaves: Sequence[int], codes: np.ndarray, first: int = 0
) -> np.ndarray:
    """Return the index in ``leaves`` of each lap's leaf, offset by ``first``, or 0 if absent."""
    node_values = np.zeros(len(tree.left), np.min_scalar_type(first + len(leaves) - 1))
    node_values[leaves] = first + np.arange(len(leaves))
    return tree.reached(node_values, codes)


def with_tree(tree: Tree, weight: float, block: BinnedBlock) -> BinnedBlock:
    """Return the block with a finished tree's weighted predictions added to its margins."""
    leaves = np.flatnonzero(tree.left < 0)
    leaf_indices = _places(tree, leaves, block.codes)
    delta = (weight * tree.means[leaves]).astype(np.float32).take(leaf_indices)
    return block._replace(
        margins=delta if block.margins is None else block.margins + delta
    )


def _take_laps(values: np.ndarray, lap_indices: np.ndarray | slice) -> np.ndarray:
    return (
        values[lap_indices]
        if isinstance(lap_indices, slice)
        else values.take(lap_indices, mode="wrap")
    )


def _packed_targets(block: BinnedBlock, lap_indices: np.ndarray | slice) -> np.ndarray:
    """Return the next tree's targets: labels at first, then the negative log-loss gradient.

    The lap count (real part) and quantized residual (imaginary part) are packed into one complex
    number so that both can be accumulated in a single pass.
    """
    residuals = _take_laps(block.signs, lap_indices).astype(np.float32)
    if block.margins is not None:
        residuals -= np.tanh(_take_laps(block.margins, lap_indices))
        residuals *= 2
    residuals *= 1 / RESIDUAL_STEP
    packed = np.empty(len(residuals), complex)
    packed.real, packed.imag = 1, np.rint(residuals, out=residuals)
    if block.counts is not None:
        packed *= _take_laps(block.counts, lap_indices)
    return packed


def _iter_chunks(mask: np.ndarray) -> Iterator[np.ndarray | slice]:
    """Iterate over the laps selected by ``mask`` in chunks of at most ``MAX_LAPS_PER_CHUNK``."""
    if mask.all():
        return (
            slice(i, i + MAX_LAPS_PER_CHUNK)
            for i in range(0, len(mask), MAX_LAPS_PER_CHUNK)
        )
    lap_indices = mask.nonzero()[0]
    return (
        lap_indices[i : i + MAX_LAPS_PER_CHUNK]
        for i in range(0, len(lap_indices), MAX_LAPS_PER_CHUNK)
    )


def _joint_bins(
    codes: np.ndarray, sizes: Sequence[int], group: Sequence[int]
) -> np.ndarray:
    cells = codes[group[0]].astype(np.uint16)
    for feature in group[1:]:
        cells *= sizes[feature]
        cells += codes[feature]
    return cells


def _group_features(sizes: Sequence[int]) -> list[list[int]]:
    """Pack features into groups of at most ``MAX_JOINT_CELLS`` cells (first-fit decreasing)."""
    groups = [[] for _ in sizes]
    cell_counts = [1] * len(sizes)
    for feature in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        group_index = next(
            i
            for i, n in enumerate(cell_counts)
            if n * sizes[feature] <= MAX_JOINT_CELLS
        )
        groups[group_index].append(feature)
        cell_counts[group_index] *= sizes[feature]
    return [group for group in groups if group]


def residual_histogram(
    tree: Tree,
    tree_no: int,
    nodes: Sequence[int],
    sizes: Sequence[int],
    row_share: float,
    blocks: Iterable[BinnedBlock],
) -> np.ndarray:
    """Compute lap counts and residual sums by node and bin, concatenating the features' bins."""
    groups = _group_features(sizes)
    widths = [math.prod(sizes[feature] for feature in group) for group in groups]
    *starts, width = accumulate(widths, initial=0)
    # Each node has one row holding all of its joint histograms. Row 0 is unused.
    flat_hist = np.zeros((1 + len(nodes)) * width, complex)
    for block in blocks:
        node_rows = _places(tree, nodes, block.codes, first=1)
        mask = node_rows > 0
        if row_share < 1:
            rng = np.random.default_rng([block.seed, tree_no])
            mask &= rng.random(len(node_rows), np.float32) < row_share
        joint_bins = [_joint_bins(block.codes, sizes, group) for group in groups]
        for chunk in _iter_chunks(mask):
            targets = _packed_targets(block, chunk)
            offsets = _take_laps(node_rows, chunk) * np.intp(width)
            for start, cells in zip(starts, joint_bins, strict=True):
                np.add.at(
                    flat_hist[start:], offsets + _take_laps(cells, chunk), targets
                )

    joint_hists = np.hsplit(flat_hist.reshape(-1, width)[1:], starts[1:])
    feature_hists = {}
    for joint_hist, group in zip(joint_hists, groups, strict=True):
        for feature in group:
            joint_hist = joint_hist.reshape(len(nodes), sizes[feature], -1)
            feature_hists[feature], joint_hist = joint_hist.sum(2), joint_hist.sum(1)
    sums = np.hstack([feature_hists[feature] for feature in range(len(sizes))])
    return np.stack([sums.real, sums.imag * RESIDUAL_STEP])


@cache
def _freeze_modules(n_modules: int) -> None:
    gc.collect()
    gc.freeze()


def freeze_worker_gc() -> None:
    """Exclude loaded modules from the garbage collection that runs after every task.

    Other jobs may import more modules into the same worker, in which case the freeze is repeated.
    """
    _freeze_modules(len(sys.modules))


def unpacked_by_fit(
    readers: Sequence[Sequence[tuple[int, Sequence[int], int]]],
    rows: Iterable[tuple[bytes, int]],
) -> Iterator[tuple[int, BinnedBlock]]:
    """Unpickle each block and yield a feature subset of it for every fit that reads its source.

    ``readers`` lists the ``(fit_id, feature_indices, seed)`` tuples for each source.
    """
    for pickled, source in rows:
        block = pickle.loads(pickled)
        yield from (
            (fit_id, block.narrowed(feature_indices, seed))
            for fit_id, feature_indices, seed in readers[source]
        )


def merged_by_fit(
    sizes: Mapping[int, Sequence[int]],
    block_laps: int,
    blocks: Iterable[tuple[int, BinnedBlock]],
) -> Iterator[tuple[int, BinnedBlock]]:
    """Deduplicate a partition's laps for the fits in ``sizes``, passing other blocks through."""
    for fit_id, fit_blocks in groupby(blocks, operator.itemgetter(0)):
        if fit_id in sizes:
            merged_blocks = merged(
                sizes[fit_id], block_laps, (block for _, block in fit_blocks)
            )
            yield from ((fit_id, block) for block in merged_blocks)
        else:
            yield from fit_blocks


def with_trees(
    trees: Mapping[int, tuple[Tree, float]], blocks: Iterable[tuple[int, BinnedBlock]]
) -> Iterator[tuple[int, BinnedBlock]]:
    """Add each active fit's weighted tree to its blocks' margins, dropping other fits' blocks."""
    freeze_worker_gc()
    return (
        (fit_id, with_tree(*trees[fit_id], block))
        for fit_id, block in blocks
        if fit_id in trees
    )


def added_by_fit(
    sums: dict[int, np.ndarray], more: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return sums | {
        fit_id: sums[fit_id] + hist if fit_id in sums else hist
        for fit_id, hist in more.items()
    }


def tally_by_fit(
    tallies: Mapping[int, Callable[[Iterable[BinnedBlock]], np.ndarray]],
    blocks: Iterable[tuple[int, BinnedBlock]],
) -> Iterator[dict[int, np.ndarray]]:
    """Compute a histogram for each fit in ``tallies`` that has blocks in this partition."""
    freeze_worker_gc()
    histograms = {}
    for fit_id, fit_blocks in groupby(blocks, operator.itemgetter(0)):
        if fit_id in tallies:
            histograms = added_by_fit(
                histograms, {fit_id: tallies[fit_id](block for _, block in fit_blocks)}
            )
    yield histograms
