"""Correctness and memory tests for single-tree passes over a block of synthetic binned laps."""

import gc
import sys
import tracemalloc
from types import ModuleType

import numpy as np
import pytest

from stintwise.models import binned
from stintwise.models.binned import BinnedBlock, Tree

SIZES = [100, 40, 7, 2, 60]
IS_CATEGORY = np.array([False, False, True, False, False])
N_LAPS = 100_000


@pytest.fixture(scope="module")
def block() -> BinnedBlock:
    rng = np.random.default_rng(1)
    codes = np.array([rng.integers(size, size=N_LAPS) for size in SIZES], np.uint8)
    signs = rng.choice(np.array([-1, 1], np.int8), N_LAPS)
    return BinnedBlock(1, codes, signs, rng.normal(size=N_LAPS).astype(np.float32))


def random_tree(depth: int) -> Tree:
    rng = np.random.default_rng(depth)
    tree = Tree.root(max(SIZES))
    is_valid_bin = np.arange(max(SIZES)) < np.array(SIZES)[:, None]
    for _ in range(depth):
        candidate_features = rng.integers(len(SIZES), size=(tree.n_open, 1))
        histogram = (
            1 + rng.random((2, *candidate_features.shape, max(SIZES)))
        ) * is_valid_bin[candidate_features]
        tree = tree.grown(histogram, candidate_features, IS_CATEGORY, 1)
    return tree


def get_leaf_indices(tree: Tree, depth: int, block: BinnedBlock) -> np.ndarray:
    return binned.traverse_tree(
        tree.onward, tree.feature, depth, block.codes, np.arange(N_LAPS)
    )


def measure_peak_memory(func, *args) -> tuple:
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("depth", [0, 1, 8, 9])
def test_with_tree_memory_does_not_scale_with_node_count(block, depth):
    tree = random_tree(depth)
    assert (tree.left < 0).sum() == 2**depth
    updated_block, peak_bytes = measure_peak_memory(binned.with_tree, tree, 0.5, block)
    margin_deltas = (0.5 * tree.means).astype(np.float32)[
        get_leaf_indices(tree, depth, block)
    ]
    assert (updated_block.margins == block.margins + margin_deltas).all()
    assert peak_bytes < 30 * N_LAPS


def test_worker_calls_gc_freeze_once_after_new_module_is_loaded(monkeypatch):
    freeze_calls = []
    monkeypatch.setattr(
        gc, "freeze", lambda: freeze_calls.append("made_up" in sys.modules)
    )
    list(binned.tally_by_fit({}, []))
    monkeypatch.setitem(sys.modules, "made_up", ModuleType("made_up"))
    for _ in range(3):
        list(binned.tally_by_fit({}, []))
    assert freeze_calls.count(True) == 1


@pytest.mark.parametrize("depth", [0, 1, 2])
def test_residual_histogram_sums_all_node_rows_with_bounded_memory(block, depth):
    tree = random_tree(depth)
    counts = (1 + np.arange(N_LAPS) % 3).astype(np.uint8)
    nodes = np.arange(tree.first_open, len(tree.left), 2)
    blocks = [block._replace(counts=counts)]
    histograms, peak_bytes = measure_peak_memory(
        binned.residual_histogram, tree, 0, nodes, SIZES, 1.0, blocks
    )
    quantized_residuals = np.rint(
        2 * (block.signs - np.tanh(block.margins)) / binned.RESIDUAL_STEP
    )
    for i, node in enumerate(nodes):
        weights = counts * (get_leaf_indices(tree, depth, block) == node).astype(float)
        for histogram, values in zip(
            histograms, (1, quantized_residuals * binned.RESIDUAL_STEP), strict=True
        ):
            expected = [np.bincount(codes, weights * values) for codes in block.codes]
            assert (histogram[i] == np.concatenate(expected)).all()
    assert peak_bytes < 28 * N_LAPS
