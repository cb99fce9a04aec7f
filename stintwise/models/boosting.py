"""Histogram-based gradient boosting for large datasets, aggregated over blocks of binned laps.

Spark's ``GBTClassifier`` re-caches several objects per row for every tree and iterates over them
one at a time. Here a row takes one byte per feature plus five bytes, and histograms are computed
only for the smaller of two sibling nodes. Loss, splits and leaf values follow the same rules, and
the result is a native Spark ML model.

Launching a job takes longer than scanning a million binned rows, and a fit needs one job per level
of every tree. Fits submitted together, such as cross-validation folds, therefore share each job.
Fits that read the same encoded DataFrame also share the binning passes.

Rows with identical bins and labels stay identical through every tree. When the features have low
cardinality, such rows are merged into one weighted row, which gives exactly the same sums.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import closing
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stintwise.models.binned import (
    MAX_COMBINATIONS,
    BinnedBlock,
    Tree,
    added_by_fit,
    merged_by_fit,
    residual_histogram,
    tally_by_fit,
    unpacked_by_fit,
    with_trees,
)
from stintwise.models.binning import BLOCK_LAPS, Bins, rebalance_blocks
from stintwise.models.ensembles import build_boosted_model
from stintwise.operators.frames import union_all
from stintwise.session import run_concurrently
from stintwise.sources.files import TemporaryFolder
from stintwise.sources.scratch import get_app_scratch_folder

# Below the minimum, task launch overhead exceeds the scan time. The maximum limits the data cached
# per core, and therefore the number of fits in a batch.
MIN_LAPS_PER_TASK = 400_000
MAX_LAPS_PER_TASK = 8_000_000
CHECKPOINT_INTERVAL = 10


class BoostedFit(NamedTuple):
    """A request to train the trees configured by ``learner`` on all ``n_laps`` encoded laps.

    If ``places`` is set, only the features at those indices of the feature vector are used.
    """

    learner: GBTClassifier
    encoded: DataFrame
    n_laps: int
    places: Sequence[int] | None = None


class _MarginCache:
    """A cached RDD of binned blocks and their margins, keyed by fit index.

    Checkpoints truncate the lineage; only the latest one is retained.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._cached: list[RDD] = []
        self._snapshots: list[TemporaryFolder] = []

    def _move_to(self, blocks: RDD) -> None:
        # Keep the latest RDD cached: the new blocks depend on it and are not yet materialized.
        self._release(keep=1)
        self.blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._cached.append(self.blocks)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._snapshots) > keep:
            self._snapshots.pop(0).remove()

    def load(self, blocks: RDD) -> None:
        self._move_to(blocks)
        self.deal()

    def deal(self, n_held: int = 0) -> None:
        """Rebalance the blocks into even, contiguous partitions so each task serves few fits.

        At least ``n_held`` partitions are kept unless the count can drop by a third or more.
        """

        def get_partition_count(n_laps: int) -> int:
            needed = _task_count(n_laps, self.spark.sparkContext.defaultParallelism)
            return needed if 3 * needed <= 2 * n_held else max(needed, n_held)

        def get_block_size(entry: tuple[int, BinnedBlock]) -> int:
            return len(entry[1].signs)

        self._move_to(
            rebalance_blocks(
                self.blocks, get_block_size, get_partition_count, itemgetter(0)
            )
        )

    def merge(self, bin_counts: Mapping[int, Sequence[int]]) -> None:
        """Merge the given fits' duplicate rows per partition until the partition count settles."""
        n_partitions = math.inf
        while bin_counts and self.blocks.getNumPartitions() < n_partitions:
            n_partitions = self.blocks.getNumPartitions()
            self._move_to(
                self.blocks.mapPartitions(
                    partial(merged_by_fit, bin_counts, BLOCK_LAPS)
                )
            )
            self.deal(n_held=n_partitions)

    def tally(self, histogram_fns: Mapping[int, Callable]) -> dict[int, np.ndarray]:
        """Aggregate each fit's histogram over all of its blocks in a single Spark job."""
        depth = 1 if self.blocks.getNumPartitions() <= 100 else 2
        partial_histograms = self.blocks.mapPartitions(
            partial(tally_by_fit, histogram_fns)
        )
        return partial_histograms.treeReduce(added_by_fit, depth)

    def add(self, trees: Mapping[int, tuple[Tree, float]], snapshot: bool) -> None:
        blocks = self.blocks.mapPartitions(partial(with_trees, trees))
        if snapshot:
            self._snapshots.append(
                TemporaryFolder(self.spark, get_app_scratch_folder(self.spark))
            )
            path = f"{self._snapshots[-1].path}/blocks"
            blocks.saveAsPickleFile(path, batchSize=1)
            checkpointed = self.spark.sparkContext.pickleFile(path, minPartitions=1)
            blocks = checkpointed.coalesce(blocks.getNumPartitions())
        self._move_to(blocks)

    def close(self) -> None:
        self._release(keep=0)


class _Booster:
    """Training state of one fit: the trees built so far, the last of which may be incomplete."""

    def __init__(self, fit: BoostedFit, bins: Bins):
        self.learner = fit.learner
        self.encoded = fit.encoded
        self.seed = fit.learner.getSeed()
        self.places = fit.places or range(len(bins.edges))
        self.bins = bins.narrowed(self.places)
        self.weights = [1.0] + [self.learner.getStepSize()] * (
            self.learner.getMaxIter() - 1
        )
        self.trees: list[Tree] = []

    @property
    def can_merge(self) -> bool:
        """Whether duplicate rows can be merged; per-tree subsampling needs them kept separate."""
        is_low_cardinality = math.prod(self.bins.sizes) <= MAX_COMBINATIONS
        return is_low_cardinality and self.learner.getSubsamplingRate() == 1

    def plant(self) -> None:
        self.trees.append(Tree.root(max(self.bins.sizes)))
        self._level, self._of_parents = 0, None

    @property
    def is_growing(self) -> bool:
        return self.trees[-1].n_open > 0 and self._level < self.learner.getMaxDepth()

    def _tallied(self) -> np.ndarray:
        """Return the open nodes to scan: the root, or the smaller node of each sibling pair."""
        if not self._level:
            return np.array([0])
        tree = self.trees[-1]
        sibling_counts = tree.n_laps[tree.first_open :].reshape(-1, 2)
        return 2 * np.arange(len(sibling_counts)) + sibling_counts.argmin(1)

    def next_tally(self) -> Callable[[Iterable[BinnedBlock]], np.ndarray]:
        tree = self.trees[-1]
        sample_rate = self.learner.getSubsamplingRate()
        nodes = tree.first_open + self._tallied()
        return partial(
            residual_histogram,
            tree,
            len(self.trees) - 1,
            nodes,
            self.bins.sizes,
            sample_rate,
        )

    def grow(self, sums: np.ndarray) -> None:
        """Add a level to the last tree, given the :meth:`next_tally` sums over all laps."""
        tree = self.trees[-1]
        bins = self.bins
        scanned_nodes = self._tallied()
        bin_mask = np.arange(max(bins.sizes)) < np.array(bins.sizes)[:, None]
        histogram = scanned_hist = np.zeros((2, len(scanned_nodes), *bin_mask.shape))
        scanned_hist[:, :, bin_mask] = sums
        if self._level:
            histogram = (self._of_parents - scanned_hist).repeat(2, axis=1)
            histogram[:, scanned_nodes] = scanned_hist
        strategy = (
            self.learner.getFeatureSubsetStrategy().lower().replace("auto", "all")
        )
        seeds = self.seed, len(self.trees) - 1, self._level
        candidates = bins.tried_features(strategy, tree.n_open, *seeds)
        candidate_hist = histogram[:, np.arange(tree.n_open)[:, None], candidates]
        new_tree = tree.grown(
            candidate_hist,
            candidates,
            bins.is_category,
            self.learner.getMinInstancesPerNode(),
        )
        self._of_parents = histogram[
            :, new_tree.left[tree.first_open : len(tree.left)] >= 0
        ]
        self.trees[-1], self._level = new_tree, self._level + 1

    def model(self) -> GBTClassificationModel:
        spark = self.encoded.sparkSession
        return build_boosted_model(
            spark, self.learner, self.bins, self.trees, self.weights
        )


def _task_count(n_laps: int, cores: int) -> int:
    """Return a task count that justifies the launch overhead, in full waves if above ``cores``."""
    waves = math.ceil(n_laps / (cores * MAX_LAPS_PER_TASK))
    return max(2, min(waves * cores, math.ceil(n_laps / MIN_LAPS_PER_TASK)))


def _prepare_boosters(
    spark: SparkSession, fits: Sequence[BoostedFit]
) -> tuple[list[_Booster], RDD]:
    """Return one booster per fit and an RDD of all their blocks, binning shared inputs once."""
    fits_by_source = defaultdict(list)
    for fit_id, (learner, encoded_df, n_laps, _) in enumerate(fits):
        fits_by_source[
            encoded_df, n_laps, learner.getMaxBins(), learner.getSeed()
        ].append(fit_id)
    all_bins = run_concurrently(spark, lambda source: Bins.of(*source), fits_by_source)

    boosters, packed_dfs, consumers = {}, [], []
    for ((encoded_df, _, _, seed), fit_ids), bins in zip(
        fits_by_source.items(), all_bins, strict=True
    ):
        boosters |= {fit_id: _Booster(fits[fit_id], bins) for fit_id in fit_ids}
        packed_dfs.append(
            bins.packed(encoded_df, seed).withColumn("source", lit(len(consumers)))
        )
        consumers.append(
            [(fit_id, boosters[fit_id].places, seed) for fit_id in fit_ids]
        )
    blocks = union_all(packed_dfs).rdd.mapPartitions(
        partial(unpacked_by_fit, consumers)
    )
    return [boosters[fit_id] for fit_id in range(len(fits))], blocks


def _fit_in_lockstep(
    spark: SparkSession, fits: Sequence[BoostedFit]
) -> list[GBTClassificationModel]:
    boosters, blocks = _prepare_boosters(spark, fits)
    with closing(_MarginCache(spark)) as cache:
        cache.load(blocks)
        cache.merge(
            {
                i: booster.bins.sizes
                for i, booster in enumerate(boosters)
                if booster.can_merge
            }
        )
        for iteration in range(max(len(booster.weights) for booster in boosters)):
            active = {
                i: booster
                for i, booster in enumerate(boosters)
                if iteration < len(booster.weights)
            }
            if iteration:
                last_trees = {
                    i: (booster.trees[-1], booster.weights[iteration - 1])
                    for i, booster in active.items()
                }
                cache.add(last_trees, snapshot=iteration % CHECKPOINT_INTERVAL == 0)
            if any(len(booster.weights) == iteration for booster in boosters):
                # Rebalance, or the tasks of the fits that just finished would sit idle.
                cache.deal()
            for booster in active.values():
                booster.plant()
            while histogram_fns := {
                i: booster.next_tally()
                for i, booster in active.items()
                if booster.is_growing
            }:
                for i, sums in cache.tally(histogram_fns).items():
                    active[i].grow(sums)
    return run_concurrently(spark, _Booster.model, boosters)


def fit_boosted(fits: Sequence[BoostedFit]) -> list[GBTClassificationModel]:
    """Train one model per fit. Results do not depend on which fits are batched together."""
    if not fits:
        return []
    spark = fits[0].encoded.sparkSession
    capacity = spark.sparkContext.defaultParallelism * MAX_LAPS_PER_TASK
    n_batches = math.ceil(
        len(fits) / max(1, capacity // max(fit.n_laps for fit in fits))
    )
    batch_size = math.ceil(len(fits) / n_batches)
    batches = [
        fits[start : start + batch_size] for start in range(0, len(fits), batch_size)
    ]
    return [model for batch in batches for model in _fit_in_lockstep(spark, batch)]
