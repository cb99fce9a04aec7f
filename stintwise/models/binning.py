"""Feature binning for large datasets, computed once per fit and shared by all of its trees."""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from stintwise.models.binned import BinnedBlock
from stintwise.models.preprocessing import FEATURE_VALUES, vocabulary_sizes
from stintwise.sources.shipping import ship_package

# A bin index must fit in one byte, and the histograms of a full tree level must fit in one task.
MAX_BINS = 256
MAX_DEPTH = 14
# Large enough to amortize NumPy call overhead, and small enough to stay in the CPU cache.
BLOCK_LAPS = 100_000
MIN_EDGE_SAMPLE_SIZE = 10_000


def _compute_bin_edges(sample: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the midpoints between adjacent distinct values as bin edges.

    With more distinct values than bins, keep only those that give roughly equal-frequency bins.
    """
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    edges, cumulative_counts = [], np.cumsum(counts)
    for midpoint, rank in zip(
        midpoints, (cumulative_counts[:-1] + cumulative_counts[1:]) / 2, strict=True
    ):
        if rank > (len(edges) + 1) * len(sample) / n_bins:
            edges.append(midpoint)
    return np.array(edges)


def to_feature_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a feature-by-lap matrix. Raises on NaN, as Spark's vector assembly does."""
    values = vectors.flatten().to_numpy()
    if np.isnan(values).any():
        raise ValueError("a feature is NaN; missing numbers have to be null")
    return values.reshape(len(vectors), -1).T


def rebalance_blocks(
    blocks: RDD,
    count_laps: Callable[[object], int],
    get_partition_count: Callable[[int], int],
    group_key: Callable[[object], int] = lambda block: 0,
) -> RDD:
    """Repartition cached blocks evenly, deriving the partition count from the total lap count.

    Blocks are ordered by group and keep their original order within each group.
    """

    def count_laps_by_group(partition_id: int, partition: Iterator) -> list[tuple]:
        lap_counts = Counter()
        for block in partition:
            lap_counts[group_key(block), partition_id] += count_laps(block)
        return list(lap_counts.items())

    start_offsets, n_laps = {}, 0
    for key, lap_count in sorted(
        blocks.mapPartitionsWithIndex(count_laps_by_group).collect()
    ):
        start_offsets[key], n_laps = n_laps, n_laps + lap_count
    n_partitions = get_partition_count(n_laps)

    def key_by_midpoint(partition_id: int, partition: Iterator) -> Iterator[tuple]:
        offsets = dict(start_offsets)
        for block in partition:
            key = group_key(block), partition_id
            yield offsets[key] + count_laps(block) // 2, block
            offsets[key] += count_laps(block)

    keyed_rdd = blocks.mapPartitionsWithIndex(key_by_midpoint)
    partitioned_rdd = keyed_rdd.partitionBy(
        n_partitions, lambda offset: offset * n_partitions // n_laps
    )
    return partitioned_rdd.mapPartitions(
        lambda partition: sorted(partition, key=itemgetter(0))
    ).values()


@dataclass(frozen=True)
class Bins:
    """Upper bin ``edges`` per feature, excluding the last bin. Each category has its own bin."""

    edges: list[np.ndarray]
    is_category: np.ndarray

    @classmethod
    def of(cls, encoded_df: DataFrame, n_laps: int, max_bins: int, seed: int) -> Bins:
        """Estimate edges from a sample of about ``max_bins ** 2`` laps, as Spark's trees do."""
        fraction = min(1.0, max(max_bins**2, MIN_EDGE_SAMPLE_SIZE) / n_laps)
        sample_df = encoded_df.select(FEATURE_VALUES).sample(fraction, seed)
        sample = to_feature_matrix(sample_df.toArrow().column(0).combine_chunks())
        cardinalities = vocabulary_sizes(encoded_df)
        edges = [
            (
                np.arange(cardinalities[i] - 1.0)
                if i in cardinalities
                else _compute_bin_edges(values, max_bins)
            )
            for i, values in enumerate(sample)
        ]
        return cls(edges, np.array([i in cardinalities for i in range(len(edges))]))

    @property
    def sizes(self) -> list[int]:
        return [len(edges) + 1 for edges in self.edges]

    def narrowed(self, feature_indices: Sequence[int]) -> Bins:
        return Bins(
            [self.edges[i] for i in feature_indices],
            self.is_category.take(feature_indices),
        )

    def packed(self, encoded_df: DataFrame, seed: int) -> DataFrame:
        """Bin the laps and return a DataFrame with one pickled ``block`` per row."""
        ship_package(encoded_df.sparkSession)
        labeled_df = encoded_df.select(FEATURE_VALUES, "label")
        return labeled_df.mapInArrow(partial(self._pack, seed), "block binary")

    def blocks(self, encoded_df: DataFrame, seed: int) -> RDD[BinnedBlock]:
        """Bin the laps and return an RDD of blocks."""
        return self.packed(encoded_df, seed).rdd.map(
            lambda row: pickle.loads(row.block)
        )

    def _pack(
        self, seed: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def serialize_block(chunks: list[np.ndarray]) -> pa.RecordBatch:
            block = BinnedBlock.of(np.concatenate(chunks, axis=1), seed)
            return pa.record_batch({"block": [pickle.dumps(block)]})

        chunks = []
        for batch in filter(len, batches):
            codes = map(
                np.searchsorted, self.edges, to_feature_matrix(batch[FEATURE_VALUES])
            )
            chunks.append(np.array([*codes, batch["label"].to_numpy()], np.uint8))
            if sum(chunk.shape[1] for chunk in chunks) >= BLOCK_LAPS:
                yield serialize_block(chunks)
                chunks = []
        if chunks:
            yield serialize_block(chunks)

    def tried_features(self, strategy: str, n_nodes: int, *seeds: int) -> np.ndarray:
        """Sample each node's candidate features according to a ``featureSubsetStrategy``."""
        n = len(self.edges)
        subset_sizes = {
            "all": n,
            "sqrt": math.sqrt(n),
            "log2": max(1, math.log2(n)),
            "onethird": n / 3,
        }
        if strategy in subset_sizes:
            subset_size = subset_sizes[strategy]
        else:
            subset_size = int(strategy) if strategy.isdigit() else float(strategy) * n
        random_keys = np.random.default_rng([seed % 2**64 for seed in seeds]).random(
            (n_nodes, n)
        )
        return np.sort(np.argsort(random_keys)[:, : math.ceil(subset_size)])
