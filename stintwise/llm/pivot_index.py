"""Near-duplicate embedding detection with a pivot-permutation index (Amato and Savino, 2008).

Each vector is encoded as its nearest *pivots*, ordered by distance, and added to their inverted
lists. Similar vectors share most of their pivots, so only candidate pairs that share two or more
are verified by cosine similarity. Pivots are seeded random directions: nothing is fitted or
broadcast, and recall depends only on a pair's cosine similarity, however the data is clustered.

Each pair is processed only in the list of its lowest shared pivot, which keeps link counts exact.
Long lists are sharded by the second shared pivot, and shards that are still too long are compared
block by block. Tasks return link counts and a spanning forest, never the pairs themselves.

A very large cluster of near-duplicates would flood its lists with candidate pairs. However, all
vectors within half the threshold angle of a centroid (a *ball*) are linked by the triangle
inequality. Links within a ball are therefore counted directly, and in the inverted lists its
members are compared only with vectors outside the ball.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    flatten,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stintwise.llm.columns import (
    broadcast_if_small,
    replicate_to_tiles,
    let,
    quoted_col,
)
from stintwise.llm.components import (
    connected_components,
    local_components,
    with_component,
)
from stintwise.sources.scratch import materialize
from stintwise.sources.shipping import ship_package

INVERTED_LIST_KEY = ["group", "width", "pivot", "shard"]
MAX_MATRIX_CELLS = 1 << 21
NO_BALL = -1
MIN_SAMPLED_CLUSTER_SIZE = 4


@dataclass(frozen=True)
class PivotIndex:
    """Index settings: ``nearest`` pivots per vector (at most 16), about ``block_rows`` per block.

    The number of pivots grows with the square root of the largest group size, up to
    ``max_pivots``, which balances the cost of encoding vectors against scanning lists. With the
    defaults, recall exceeds 97% at a cosine similarity of exactly 0.93 and is close to 100% for
    more similar pairs. Ball centroids are estimated from a sample of ``centre_sample`` vectors;
    missing one only affects run time.
    """

    nearest: int = 10
    min_pivots: int = 256
    max_pivots: int = 32_768
    block_rows: int = 1024
    centre_sample: int = 2048
    seed: int = 42

    def __post_init__(self):
        if not 2 <= self.nearest <= 16:
            raise ValueError("a vector is described by 2 to 16 pivots")


@lru_cache(maxsize=2)
def _random_pivots(count: int, width: int, seed: int) -> np.ndarray:
    directions = np.random.default_rng(seed).standard_normal((width, count), np.float32)
    return directions / np.linalg.norm(directions, axis=0)


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def nearest_pivots(
    unit_vectors: np.ndarray, count: int, index: PivotIndex
) -> np.ndarray:
    """Return the ids of each unit vector's nearest pivots out of ``count``, nearest first."""
    pivots = _random_pivots(count, unit_vectors.shape[1], index.seed)
    prefixes = []
    for chunk in np.array_split(
        unit_vectors, math.ceil(len(unit_vectors) * count / MAX_MATRIX_CELLS)
    ):
        distances = -chunk.astype(np.float32) @ pivots
        top_k = distances.argpartition(index.nearest - 1, axis=1)[:, : index.nearest]
        order = np.take_along_axis(distances, top_k, axis=1).argsort(axis=1)
        prefixes.append(np.take_along_axis(top_k, order, axis=1))
    return np.concatenate(prefixes)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a row mask and the matching normalized vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        yield dims == dim, _normalize_rows(vectors.filter(dims == dim))


def _cluster_centroids(
    points_df: DataFrame, threshold: float, size: int
) -> dict[int, np.ndarray]:
    """Cluster a sample of vectors and return the normalized centroids, keyed by dimension."""
    sample = (
        points_df.select("vector").orderBy(xxhash64("vector")).limit(size).toArrow()
    )
    centroids = {}
    for _, unit_vectors in _group_by_dimension(sample["vector"].combine_chunks()):
        is_similar = unit_vectors @ unit_vectors.T >= threshold
        unassigned = np.ones(len(unit_vectors), bool)
        sums = []
        for row in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            if (
                np.count_nonzero(cluster := is_similar[row] & unassigned)
                >= MIN_SAMPLED_CLUSTER_SIZE
            ):
                sums.append(unit_vectors[cluster].sum(axis=0))
                unassigned &= ~cluster
        if sums:
            centroids[unit_vectors.shape[1]] = (
                sums / np.linalg.norm(sums, axis=1, keepdims=True)
            ).T
    return centroids


def _assign_pivots_and_balls(
    points_df: DataFrame, count: int, threshold: float, index: PivotIndex
) -> DataFrame:
    """Add each point's dimension (``width``), nearest ``pivots`` and ``ball`` id."""
    centroids = _cluster_centroids(points_df, threshold, index.centre_sample)
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    @arrow_udf("pivots array<int>, ball long")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        prefixes = np.empty((len(vectors), index.nearest), np.int32)
        ball_ids = np.full(len(vectors), NO_BALL)
        for row_mask, unit_vectors in _group_by_dimension(vectors):
            prefixes[row_mask] = nearest_pivots(unit_vectors, count, index)
            if unit_vectors.shape[1] in centroids:
                in_ball = (
                    unit_vectors @ centroids[unit_vectors.shape[1]] >= half_angle_cosine
                )
                ball_ids[row_mask] = np.where(
                    in_ball.any(axis=1), in_ball.argmax(axis=1), NO_BALL
                )
        offsets = np.arange(len(vectors) + 1) * index.nearest
        pivots = pa.ListArray.from_arrays(offsets, prefixes.ravel())
        return pa.StructArray.from_arrays([pivots, ball_ids], ["pivots", "ball"])

    encoded_df = points_df.withColumn("place", encode_vectors("vector"))
    return encoded_df.select(
        *points_df.columns, F.size("vector").alias("width"), "place.*"
    )


def _build_inverted_lists(
    points_df: DataFrame, shards: int, index: PivotIndex
) -> DataFrame:
    """Explode each point by possible lowest shared pivot and shard of the second shared pivot."""

    def build_list_keys(pivots: Column) -> Column:
        def keys_for_pivot(pivot: Column, position: Column) -> Column:
            return transform(
                F.slice(pivots, position + 2, index.nearest),
                lambda second_pivot: struct(
                    pivot.alias("pivot"), (second_pivot % shards).alias("shard")
                ),
            )

        return array_distinct(flatten(transform(pivots, keys_for_pivot)))

    return points_df.select("*", inline(let(sort_array("pivots"), build_list_keys)))


def _assign_tiles(postings_df: DataFrame, index: PivotIndex) -> DataFrame:
    """Assign each posting a ``block`` and replicate it to one ``tile`` per block to compare with.

    The largest ball in a long list occupies its last blocks, which need no mutual comparison.
    """
    largest_ball = F.max(when(col("ball") != NO_BALL, struct("count", "ball")))
    n_inside = zeroifnull(largest_ball["count"])
    n_total = F.sum("count")
    long_lists_df = materialize(
        postings_df.groupBy(*INVERTED_LIST_KEY, "ball")
        .count()
        .groupBy(*INVERTED_LIST_KEY)
        .agg(
            largest_ball["ball"].alias("main"),
            ceil(n_inside / index.block_rows).alias("inside"),
            ceil((n_total - n_inside) / index.block_rows).alias("outside"),
            (n_total > index.block_rows).alias("is_long"),
        )
        .filter("is_long")
    )
    joined_df = postings_df.join(
        broadcast_if_small(long_lists_df), INVERTED_LIST_KEY, "left"
    )
    in_largest_ball = col("ball").eqNullSafe(col("main"))
    tiles = replicate_to_tiles(
        joined_df.fillna({"inside": 0, "outside": 1}), in_largest_ball, xxhash64("node")
    )
    return tiles.select(
        *INVERTED_LIST_KEY,
        "tile",
        "block",
        "node",
        "copies",
        "pivots",
        "ball",
        "vector",
    )


def _candidate_pairs(tile: pa.Table, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's row pairs that share at least two pivots but not a ball.

    Only pairs whose two lowest shared pivots map to this tile's inverted list are returned.
    """
    pivots = np.sort(_to_matrix(tile["pivots"].combine_chunks()), axis=1)
    low_block, high_block = tile["tile"][0].as_py()
    probe_rows, build_rows = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (low_block, high_block)
    )
    unique_pivots, codes = np.unique(pivots, return_inverse=True)
    codes = codes.reshape(pivots.shape)
    inverted_index = np.zeros((len(unique_pivots), len(build_rows)), np.uint16)
    inverted_index[codes[build_rows], np.arange(len(build_rows))[:, None]] = 1
    # Bit n is set if the build-side vector also has the probe vector's nth pivot.
    shared_bits = sum(
        inverted_index[codes[probe_rows, bit]] << bit for bit in range(pivots.shape[1])
    )
    ball_ids = tile["ball"].to_numpy()
    no_shared_ball = (ball_ids[probe_rows, None] != ball_ids[build_rows]) | (
        ball_ids[build_rows] == NO_BALL
    )
    is_candidate = (np.bitwise_count(shared_bits) >= 2) & no_shared_ball
    probe_idx, build_idx = np.nonzero(
        np.triu(is_candidate, 1) if low_block == high_block else is_candidate
    )
    bits = shared_bits[probe_idx, build_idx]
    left = probe_rows[probe_idx]
    first_pivot, second_pivot = (
        pivots[left, np.bitwise_count(~mask & (mask - 1))]
        for mask in (bits, bits & (bits - 1))
    )
    in_this_list = (first_pivot == tile["pivot"][0].as_py()) & (
        second_pivot % shards == tile["shard"][0].as_py()
    )
    return left[in_this_list], build_rows[build_idx[in_this_list]]


def _cosine_similarities(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    if len(left) <= len(unit_vectors):
        return np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
    unique_left, inverse = np.unique(left, return_inverse=True)
    return (unit_vectors[unique_left] @ unit_vectors.T)[inverse, right]


def _verified_links(tiles: DataFrame, shards: int, threshold: float) -> DataFrame:
    """Verify candidate pairs by cosine similarity and return one row per tile and linked ``node``.

    ``links`` is the node's link count in that tile, and ``other`` is a node in the same component.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        left, right = _candidate_pairs(tile, shards)
        is_similar = (
            _cosine_similarities(
                _normalize_rows(tile["vector"].combine_chunks()), left, right
            )
            >= threshold
        )
        left, right = left[is_similar], right[is_similar]
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = nodes[local_components(len(nodes), left, right)]
        return pa.table({"node": nodes, "other": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    grouped = tiles.groupBy(*INVERTED_LIST_KEY, "tile")
    return grouped.applyInArrow(verify_tile, "node long, other long, links long")


def _links_within_balls(encoded_df: DataFrame) -> DataFrame:
    ball_key = ["group", "width", "ball"]
    members_df = encoded_df.filter(col("ball") != NO_BALL)
    balls_df = members_df.groupBy(*ball_key).agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    joined_df = members_df.join(broadcast_if_small(materialize(balls_df)), ball_key)
    return joined_df.select(
        "node", "other", (col("size") - col("copies")).alias("links")
    )


def _find_similar_pairs(
    points_df: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    max_group_size = (
        points_df.groupBy("group").count().agg(F.max("count")).first()[0] or 1
    )
    n_pivots = min(
        max(round(index.nearest * math.sqrt(max_group_size)), index.min_pivots),
        index.max_pivots,
    )
    shards = max(
        1,
        2
        * max_group_size
        * math.comb(index.nearest, 2)
        // (n_pivots * index.block_rows),
    )
    # Materialize so that all postings of a vector have the same encoding, even after a task retry.
    encoded_df = materialize(
        _assign_pivots_and_balls(points_df, n_pivots, threshold, index)
    )
    tiles = _assign_tiles(_build_inverted_lists(encoded_df, shards, index), index)
    verified_df = _verified_links(tiles, shards, threshold)
    return materialize(verified_df.unionByName(_links_within_balls(encoded_df)))


def _is_valid_vector(vector: Column) -> Column:
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return all_finite & exists(vector, lambda x: x != 0)


def link_similar_vectors(
    df: DataFrame,
    threshold: float = 0.93,
    vector_column: str = "embedding",
    id_column: str = "vec_id",
    group_column: str | None = None,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Link near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same group and dimension are linked if the index returns them as a candidate
    pair and their double-precision cosine similarity is at least ``threshold``. Identical vectors,
    including duplicate rows, are always linked and are deduplicated before the search.
    ``component_id`` is the smallest id in the component, and rows with that id are marked ``kept``.
    A row has no links if its group is null, or if its vector is null, empty, all zeros or has a
    null or non-finite element. Other columns are not read; empty input gives an empty result.
    """
    ship_package(df.sparkSession)
    group = quoted_col(group_column) if group_column else lit(0)
    vector = quoted_col(vector_column)
    keyed_df = df.select(
        quoted_col(id_column).alias("id"),
        group.alias("group"),
        vector.alias("vector"),
        coalesce(group.isNotNull() & _is_valid_vector(vector), lit(False)).alias(
            "comparable"
        ),
    )
    points_df = materialize(
        keyed_df.filter("comparable")
        .groupBy("group", "vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    links_df = _find_similar_pairs(points_df.drop("first_id"), threshold, index)
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_df = materialize(
        with_component(
            points_df.select("node", "copies", "first_id"),
            connected_components(links_df),
        )
        .join(degrees_df, "node", "left")
        .withColumn("n_links", zeroifnull("links") + col("copies") - 1)
    )
    component_ids_df = materialize(
        nodes_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    linked_df = (
        nodes_df.filter(col("n_links") > 0)
        .join(component_ids_df, "component")
        .join(points_df.select("node", "group", "vector"), "node")
    )
    component_id = coalesce("component_id", "id")
    return keyed_df.join(linked_df, ["group", "vector"], "left").select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )
