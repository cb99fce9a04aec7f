import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stintwise.llm import pivot_index
from stintwise.llm.pivot_index import PivotIndex, link_similar_vectors, nearest_pivots
from tests.helpers import settings
from tests.llm.brute_force import connected_component_roots
from tests.llm.made_up import NO_BROADCAST_CONF, sort_null_safe, create_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def units(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def make_pairs_with_cosine(
    cosine: float, count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    base, orthogonal = map(
        units, np.random.default_rng(seed).normal(size=(2, count, 64))
    )
    orthogonal = units(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_clusters(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (units(vectors) @ units(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = connected_component_roots(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in enumerate(roots)
    ]


def search(spark, vectors: np.ndarray, labels: np.ndarray, index=PivotIndex()) -> list:
    rows = list(
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    )
    result_df = link_similar_vectors(
        create_df(spark, rows, EMBEDDING_SCHEMA), group_column="label", index=index
    )
    return sorted(result_df.collect())


def test_high_recall_at_threshold_with_no_false_positives(spark):
    vectors = np.concatenate(
        [
            *make_pairs_with_cosine(0.930001, 500, 1),
            *make_pairs_with_cosine(0.929999, 200, 2),
        ]
    )
    labels = np.zeros(len(vectors), int)
    actual = np.array([row.n_links for row in search(spark, vectors, labels)])
    expected = np.array([row[1] for row in brute_force_clusters(vectors, labels)])
    assert (
        expected.sum() == 1000
        and (actual <= expected).all()
        and actual.sum() >= 0.98 * expected.sum()
    )


def test_high_recall_with_max_pivots():
    index = PivotIndex()
    pairs = make_pairs_with_cosine(0.93, 600, 3)
    left_pivots, right_pivots = (
        nearest_pivots(vectors, index.max_pivots, index) for vectors in pairs
    )
    assert (
        np.mean(
            [
                len(set(a) & set(b)) >= 2
                for a, b in zip(left_pivots, right_pivots, strict=True)
            ]
        )
        > 0.97
    )


def test_dense_cluster_has_exact_link_counts_with_small_blocks(spark):
    rng = np.random.default_rng(4)
    # The noise grows per vector, so the cluster's core fits in one ball and its outer points do not.
    cluster = (
        rng.normal(size=64) + rng.normal(0, np.linspace(0.05, 0.22, 150), (64, 150)).T
    )
    start, orthogonal = make_pairs_with_cosine(0.0, 1, 5)
    arc = [
        np.cos(0.25 * step) * start + np.sin(0.25 * step) * orthogonal
        for step in range(8)
    ]
    random_vectors = rng.normal(size=(99, 64))
    vectors = np.concatenate(
        [cluster, cluster[:20], 3 * cluster[:5], random_vectors, *arc]
    )
    labels = (np.arange(len(vectors)) < 10).astype(int)
    with settings(spark, NO_BROADCAST_CONF):
        actual = search(spark, vectors, labels, PivotIndex(block_rows=32))
    assert actual == brute_force_clusters(vectors, labels)


def test_near_duplicate_cluster_is_counted_without_all_pairs_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(6)
    original_verify = pivot_index._verified_links
    tile_counts = []
    vectors = rng.normal(size=64) + rng.normal(0, 0.01, (2000, 64))

    def count_and_verify(tiles, *args):
        tile_counts.append(tiles.count())
        return original_verify(tiles, *args)

    monkeypatch.setattr(pivot_index, "_verified_links", count_and_verify)
    actual = search(
        spark, vectors, np.zeros(2000, int), PivotIndex(block_rows=64, centre_sample=50)
    )
    assert actual == [(vec_id, 1999, 0, vec_id == 0) for vec_id in range(2000)]
    assert tile_counts[0] < len(vectors)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(2 * invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += 2 * [(30, [1.0, 2.0], 1)] + [(31, [1e300, 2e300], 1), (None, [2.0, 4.0], 1)]
    expected += [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    embeddings_df = create_df(spark, rows, EMBEDDING_SCHEMA).withColumns(
        {"node": lit(0), "kept": lit("clash")}
    )
    assert sort_null_safe(
        link_similar_vectors(embeddings_df, group_column="label").collect()
    ) == sort_null_safe(expected)


def test_empty_input_returns_no_links(spark):
    assert link_similar_vectors(create_df(spark, [], EMBEDDING_SCHEMA)).isEmpty()


def test_rejects_too_many_nearest_pivots():
    with pytest.raises(ValueError, match="2 to 16"):
        PivotIndex(nearest=17)
