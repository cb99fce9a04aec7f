"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

from collections import Counter
from itertools import combinations


def connected_component_roots(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        if low != high:
            roots = [low if root == high else root for root in roots]
    return roots


def near_duplicate_roots(texts: list[str | None]) -> list[int]:
    """Return the lowest index in each text's near-duplicate cluster.

    Clusters are the connected components of pairs with weighted Jaccard similarity of at least 0.8.
    """
    tokenized = [tuple((text or "").lower().split()) for text in texts]
    shingle_counts = [
        Counter(tokens[i : i + 5] for i in range(max(len(tokens) - 4, 1)))
        for tokens in tokenized
    ]
    totals = [counts.total() for counts in shingle_counts]
    edges = []
    for left, right in combinations(range(len(texts)), 2):
        shared_shingles = shingle_counts[left].keys() & shingle_counts[right].keys()
        intersection_size = sum(
            min(shingle_counts[left][shingle], shingle_counts[right][shingle])
            for shingle in shared_shingles
        )
        if 5 * intersection_size >= 4 * (
            totals[left] + totals[right] - intersection_size
        ):
            edges.append((left, right))
    return connected_component_roots(len(texts), edges)
