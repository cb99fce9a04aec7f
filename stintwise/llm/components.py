"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from stintwise.sources.scratch import materialize


def local_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with their component's smallest node, within one task."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        posexplode(array("node", "parent")).alias("is_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("edges"), F.min("is_parent").alias("root")
    )
    return degrees.filter((col("root") == 0) & (col("edges") > 1)).count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    # Materialize into a plain join input so Spark can split skewed partitions of high-degree nodes.
    return materialize(edges.groupBy("node").agg(F.min("parent").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent and reconnect its other parents to that one."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = edges.join(_min_parents(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("parent"))


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` rows from ``(node, other)`` edges.

    A component is identified by its smallest node, which is omitted from the output. Neighbours are
    only aggregated or joined, never collected into a list, and each iteration is materialized in
    shared scratch storage.
    """
    edges = input_edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("parent")
    )
    while not _is_star_forest(edges := materialize(edges.distinct())):
        edges = _small_star(materialize(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` by joining on ``node``; unmatched nodes use their own ID."""
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))
