"""Turning trees over bins into Spark ML's own models, by way of the format that it saves them in.

Such a model can score without Python, and is saved and loaded without this library.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Row, SparkSession

from stintwise.models.batch_scoring import register_batch_scorer
from stintwise.models.binned import Tree, mean_of_trees
from stintwise.models.binning import Bins
from stintwise.models.leaf_masks import LeafMasks, Node
from stintwise.operators.frames import create_literal_df
from stintwise.sources import files
from stintwise.sources.scratch import create_scratch_folder, short_lived_scratch

DOUBLE_LIST_TYPE = pa.list_(pa.float64())
SPLIT_TYPE = pa.struct(
    {
        "featureIndex": pa.int32(),
        "leftCategoriesOrThreshold": DOUBLE_LIST_TYPE,
        "numCategories": pa.int32(),
    }
)


def _split(tree: Tree, node: int, bins: Bins) -> tuple[int, list[float], int]:
    if tree.left[node] < 0:
        return -1, [], -1
    feature = int(tree.feature[node])
    left_bins = tree.goes_left[node].nonzero()[0]
    if bins.is_category[feature]:
        return feature, left_bins.tolist(), len(bins.edges[feature]) + 1
    return feature, [bins.edges[feature][left_bins[-1]]], -1


def _node_table(
    no: int,
    tree: Tree,
    bins: Bins,
    prediction: np.ndarray,
    impurity: np.ndarray,
    stats: list,
) -> pa.Table:
    is_leaf = tree.left < 0
    fields = {
        "id": np.arange(len(is_leaf), dtype=np.int32),
        "prediction": prediction.astype(float),
        "impurity": impurity,
        "impurityStats": pa.array(np.column_stack(stats).tolist(), DOUBLE_LIST_TYPE),
        "rawCount": tree.n_laps.astype(np.int64),
        "gain": np.where(is_leaf, -1.0, tree.gain),
        "leftChild": tree.left.astype(np.int32),
        "rightChild": np.where(is_leaf, -1, tree.left + 1).astype(np.int32),
        "split": pa.array(
            [_split(tree, node, bins) for node in range(len(is_leaf))], SPLIT_TYPE
        ),
    }
    nodes = pa.record_batch(fields).to_struct_array()
    return pa.table({"treeID": np.full(len(nodes), no, np.int32), "nodeData": nodes})


def _load_ensemble(
    spark: SparkSession,
    model_class: type[Model],
    tree_class: str,
    learner: Estimator,
    bins: Bins,
    nodes: Sequence[pa.Table],
    weights: Sequence[float],
) -> Model:
    def metadata(name: str, uid: str, params: dict) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{name}",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": uid,
                "paramMap": params,
                "defaultParamMap": {},
                "numFeatures": len(bins.edges),
                "numClasses": 2,
                "numTrees": len(weights),
            }
        )

    params = {param.name: value for param, value in learner.extractParamMap().items()}
    ensemble = metadata(f"classification.{model_class.__name__}", learner.uid, params)
    trees = [
        {
            "treeID": no,
            "metadata": metadata(tree_class, f"tree_{no}", {}),
            "weights": weight,
        }
        for no, weight in enumerate(weights)
    ]
    with short_lived_scratch():
        path = create_scratch_folder(spark)
        files.write_text_atomic(spark, f"{path}/metadata/part-00000", ensemble)
        listed = create_literal_df(
            spark, trees, "treeID int, metadata string, weights double"
        )
        listed.write.parquet(f"{path}/treesMetadata")
        spark.createDataFrame(pa.concat_tables(nodes)).write.parquet(f"{path}/data")
        return model_class.read().session(spark).load(path)


def _to_mask_nodes(tree: Tree, bins: Bins) -> dict[int, Node]:
    return {
        no: Node(mean, left, left + 1, _split(tree, no, bins))
        for no, (mean, left) in enumerate(
            zip(tree.means, tree.left.tolist(), strict=True)
        )
    }


def _register_mask_scorer(
    model: GBTClassificationModel, trees: Sequence[dict[int, Row | Node]]
) -> None:
    if masks := LeafMasks.of(range(model.numFeatures), trees, model.treeWeights):
        register_batch_scorer(model, masks.probabilities)


def build_boosted_model(
    spark: SparkSession,
    learner: Estimator,
    bins: Bins,
    trees: Sequence[Tree],
    weights: Sequence[float],
) -> GBTClassificationModel:
    """Squared residuals decide no split and are not summed, so the nodes' impurity is NaN."""
    nodes = []
    for no, tree in enumerate(trees):
        unknown = np.full(len(tree.left), np.nan)
        stats = [tree.n_laps, tree.total, unknown]
        nodes.append(_node_table(no, tree, bins, tree.means, unknown, stats))
    tree_class = "regression.DecisionTreeRegressionModel"
    model = _load_ensemble(
        spark, GBTClassificationModel, tree_class, learner, bins, nodes, weights
    )
    _register_mask_scorer(model, [_to_mask_nodes(tree, bins) for tree in trees])
    return model


def read_tree_nodes(
    spark: SparkSession, model: GBTClassificationModel
) -> list[dict[int, Row]]:
    """Each tree's nodes by their id; the root has id 0."""
    trees = [{} for _ in model.treeWeights]
    with short_lived_scratch():
        path = f"{create_scratch_folder(spark)}/model"
        model.write().session(spark).save(path)
        for row in spark.read.parquet(f"{path}/data").collect():
            trees[row.treeID][row.nodeData.id] = row.nodeData
    return trees


def enable_batch_scoring(spark: SparkSession, classifier: Model) -> None:
    """Have boosted trees that were loaded from storage score laps in batches."""
    if isinstance(classifier, GBTClassificationModel):
        _register_mask_scorer(classifier, read_tree_nodes(spark, classifier))


def _pruned(tree: Tree) -> Tree:
    """Merge sibling leaves that predict the same label, as Spark's classification trees do."""
    left = tree.left.copy()
    labels = tree.means > 0.5
    kept = np.ones(len(tree.left), bool)
    for node in np.flatnonzero(left >= 0)[::-1]:
        child = left[node]
        if (
            left[child] < 0
            and left[child + 1] < 0
            and labels[child] == labels[child + 1]
        ):
            left[node], kept[child : child + 2] = -1, False
    renumbered = tree._replace(left=np.where(left < 0, -1, np.cumsum(kept)[left] - 1))
    return Tree(*(column[kept] for column in renumbered[:-1]), 0)


def build_forest_model(
    spark: SparkSession, learner: Estimator, bins: Bins, trees: Sequence[Tree]
) -> RandomForestClassificationModel:
    """The Gini impurity of two labels is twice their variance, and so is its gain."""
    nodes, pruned = [], list(map(_pruned, trees))
    for no, tree in enumerate(pruned):
        share = tree.means
        stats = [tree.n_laps - tree.total, tree.total]
        in_gini = tree._replace(gain=2 * tree.gain)
        nodes.append(
            _node_table(no, in_gini, bins, share > 0.5, 2 * share * (1 - share), stats)
        )
    tree_class = "classification.DecisionTreeClassificationModel"
    weights = [1.0] * len(nodes)
    model = _load_ensemble(
        spark,
        RandomForestClassificationModel,
        tree_class,
        learner,
        bins,
        nodes,
        weights,
    )
    register_batch_scorer(
        model, partial(mean_of_trees, pruned, learner.getMaxDepth(), bins.edges)
    )
    return model
