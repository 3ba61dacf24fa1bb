"""Score random forests of several depths by truncating a single deep forest.

Spark grows all trees level by level, so with the same data and seed a shallow forest equals a truncated deep one.
"""

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, from_json, lit

from orecart.runtime import new_scratch_path


def score_by_depth(
    forest: RandomForestClassificationModel, df: DataFrame, depths: Sequence[int]
) -> list[DataFrame]:
    """Return ``label`` and ``rawPrediction`` (the votes for class 1) for the forest truncated to each depth."""
    model_path = new_scratch_path(df.sparkSession)
    # Class counts for internal nodes are only available in the saved model.
    forest.save(model_path)
    nodes_df = (
        df.sparkSession.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .drop("split")
    )
    trees = [
        list(nodes)
        for _, nodes in groupby(sorted(nodes_df.collect()), lambda node: node.treeID)
    ]
    leaves_df = (
        forest.copy()
        .setLeafCol("leaves")
        .transform(df)
        .withColumn("leaves", vector_to_array(col("leaves")))
    )
    vote_sum = "aggregate(zip_with(votes, leaves, (tree, leaf) -> tree[int(leaf)]), 0D, (total, vote) -> total + vote)"

    def score_at_depth(depth: int) -> DataFrame:
        votes_json = json.dumps(
            [_compute_leaf_votes(nodes, 0, depth)[0] for nodes in trees]
        )
        votes_df = leaves_df.withColumn(
            "votes", from_json(lit(votes_json), "array<array<double>>")
        )
        return votes_df.selectExpr("label", f"{vote_sum} AS rawPrediction")

    return [score_at_depth(depth) for depth in depths]


def _compute_leaf_votes(
    nodes: Sequence[Row], node_id: int, depth: int
) -> tuple[list[float], set[float]]:
    """Return each original leaf's vote and the set of predicted classes for a subtree truncated to ``depth``.

    As in Spark's training, a subtree that predicts only one class is pruned to a single leaf.
    """
    node = nodes[node_id]
    positive_rate = sum(node.impurityStats[1:2]) / (sum(node.impurityStats) or 1)
    if node.leftChild < 0:
        return [positive_rate], {node.prediction}
    (left, left_classes), (right, right_classes) = (
        _compute_leaf_votes(nodes, child, depth - 1)
        for child in (node.leftChild, node.rightChild)
    )
    classes = left_classes | right_classes if depth > 0 else {node.prediction}
    return (
        left + right if len(classes) > 1 else [positive_rate] * len(left + right)
    ), classes
