"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from orecart.llm.staging import hide_partitioning, stage_to_parquet


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest node in its component.

    ``edge_list`` has two node columns. In each iteration, a node keeps only its smallest parent, attaches its other
    parents to that one, and points to its grandparent (pointer jumping), until every component is a star.
    """
    cols = edge_list.columns
    edges = stage_to_parquet(
        edge_list.select(
            greatest(*cols).alias("node"), least(*cols).alias("root")
        ).filter("node != root")
    )
    changed_edges = edges
    while not changed_edges.isEmpty():
        parents = hide_partitioning(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "node"
        )
        other_parents = edges.join(parents, "node").filter("root != parent")
        reparented = other_parents.selectExpr(
            "root AS node", "parent AS root", "true AS moved"
        ).distinct()
        ancestors = parents.join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        )
        shortcuts = ancestors.selectExpr(
            "node",
            "coalesce(grandparent, parent) AS root",
            "grandparent IS NOT NULL AS moved",
        )
        edges = stage_to_parquet(shortcuts.unionByName(reparented))
        changed_edges = edges.filter("moved")
    return edges.select("node", "root")
