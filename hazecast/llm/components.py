"""Connected components for graphs of any size and topology, computed with joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.staging import Staged, skew_safe_join, stage


def find_component_roots(edges: DataFrame) -> Staged:
    """Return each non-root ``node`` and its component's ``root``, given undirected ``edges`` (``left``, ``right``).

    A root is the smallest node in its component. Each iteration picks a node's smallest neighbour as its parent,
    redirects that edge to the grandparent, and redirects all other edges to their endpoints' parents. This halves
    path lengths without adding edges, until only star graphs remain. Self-loops and edges with a null endpoint are
    ignored.
    """
    while True:
        oriented_edges = edges.select(
            F.greatest("left", "right").alias("node"),
            F.least("left", "right").alias("lower"),
        )
        distinct_edges = stage(
            oriented_edges.filter(F.col("node") != F.col("lower")).distinct(), "edges"
        ).frame
        parents = stage(
            distinct_edges.groupBy("node").agg(F.min("lower").alias("root")), "parents"
        )
        with_node_parent = skew_safe_join(
            distinct_edges, parents.renamed(root="parent"), "node", spread_by="lower"
        )
        with_both_parents = skew_safe_join(
            with_node_parent,
            parents.renamed(node="lower", root="above"),
            "lower",
            spread_by="node",
            how="left",
        )

        is_parent_edge = F.col("lower") == F.col("parent")
        if with_both_parents.filter(
            ~is_parent_edge | F.col("above").isNotNull()
        ).isEmpty():
            return parents
        edges = with_both_parents.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("left"),
            F.coalesce("above", "lower").alias("right"),
        )
