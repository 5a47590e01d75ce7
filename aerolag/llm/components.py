"""Connected components via distributed union-find, using only DataFrame operations.

In each iteration, every node takes its smallest neighbour as its parent (union), tree edges are redirected
to the grandparent (path compression) and all other edges move to the parents of their endpoints. The edge
count never grows and the number of iterations is polylogarithmic; see Liu and Tarjan, "Simple Concurrent
Labeling Algorithms for Connected Components" (2019). No task has to hold a whole component: minima are
partially aggregated before the shuffle, and both sides of each join are materialized, which lets Spark
split skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from aerolag.llm.scratch import ScratchDir


def connected_components(edge_list: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``.

    A component's ID is its smallest node, which has no row of its own in the result.
    """
    edges = _orient_edges(edge_list.toDF("one", "other"))
    while True:
        parents = scratch.store(
            edges.groupBy("node").agg(F.min("component").alias("component"))
        )
        updated_edges = (
            edges.join(parents.toDF("node", "parent"), "node")
            .join(parents.toDF("component", "grandparent"), "component", "left")
            .selectExpr(
                "if(component = parent, node, parent) AS one",
                "coalesce(grandparent, component) AS other",
                "component != parent OR grandparent IS NOT NULL AS has_moved",
            )
        )
        updated_edges = scratch.store(updated_edges)
        if updated_edges.filter("has_moved").isEmpty():
            return parents
        edges = _orient_edges(updated_edges)


def with_representatives(
    nodes: DataFrame, components: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Add a ``leader`` column to rows of ``node`` and ``first``: the minimum ``first`` in the node's component."""
    labelled_nodes = nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labelled_nodes = scratch.store(labelled_nodes)
    representatives = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("leader"), count("*").alias("size")
    )
    representatives = scratch.store(representatives.filter("size > 1").drop("size"))
    return labelled_nodes.join(representatives, "component", "left").withColumn(
        "leader", coalesce("leader", "first")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS component"
    )
