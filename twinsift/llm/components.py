"""Connected components of a graph with numeric node IDs, computed with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinsift.operators.relational import skew_safe_join
from twinsift.runtime import materialize


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component, given edges
    from a ``node`` to a ``lower`` one.

    In each iteration, every node takes its smallest neighbour as its parent, moves its other edges
    to that parent and shortcuts to its grandparent (Liu and Tarjan, 2019), so long chains converge
    quickly. High-degree nodes only go through aggregations and joins, both of which Spark can split
    across tasks.
    """
    edges_df = materialize(edges_df.select("node", "lower"))
    while True:
        parents_df = edges_df.groupBy("node").agg(F.min("lower").alias("parent"))
        lower_parents_df = parents_df.selectExpr("node AS lower", "parent AS next")
        rewired_df = (
            skew_safe_join(
                skew_safe_join(edges_df, parents_df, ["node"], "left"),
                lower_parents_df,
                ["lower"],
                "left",
            )
            .selectExpr(
                "if(lower = parent, node, parent) AS one",
                "coalesce(next, lower) AS other",
                "lower != parent OR next IS NOT NULL AS moved",
            )
            .filter("one != other")
            .selectExpr(
                "greatest(one, other) AS node", "least(one, other) AS lower", "moved"
            )
        )
        edges_df = materialize(
            rewired_df.groupBy("node", "lower").agg(F.max("moved").alias("moved"))
        )
        if not edges_df.filter("moved").count():
            return edges_df.selectExpr("node", "lower AS root")
