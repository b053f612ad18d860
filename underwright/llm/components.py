"""Connected components of an edge list, computed with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from underwright.sources.tables import Store


def connected_components(edge_list: DataFrame, store: Store) -> DataFrame:
    """Return ``(node, component)`` rows, labelling each component by its smallest node, which gets no row itself.

    ``edge_list`` has two columns of node ids. Each edge is directed towards its smaller endpoint. In each iteration, a
    node keeps only its smallest parent and connects its other parents to that one, and pointer jumping redirects every
    edge to its grandparent, halving long chains. Both sides of each join are materialized so that adaptive query
    execution can split skewed parent keys.
    """
    endpoints = edge_list.toDF("one", "other")
    edges = endpoints.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
    edges = store(edges.filter("node != parent").distinct())
    while True:
        min_parents = store(edges.groupBy("node").agg(F.min("parent").alias("lowest")))
        joined = edges.join(min_parents, "node").join(
            min_parents.toDF("parent", "grandparent"), "parent", "left"
        )
        is_min_parent = F.col("parent") == F.col("lowest")
        src = F.when(is_min_parent, F.col("node")).otherwise(F.col("lowest"))
        dst = F.coalesce("grandparent", "parent")
        updated_edges = store(
            joined.groupBy(
                F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
            ).agg(
                F.bool_or(~is_min_parent | F.col("grandparent").isNotNull()).alias(
                    "changed"
                )
            )
        )
        if updated_edges.filter("changed").isEmpty():
            return min_parents.toDF("node", "component")
        edges = updated_edges.filter("node != parent").drop("changed")
