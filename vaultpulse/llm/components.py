"""Connected components of an edge list, computed with iterative joins (Liu and Tarjan, 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from vaultpulse.operators.joins import broadcast_if_small
from vaultpulse.sources.storage import checkpointed


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component.

    A node's parent is its smallest neighbour. Each iteration redirects parent edges to the grandparent and
    moves every other edge to the parents of its endpoints, until every component is a star. The iteration
    count is logarithmic in the longest path. Parents are computed by partial aggregation and materialised
    before the join, so the edges of a high-degree node never land in one task. The result is ready to join.
    """
    edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    while True:
        edges = edges.filter("node != root")
        by_node = edges.union(edges.select("root", lit(None))).groupBy("node")
        is_leaf = (F.min("root") == F.max("root")) & (count("root") == count("*"))
        nodes = by_node.agg(
            F.min("root").alias("root"), is_leaf.alias("is_leaf")
        ).filter("root IS NOT NULL")
        parents = broadcast_if_small(
            nodes.observe(stats := Observation(), count_if(~col("is_leaf"))).drop(
                "is_leaf"
            )
        )
        if not any(stats.get.values()):
            return parents
        joined = edges.join(parents.toDF("node", "parent"), "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("above", "root")
        edges = checkpointed(
            joined.select(
                greatest(src, dst).alias("node"), least(src, dst).alias("root")
            )
        )


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `doc_id`."""
    joined = df.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))
