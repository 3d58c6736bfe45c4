"""Connected components of a graph, computed with iterative joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from pairsift.llm.frames import salted_if_many, stored


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``label``.

    The root itself has no row. In each iteration, a node's *parent* is the smallest node it points to. The edge to the
    parent is redirected to the grandparent, and every other edge is redirected to the parents of both endpoints
    (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). Path lengths halve each
    time, the edge count never grows, and edges to the root of a very large component are salted to avoid skew.
    """
    while True:
        parents = edges.groupBy("node").agg(F.min("label").alias("parent"))
        label_parents = parents.select(
            col("node").alias("label"), col("parent").alias("above")
        )
        src = when(col("label") == col("parent"), col("node")).otherwise(col("parent"))
        dst = coalesce("above", "label")
        has_changed = (col("label") != col("parent")) | col("above").isNotNull()
        updated_edges = stored(
            salted_if_many(edges, label_parents, "label", "node")
            .join(parents, "node")
            .groupBy(greatest(src, dst).alias("node"), least(src, dst).alias("label"))
            .agg(F.max(has_changed).alias("moved")),
            "links",
        )
        edges = updated_edges.filter("node != label").drop("moved")
        if not updated_edges.filter("moved").count():
            return edges
