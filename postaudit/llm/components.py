"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postaudit.llm.frames import saved


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Point every neighbour above (or at most at) each node to the smallest of the neighbourhood."""
    if large:
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = ends.join(low, "a")
    if large:
        # One edge for each given edge at most; the other step drops the repeated ones.
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
    out = moved.select("b", "low").unionAll(low.select("a", "low")).toDF("a", "b")
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is the component's smallest node.

    Works on any ordered node type. Null ends and self-loops are ignored, repeated
    edges count once. Each pass keeps at most as many edges as it was given, a hub
    is reduced map-side, and passes are written out, so no component is ever
    gathered in one task. An empty table gives an empty result.
    """
    edges = saved(edges.select("a", "b").where("a <> b"), "components")
    while True:
        edges = saved(_stars(_stars(edges, True), False), "components")
        # Done when every node points to one root, and no root points on.
        ends = edges.select("a", F.lit(1).alias("out")).unionAll(edges.select("b", F.lit(None)).distinct())
        if ends.groupBy("a").agg(F.count("*").alias("n"), F.count("out").alias("out")).where("out > 0 and n > 1").isEmpty():
            break
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )
