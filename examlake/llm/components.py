"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.storage import stored


def _to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Move edges (a, b), a > b, onto the smallest neighbour of one of their ends.

    Upwards, every node hands its larger neighbours to the smallest node it
    knows; otherwise its smaller ones. Either keeps the components as they are.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upwards else edges
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.join(lowest, "a")
    if upwards:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Rounds alternate between both moves until every edge leads to the smallest
    node of its component; their number grows with the logarithm of its size.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().transform(stored)
    before = None
    while True:
        edges = _to_smallest(_to_smallest(edges, upwards=True), upwards=False).transform(stored)
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
