"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm.workspace import Workspace


def _hang_on_smallest(edges: DataFrame, upward: bool) -> DataFrame:
    """Links neighbours to the smallest node around: larger ones only (upward), else the node and its smaller ones."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else edges
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    moved = both.join(least, "a")
    if upward:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b").unionByName(
        least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame, work: Workspace, name: str = "components") -> DataFrame:
    """node and root (the smallest node of its component) for every node with a link.

    links: (a, b), of any order and number; links of a node to itself are
    ignored. Sums and joins only, so a node with many links is no heavy group.
    Rounds grow with the logarithm of the longest path.
    """
    edges = work.save(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), f"{name}0")
    seen, turn = None, 0
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen, turn = state, turn + 1
        edges = work.save(_hang_on_smallest(_hang_on_smallest(edges, True), False), f"{name}{turn}")
        work.drop(f"{name}{turn - 1}")
