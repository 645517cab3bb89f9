"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefspark.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type. Alternates
    two steps: every node hands its larger neighbours to its smallest one, then
    its smaller neighbours. Each step is one grouped minimum and one join, links
    stay at most as many as before, and a node with many neighbours is split
    like any skewed join key. It ends when every node hangs on its component's
    smallest node. Returns ``node`` and ``component``; unlinked nodes are absent.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    edges = scratch.keep(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links0")
    round_, before = 0, None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(smallest(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = smallest(large)
        small = large.join(low, "a").where("b != low").select(
            F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            low.select("a", F.col("low").alias("b"))).distinct()
        round_ += 1
        name = f"links{round_}"
        edges = scratch.keep(small, name)
        scratch.drop(f"links{round_ - 1}")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                    .first())
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
