"""Connected components by alternating stars, with every step a join or an aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presslens.session import checkpoint


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``edges`` has two columns of the same ordered type; direction, repeats and
    loops do not matter. Returns (node, root) for every node that is not its
    own root. Each round links all larger neighbours of a node to its smallest
    neighbour, then all smaller ones; the number of rounds grows with the
    logarithm of the longest chain. Every round is checkpointed.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = checkpoint(
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    )
    state = _state(links)
    while state[0]:
        both = links.union(links.select("root", "node"))
        lowest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        large = (
            both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        ).distinct()
        large = checkpoint(large)
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = checkpoint(small.union(lowest.select("node", F.col("low").alias("root"))).distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links
