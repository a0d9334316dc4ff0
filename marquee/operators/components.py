"""Connected components of any graph of links, in few rounds whatever its shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import drop_stored, stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of the links (columns a, b), the smallest node it can reach.

    Returns node, component. Each round gives every node the neighbour (or itself) that
    comes first in a fixed random order and merges the nodes that chose the same one.
    A random order makes even a long chain shrink by a constant factor a round, so rounds
    grow with the logarithm of the longest path. A round's tables are written to the
    shared folder, so a join with a very common node reads two plain shuffles, which
    adaptive execution splits.
    """
    pairs = links.select("a", "b").where("a <> b")
    pairs = stored(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    nodes = None
    while not pairs.isEmpty():
        order = F.struct(F.xxhash64("a").alias("order"), F.col("a").alias("node"))
        beside = F.struct(F.xxhash64("b").alias("order"), F.col("b").alias("node"))
        chosen = stored(
            pairs.groupBy("a").agg(F.min(beside).alias("first")).select(
                F.col("a").alias("node"), F.least("first", order)["node"].alias("merged")
            ),
            "merged-nodes",
        )
        if nodes is None:
            nodes = chosen
        else:
            before = nodes
            later = chosen.select(F.col("node").alias("merged"), F.col("merged").alias("next"))
            nodes = nodes.join(later, "merged", "left").select("node", F.coalesce("next", "merged").alias("merged"))
            nodes = stored(nodes, "merged-so-far")
            drop_stored(before)
        to_a = chosen.select(F.col("node").alias("a"), F.col("merged").alias("new_a"))
        to_b = chosen.select(F.col("node").alias("b"), F.col("merged").alias("new_b"))
        moved = pairs.join(to_a, "a").join(to_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        fewer = stored(moved.where("a <> b").distinct(), "links")
        drop_stored(pairs, *([] if nodes is chosen else [chosen]))
        pairs = fewer
    drop_stored(pairs)
    if nodes is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component")).where("false")
    smallest = stored(nodes.groupBy("merged").agg(F.min("node").alias("component")), "components")
    return nodes.join(smallest, "merged").select("node", "component")
