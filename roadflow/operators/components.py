"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node and the smallest node reachable from it.

    ``links`` has the columns ``src`` and ``dst`` of any ordered type; the
    direction of a link doesn't matter, and a link from a node to itself
    only names the node. Returns ``node`` and ``component``.

    Every node points at a parent in its component, at first itself. Each
    round hooks a node and its parent below the smallest grandparent among
    the node's neighbours and then shortens the path to the root, so a chain
    of n nodes takes on the order of log n rounds. Rounds go on until none
    changes a pointer. A round is joins and ``min`` aggregations only: no
    task gathers the neighbours of a node, and ends of lineage are written to
    the shared checkpoint folder.
    """
    links = checkpointed(links.where("src is not null and dst is not null")
                         .select("src", "dst")
                         .union(links.select(F.col("dst"), F.col("src")))
                         .where("src is not null and dst is not null").distinct())
    tree = links.groupBy(F.col("src").alias("node")).agg(
        F.least(F.col("node"), F.min("dst")).alias("parent"))
    tree = checkpointed(_with_grandparents(tree).withColumn("changed", F.lit(True)))
    while not tree.where("changed").isEmpty():
        offers = (links.join(tree.select(F.col("node").alias("dst"), "grand"), "dst")
                  .groupBy(F.col("src").alias("node")).agg(F.min("grand").alias("offer")))
        offered = tree.drop("changed").join(offers, "node")
        hooks = offered.groupBy(F.col("parent").alias("node")).agg(F.min("offer").alias("hook"))
        moved = (offered.join(hooks, "node", "left")
                 .select("node", F.col("grand").alias("before"), F.col("parent").alias("old_parent"),
                         F.least("parent", "grand", "offer", "hook").alias("parent")))
        tree = checkpointed(_with_grandparents(moved).select(
            "node", "parent", "grand",
            ((F.col("grand") != F.col("before")) | (F.col("parent") != F.col("old_parent"))).alias("changed")))
    return tree.select("node", F.col("grand").alias("component"))


def _with_grandparents(tree: DataFrame) -> DataFrame:
    parents = tree.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
    return tree.join(parents, "parent")
