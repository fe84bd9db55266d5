"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connect(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the smallest node names it.

    In each round a node takes the smallest name among its own and its neighbours', and then
    the name that its name has taken, so long chains shrink by half.  Names are combined
    before they are shuffled, and every round ends in a checkpoint.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.where("a <> b").distinct().checkpoint()
    names = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    names = names.select("node", F.least("node", "component").alias("component")).checkpoint()
    while True:
        near = both.join(names, both.b == names.node).groupBy("a").agg(
            F.min("component").alias("near")
        )
        nearer = names.join(near, names.node == near.a).select(
            "node", "component", F.least("component", "near").alias("next")
        )
        jump = names.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = (
            nearer.join(jump, "next", "left")
            .select("node", "component", F.coalesce("further", "next").alias("next"))
            .checkpoint()
        )
        changed = moved.where("component <> next").limit(1).count()
        names = moved.select("node", F.col("next").alias("component"))
        if not changed:
            return names
