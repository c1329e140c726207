"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Returns ``node, component`` for each node of ``links`` (``a, b`` long), component being its smallest node.

    Every round points each node at its smallest neighbour, follows that
    pointer once more and merges nodes with the same target.  Each round at
    least halves the nodes of a component that still has links.
    """
    links = stored(_between_different(links.select("a", "b")), "links")
    rounds = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("b"))
        parent = stored(nearest.select("a", F.least("a", "b").alias("parent")), "parents")
        grand = parent.select(F.col("a").alias("parent"), F.col("parent").alias("grand"))
        target = stored(parent.join(grand, "parent").select(F.col("a").alias("node"), F.col("grand").alias("target")), "targets")
        rounds.append(target)
        for end in ("a", "b"):
            links = links.withColumnRenamed(end, "node").join(target, "node").drop("node").withColumnRenamed("target", end)
        links = stored(_between_different(links.select("a", "b")), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0].withColumnRenamed("target", "component")
    for target in rounds[1:]:
        moved = target.select(F.col("node").alias("component"), "target")
        found = found.join(moved, "component", "left").select("node", F.coalesce("target", "component").alias("component"))
    return stored(found, "components")


def _between_different(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
