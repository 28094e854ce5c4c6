"""Connected components of a graph given as links, without holding it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanyard.session import materialize


def _toward_lowest(links: DataFrame, only_lower: bool) -> DataFrame:
    """Tie the neighbours of each node ``a`` to the lowest of them and ``a`` itself."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    met = links.join(lowest, "a")
    if only_lower:
        ties = met.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    else:
        ties = met.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return ties.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """One row ``(node, component)`` for every node of ``links(a, b)`` that isn't its component's lowest.

    ``component`` is the lowest node that can be reached.  Rounds alternate between tying
    every node's higher neighbours and its lower ones to the lowest node around, until no link
    changes; then each component is a star around its lowest node.  Each round's links are a
    table in the shared checkpoint folder.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = materialize(_toward_lowest(_toward_lowest(both, False), True), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
