"""Connected components of a large graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.staging import stage


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it is connected with) for every node in a link between ``a`` and ``b``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its least neighbour, then its smaller ones. Paths halve in
    length each time. Minima combine before the shuffle, and each round is written
    to the shared folder.
    """
    links = stage(links.select("a", "b").where("a <> b").distinct(), "component-links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(_least_neighbour(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stage(larger.where("a <> b").distinct(), "component-links")
        # Every link now points from a node to a smaller one.
        least = _least_neighbour(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stage(
            smaller.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "component-links"
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
