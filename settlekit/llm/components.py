"""Connected components of a graph of links, by joins that pull every node towards its smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from settlekit.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: columns ``node`` and ``root``; a root itself has no row.

    ``links`` holds pairs ``a``, ``b`` of any ordered type, in any direction,
    repeated or not. Each round alternates two steps: every node hands its
    larger neighbours to its smallest one, then its smaller neighbours. Links
    never grow in number, and the rounds needed grow with the logarithm of
    the longest chain. Aggregates are partial before the shuffle and joins on a
    hub's key can be split, so one node may hold a large share of all links.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(least.select("a", "m")).distinct(), "links")
