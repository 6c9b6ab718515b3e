"""Connected components of a link table, entirely as distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type, ``a`` and ``b``; nulls
    and self-links are ignored. Returns ``node`` and ``root``, one row per
    node that has a link and is not itself the root.

    Alternates two rewrites until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones. The number
    of rounds grows with the logarithm of the longest chain, and each round's
    table is checkpointed.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("node"),
                                                      F.least("a", "b").alias("root")).distinct())
    seen = None
    while True:
        both = links.union(links.select("root", "node"))
        nearest = both.groupBy("node").agg(F.min("root").alias("least")).select(
            "node", F.least("node", "least").alias("least"))
        links = (both.join(nearest, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        nearest = links.groupBy("node").agg(F.min("root").alias("least"))
        links = checkpointed(
            links.join(nearest, "node").where("root <> least")
            .select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(nearest.select("node", "least")).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
