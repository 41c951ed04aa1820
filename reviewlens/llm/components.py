"""Connected components of a link table, as a sequence of joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import saved


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and itself.

    ``larger`` moves the neighbours above the node, otherwise the node and its
    neighbours below it; alternating the two keeps components together and
    flattens them to stars.
    """
    near = _both_ways(links) if larger else links
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = near.join(least, "a")
    if larger:
        kept = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        kept = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return kept.where(F.col("a") != F.col("b")).distinct()


def least_members(links: DataFrame) -> DataFrame:
    """For links (``a`` > ``b``), each linked node ``a`` with the least node ``b`` that it can reach.

    The least nodes themselves are not listed. Every round is written to the
    shared folder, so a lost executor costs one round at most. The number of
    rounds grows with the logarithm of the longest path.
    """
    before = None
    while True:
        links = saved(_towards_least(_towards_least(links, larger=True), larger=False), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            return links
        before = now
