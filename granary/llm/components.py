"""Connected components of a link table, by alternating star contractions.

Each pass points every node's larger neighbours at its smallest neighbour, then does the
same among the smaller ones. The links end as stars around each component's smallest node
after a number of passes that grows with the logarithm of the longest chain. A hub with
very many links is combined before each shuffle and never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.tables import kept


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours at the smallest node around ``a``: the larger ones, or the others and ``a``."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    smallest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = around.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smallest.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one orderable type; null ends and links of a node to itself
    say nothing and are dropped, repeated links count once. Returns ``node`` and
    ``component``, one row for each node that has a link.
    """
    a, b = links.columns
    ends = F.least(a, b), F.greatest(a, b)
    links = kept(links.where(F.col(a) != F.col(b)).select(ends[1].alias("a"), ends[0].alias("b")).distinct(), "links")
    state = None
    while True:
        links = kept(_star(_star(links, larger=True), larger=False), "links")
        was, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == was:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
