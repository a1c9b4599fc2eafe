"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, from links ``a``, ``b``.

    Links are rewired towards the smallest neighbour until every node hangs on its component's
    smallest: first each node's larger neighbours, then its smaller ones and itself. The rounds
    grow with the logarithm of the number of nodes. Returns ``node`` and ``component``.
    """
    least, most = F.least("a", "b"), F.greatest("a", "b")
    links = saved(links.where("a <> b").select(most.alias("a"), least.alias("b")).distinct(), "links")
    before, now = None, fingerprint(links)
    while before != now:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = saved(larger.distinct(), "links")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        links = saved(smaller.where("a <> b").distinct(), "links")
        before, now = now, fingerprint(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def fingerprint(links: DataFrame) -> tuple:
    """A few numbers that differ for different tables of distinct links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
