"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import materialise


def _tidy(links: DataFrame) -> DataFrame:
    """Links with the larger node first, once each, without loops."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _toward_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of each node to the least node among them and it.

    With ``both_ways`` all neighbours count and the larger ones are tied, else
    only the smaller ones do, together with the node.
    """
    seen = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both_ways else links
    least = seen.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    tied = seen.join(least, "a")
    if both_ways:
        return _tidy(tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
    return _tidy(tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is the
    least node that can be reached.

    Each round ties nodes to the least one nearby; the links of a component end
    as a star around its least node after a number of rounds that grows with the
    logarithm of its width.  Nothing but the links' checksum reaches the driver.
    """
    links, before = materialise(_tidy(links), "links"), None
    while True:
        after = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 65521)).first()
        if after == before:
            break
        before = after
        links = materialise(_toward_least(_toward_least(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
