"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import store


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps until the edges stand still: each node's larger
    neighbours, then its smaller ones, are linked to the smallest node next to
    it. Paths shorten by about half a round, only a minimum is kept per node,
    and the edge count never grows. An empty edge table gives an empty result.
    """
    links = _tidy(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
    while True:
        large = _relink(links.union(links.select("v", "u")), F.col("v") > F.col("u"))
        small = _relink(large, F.lit(True))
        # a forest of stars stays as it is: compare the edge sets by count and sum of hashes
        if _mark(small) == _mark(links):
            break
        links = small
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v").distinct()
    )


def _tidy(links: DataFrame) -> DataFrame:
    """Each edge once, from its larger node ``u`` to its smaller node ``v``."""
    ends = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    return store(ends.distinct(), "links")


def _relink(links: DataFrame, keep) -> DataFrame:
    """Link neighbours v (where ``keep`` holds) of each u, and u itself, to the least node among all of them."""
    least = store(links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
    moved = links.where(keep).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _tidy(moved.union(least.select("u", F.col("m").alias("v"))))


def _mark(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003), F.sum(F.xxhash64("v", "u") % 998_244_353)).first()
    return tuple(row)
