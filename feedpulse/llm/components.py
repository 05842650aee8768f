"""Connected components of a graph given as a table of links.

Links are rewired star by star (large-star, then small-star) until every node
points at the smallest node of its component.  Each step is a minimum per node
and a join, so no node's neighbours are ever gathered in one place, and the
number of steps grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pull(pairs: DataFrame) -> DataFrame:
    """Each (a, b) with the smallest of a and the partners of a."""
    low = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return pairs.join(low, "a").withColumn("low", F.least("a", "low"))


def _fingerprint(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the bigint links (a, b); component is
    the smallest node reachable.  Null ends and links of a node to itself are
    ignored, repeated links count once; without links the result is empty."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = links.where("a > b").distinct().checkpoint()
    seen = _fingerprint(links)
    while seen[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _pull(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _pull(large.where("a > b").distinct())
        links = (
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a > b")
            .distinct()
            .checkpoint()
        )
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
