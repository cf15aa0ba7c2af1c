"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaprofile.llm.stored import stored


def nearest_root(links: DataFrame) -> DataFrame:
    """Per node ``a`` the smallest node among itself and its neighbours ``b``."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b).

    The component is its smallest node. Each round ties every node's larger
    neighbours, then its smaller ones, to the smallest of them, until every
    component is a star. A round is written out, so a lost executor costs at most
    that round, and a node with many links is summed up before its rows meet.
    """
    links = links.select("a", "b").where("a != b").distinct()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(nearest_root(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b"))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        roots = nearest_root(down)
        smaller = (down.join(roots, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                   .union(roots.select("a", F.col("root").alias("b"))))
        links = stored(smaller.where("a != b").distinct(), "component-links")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if seen == state:
            break
        state = seen
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b")).distinct()
