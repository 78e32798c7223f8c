"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinkeep.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two BIGINT columns ``a`` and ``b``; direction, repeats and
    self-links do not matter.  Returns (node, component), one row per node that
    has a link to another node; no links give an empty table.

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to the smallest node around it, then its smaller ones are.  Each
    step keeps at most the links it was given, chains shorten geometrically, and
    only a count and a checksum reach the driver.  A node with very many links
    is one key of a join; both sides of it are stored first, which lets adaptive
    execution split its rows among tasks.
    """
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = stored(links, "links")
    before = _fingerprint(links)
    while before[0]:
        links = stored(_smaller_neighbours(_larger_neighbours(links)), "links")
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _larger_neighbours(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "smallest")
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _smaller_neighbours(links: DataFrame) -> DataFrame:
    smallest = stored(links.groupBy("a").agg(F.min("b").alias("m")), "smallest")
    return (links.join(smallest, "a")
            .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                    F.col("m").alias("b")).distinct()
            .unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
