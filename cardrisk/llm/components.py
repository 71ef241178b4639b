"""Connected components of a link table, as alternating star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.session import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node of its neighbourhood."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    smallest = smallest.select("a", F.least("a", "low").alias("low"))
    return edges.join(smallest, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges(a, b)`` with the smallest node they reach.

    Returns ``node, component`` for every node that has a link to another one.
    Null ends and self links are ignored; an empty table gives an empty one. Each
    pass replaces neighbourhoods by stars around their smallest node, so a hub with
    very many links is only ever pre-aggregated and joined, never gathered.
    """
    links = (edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = stored(links, "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_stars(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        large = stored(large, "links")
        joined = _stars(large)
        small = (joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(joined.select("a", F.col("low").alias("b"))).distinct())
        links = stored(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
