"""Connected components of a distributed graph, as DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabar.session import materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from every node that has a link: ``(node, component)``.

    ``edges`` holds one row per undirected link; repeated links, links of a node
    to itself and links with a null end are allowed and change nothing.

    Alternates two steps until nothing moves. In the first, each node hands its
    larger neighbours to the smallest node it knows; in the second, it does the
    same with its smaller neighbours. The number of links never grows, so a node
    with very many neighbours costs one row for each of them, and no
    neighbourhood is ever gathered in one place. Every step is written to shared
    scratch space.
    """
    links = (edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low"))).distinct())
    links, seen = materialize(links, "links"), None
    while (now := _checksum(links)) != seen:
        seen = now
        links = materialize(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
    return (links.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(links.select("low", "low").distinct()))


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each node to the smallest node it knows."""
    near = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if larger:
        near = near.union(links.select("low", "high"))
    smallest = near.groupBy("node").agg(F.min("other").alias("smallest"))
    near = near.join(smallest, "node")
    if larger:
        moved = (near.filter(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("high"), F.least("node", "smallest").alias("low")))
    else:
        moved = (near.select(F.col("other").alias("high"), F.col("smallest").alias("low"))
                 .union(smallest.select("node", "smallest")))
    return moved.filter(F.col("high") != F.col("low")).distinct()
