"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockpanel.operators.ranking import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(edges.select("lo", "hi"))
    lowest = both.groupBy("node").agg(F.min("other").alias("low"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(lowest, "node")
        .select(F.col("other").alias("hi"), F.least("low", "node").alias("lo"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = edges.join(lowest, "hi").where(F.col("lo") > F.col("low")).select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return moved.union(lowest.select("hi", F.col("low").alias("lo"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has two columns of one orderable type, taken by position; order
    within a link, repeats, self-links and links with a null do not matter.
    Returns ``node, component`` for every id with a link to another id.

    Alternates two steps that replace links by links to smaller ids until
    every node hangs directly on the smallest id of its component. The number
    of links never grows, a hub's links are aggregated before the shuffle and
    split by the skew join, and nothing is gathered on the driver but one
    fingerprint per round.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    before = None
    while True:
        edges = materialize(edges)
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                edges.select("lo", "lo").distinct()
            )
        before = mark
        edges = _small_star(_large_star(edges))
