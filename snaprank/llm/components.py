"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaprank.sources.storage import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _closest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every node that has one smaller than itself or not."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    `links` has two columns of comparable ids, in any order, repeated or not; the result has
    one row (node, component) per node that occurs in a link between two different nodes.

    Each pass hangs the larger neighbours of a node, then the smaller ones, on the smallest
    neighbour, until every node hangs directly on the smallest of its component. That takes
    a number of passes logarithmic in the longest chain. A node with very many links is only
    ever aggregated and joined, never gathered in one place. Each pass is written as a table.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = materialize(links.filter("a <> b").distinct(), "links")
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        low = _closest(both).select("a", F.least("a", "low").alias("low"))
        hung = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), "low")
        hung = hung.toDF("a", "b").distinct()
        low = _closest(hung)
        hung = hung.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        hung = hung.union(low).filter("a <> b").distinct()
        links = materialize(hung, "links")
        before, now = now, _state(links)
    roots = links.select("b", F.col("b").alias("component")).distinct()
    return links.union(roots).toDF("node", "component")
