"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactlake.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (``a``, ``b``) to the smallest node it can reach.

    Alternates the large-star and small-star steps: a node's larger (then
    smaller) neighbours are linked to its smallest one, until every component
    is a star around its smallest node.  The number of links never grows, and
    the smallest neighbour is a partially aggregated minimum, so a node with
    very many links is no bottleneck.  Links with a NULL end and links from a
    node to itself are ignored; repeated links count once.

    Returns ``node`` and ``component``, without nodes that have no link.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where(links["a"].isNotNull() & links["b"].isNotNull() & (F.col("a") != F.col("b"))).distinct(), "links")
    while not _stars(edges):
        edges = staged(_small_star(_large_star(edges)), "links")
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def _stars(edges: DataFrame) -> bool:
    """True if no node has two smaller neighbours, or both a smaller and a larger one."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(edges.select("b", F.lit(0), F.lit(1))))
    degrees = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return degrees.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.where("b > a").join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()
