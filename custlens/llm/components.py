"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.context import cut_lineage, one_row

LINKS_PER_TASK = 50_000


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest node that each linked node can reach.

    Alternates "large star" and "small star" steps: every node hands its
    neighbours the smallest node it knows, until each component is a star
    around its smallest node. Each step is a grouped minimum and a join, so
    a hub with many links is combined before the shuffle and split by skew
    handling; the number of steps grows with the logarithm of the longest
    path. Nodes may be of any type that Spark can order.

    Links with a null end and links of a node to itself say nothing and are
    ignored. Returns ``node`` and ``component``; nodes without links to
    others are absent.
    """
    edges = cut_lineage(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    seen = None
    while True:
        state = one_row(edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("edges")))
        if state["n"] == 0 or state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        # Few links need few tasks, and links never become more.
        tasks = 1 + state["n"] // LINKS_PER_TASK
        closer = _large_star(edges.coalesce(tasks)).coalesce(tasks)
        edges = cut_lineage(_small_star(closer).distinct().coalesce(tasks))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    others = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(smallest.withColumnRenamed("m", "v"))
