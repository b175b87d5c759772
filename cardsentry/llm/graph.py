"""Connected components of an undirected link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.tables import Workspace


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either hangs on one smaller node and bears none, or hangs on none."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")), F.struct(F.col("b").alias("id"), F.lit(0).alias("up")))).alias("e"))
    return ends.groupBy("e.id").agg(F.sum("e.up").alias("up"), F.count("*").alias("n")).where("up > 0 AND n > 1").count() == 0


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(id, component) for every id in ``links(a, b)``; a component is named by its smallest id.

    Each step hangs every node and its larger neighbours on the smallest
    neighbour, so paths shorten by half; two grouped joins a step, and the
    number of links never grows. Ends when every component is a star, which
    one grouped count tells.
    """
    edges = work.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _all_stars(edges):
        # Large star: a node's larger neighbours hang on its smallest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: a node's smaller neighbours, and the node, hang on the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        )
        edges = work.keep(small.select("e.a", "e.b").where("a <> b").distinct())
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
