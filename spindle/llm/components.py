"""Connected components of links between documents, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.storage import settled


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For each node the least of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's greater neighbours on its least neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        both.join(_least_neighbour(both), F.col("a") == F.col("node")).where("b > a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node, and its lesser neighbours, on the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least.withColumnRenamed("a", "node"), F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a != b").union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) of every node that a link ``a``, ``b`` touches.

    Alternates two steps that hang nodes on lesser ones until every component is a star.  The number of
    rounds grows with the logarithm of the longest chain; each round leaves one row per node at most.
    """
    links = settled(links.select("a", "b").where("a != b").distinct(), "components")
    before = None
    while True:
        links = settled(_small_star(_large_star(links)), "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
