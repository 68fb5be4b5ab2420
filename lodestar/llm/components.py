"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the edges ``(a, b)`` with the smallest node it can reach.

    Returns ``node`` and ``label``; nodes without edges are not listed. In each
    round every node points all its neighbours, and itself, at the smallest of
    them. Paths thus shrink to stars in a number of rounds that grows with the
    logarithm of the longest path. Each round is a stored table.
    """
    links = stored(_both_ways(edges).distinct(), "links")
    state = _digest(links)
    while True:
        smallest = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        around = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pointed = around.union(smallest.select("a", "least")).where("a != b")
        links, before = stored(_both_ways(pointed).distinct(), "links"), state
        state = _digest(links)
        if state == before:
            return smallest.select(F.col("a").alias("node"), F.col("least").alias("label"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
