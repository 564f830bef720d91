"""Connected components of a graph of any size, as a series of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from newsrelay.session import staged


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node, itself included.

    ``links`` has whole-number columns ``a`` and ``b``; direction, repeats and
    loops do not matter. Alternating star steps hang every node from the
    smallest node it knows, which takes a number of rounds that grows with
    the logarithm of the longest chain. Minima are aggregated before the
    shuffle, so a node with very many links is no burden, and each round is
    written to the shared folder, so a lost executor repeats one round only.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                              .alias("a"), F.col("m").alias("b"))
        edges = staged(small.where("a <> b").distinct(), "links")
