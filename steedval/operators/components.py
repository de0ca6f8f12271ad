"""Connected components of linked items, as Spark aggregates and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steedval.session import checkpoint_dir


def linked_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``links (a, b)`` but the smallest of each component.

    ``component`` is the smallest node that can be reached.  Each round hangs the larger neighbours of a node on
    its smallest one, then its smaller ones, which at least halves long chains.  Links are aggregated before every
    shuffle and joined by node, so adaptive execution can split a node with very many links.  Rounds are cut with
    ``checkpoint()``, which survives lost executors.
    """
    checkpoint_dir(links.sparkSession)

    def stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = edges.filter("a > b").distinct().checkpoint()
        return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 998_244_353)).first())

    edges, state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("to"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        before = state
        edges, state = stored(small.unionByName(least.select("a", F.col("to").alias("b"))))
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
