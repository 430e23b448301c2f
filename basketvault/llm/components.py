"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketvault.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, for every node in ``links`` (a, b).

    Each round hangs every node under the smallest of its neighbours and their parents, first
    among greater, then among smaller nodes (large-star and small-star), until nothing changes:
    a number of rounds logarithmic in practice. A hub is only ever a join key, which adaptive
    execution splits; its links are never gathered into one row.
    """
    edges = stored(_downward(links.select("a", "b")))
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _downward(large)
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").select("b", "low").union(least.select("a", "low")).toDF("a", "b")
        after = stored(_downward(small))
        # A forest of stars does not change any more: no edge was added and none was taken away.
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            roots = after.select(F.col("b").alias("node")).distinct()
            return after.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
        edges = after


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its greater to its smaller node."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
