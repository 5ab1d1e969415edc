"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerfold.llm.tables import kept


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours move
    to its smallest neighbour, then so do its smaller ones. The edges shrink to one
    star for each component, in a number of rounds that grows with the logarithm of
    the graph's size.
    """
    stars = kept(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "edges")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())
        before = state
        lower = kept(stars.groupBy("u").agg(F.min("v").alias("least")), "least-neighbours")
        # Edges hang on their smaller end here; it passes them on to its own smallest neighbour, if it has a smaller one.
        large = stars.join(lower.withColumnRenamed("u", "v"), "v", "left").select("u", F.coalesce("least", "v").alias("v"))
        large = kept(large.union(lower.select("u", "least")).distinct(), "large-stars")
        lower = kept(large.groupBy("u").agg(F.min("v").alias("least")), "least-neighbours")
        small = large.join(lower, "u").where("v != least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        stars = kept(small.union(lower.select("u", "least")).distinct(), "small-stars")
