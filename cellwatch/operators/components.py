"""Connected components of a link table, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwatch.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node and the smallest node it can reach.

    ``links`` has the columns a and b, of any type that can be ordered.  Alternating star operations: every node
    hands its larger neighbours (then its smaller ones) to the smallest node it
    knows, until nothing changes; the number of passes grows with the logarithm
    of the longest chain.  Null ends and self-links are left out.
    """

    def tidy(edges: DataFrame) -> DataFrame:
        return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialize(tidy(links), "components")
    now = state(edges)
    while now[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = tidy(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(least.where("root < a")))
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).union(least)
        edges = materialize(tidy(small), "components")
        before, now = now, state(edges)
        if before == now:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
