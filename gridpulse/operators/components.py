"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Map every node of (high, low) edges to the smallest node it is connected with.

    Nodes may be of any type that can be ordered; ``low`` is the smaller end.
    Each round moves the larger neighbours of every node to its smallest
    neighbour, then the smaller ones likewise, until only stars remain. The
    number of edges never grows, and rounds grow with the logarithm of the
    longest chain.
    """
    state = None
    while True:
        both = edges.select("high", "low").union(edges.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
        moved = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        moved = moved.distinct()
        least = moved.groupBy("high").agg(F.min("low").alias("least"))
        inner = moved.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = cut_lineage(inner.union(least.select("high", "least")).distinct())
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
