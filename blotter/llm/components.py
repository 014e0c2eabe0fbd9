"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of the edges (``a``, ``b``).

    Alternates two steps: every node links its larger neighbours to its smallest one, then its smaller
    neighbours and itself. Edges shrink to stars within a few turns, also for long paths. Minima are
    combined before each shuffle, so a node of very many edges is no burden. Nodes whose only edge
    is a loop are left out.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("b"))
        small = large.join(least.withColumnRenamed("b", "least"), "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(small.unionByName(least).distinct())
        now = tuple(links.select(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state or not now[0]:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
