"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (a, b) the smallest node it is connected to.

    Rounds of large-star and small-star rewiring: every node's neighbours are linked to the
    smallest node nearby until only stars are left, in a number of rounds that grows with the
    logarithm of the node count. A hub's links are summed up before the shuffle and joined
    back, never gathered in one task. Each round is written to the checkpoint folder, so lost
    executors cost one round. Loops, repeated and reversed edges change nothing; edges with a
    null end are ignored. Returns (id, component), without nodes that have no edge.
    """
    now = (edges.dropna(subset=["a", "b"])
           .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .where("a <> b").distinct().checkpoint())
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(low, "a")
        after = (joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(low.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        same = _digest(after) == _digest(now)
        now = after
        if same:
            break
    roots = now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())
