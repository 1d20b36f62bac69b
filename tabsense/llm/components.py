"""Connected components of a graph given by its edges, as a series of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared checkpoint folder, so lost executors cost nothing."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (``a``, ``b``) of longs: (``node``, ``root``) with the smallest node of each component.

    Nodes without an edge to another node are not listed. Two steps alternate:
    every node links its larger neighbours to its smallest one, then its
    smaller neighbours. When nothing changes, each component is a star around
    its smallest node. Loops, null ends and repeated edges change nothing.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(smallest, "a").select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
        edges = saved(smaller.select("e.*").where("a <> b").distinct())
