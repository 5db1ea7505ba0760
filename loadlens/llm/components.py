"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.sinks.store import write_snapshot


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them and the node itself.

    With ``both_ways`` only larger neighbours move (large star), else only smaller ones and the
    node itself (small star). Either keeps the components and brings nodes closer to their minimum.
    """
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if both_ways:
        around = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = around.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        least = down.groupBy("a").agg(F.min("b").alias("low"))
        moved = (down.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (columns ``a`` and ``b``, BIGINT) to its component's least node.

    Returns (node, root) without the roots themselves. Every step is written to the shared store,
    so a lost executor costs one step at most; rows never leave the cluster, only their count and
    checksum do, to see when nothing changes any more.
    """
    spark, state = edges.sparkSession, None
    while True:
        edges = write_snapshot(spark, _stars(_stars(edges, both_ways=True), both_ways=False), "components")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
