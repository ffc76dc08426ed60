"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import release, stored


def _stars(links: DataFrame, upward: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them.

    ``upward`` looks at both directions of a link and moves the larger neighbours; else
    only smaller neighbours count, and the node itself moves too.
    """
    pairs = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward else links
    least = pairs.groupBy("a").agg(F.min("b").alias("root"))
    joined = pairs.join(least, "a").withColumn("root", F.least("root", "a"))
    if upward:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = (joined.select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .unionByName(least.select("a", F.col("root").alias("b"))))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); component is its smallest node.

    Each round is a grouped minimum and a join, so a node with very many links spreads
    over tasks; the number of rounds grows with the logarithm of the longest path.
    """
    state = stored(links.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    digest = None
    while True:
        last, state = state, stored(_stars(_stars(state, upward=True), upward=False), "links")
        release(last)
        seen = state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == digest:
            break
        digest = seen
    roots = state.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
