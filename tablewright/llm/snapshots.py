"""Collapse logged snapshots of growing conversations, then render what remains.

Chat logs often hold a conversation once per turn: each snapshot repeats the one before and adds
to it.  A rolling hash names every prefix of every conversation, so a conversation whose whole
hash is a proper prefix of another one is dropped by an anti-join; no texts are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of the conversations in ``turns`` (conv_id, turn, role, text) that no other continues.

    Of equal conversations the smallest conv_id stays.  Repeated rows of a conversation count
    once; turns of the same number follow a fixed order; rows without conv_id are left out.
    """
    said = F.struct(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    rows = (turns.where("conv_id is not null")
            .select("conv_id", "turn", F.xxhash64(F.lit(1), said).alias("one"), F.xxhash64(F.lit(2), said).alias("two")).distinct())
    order = Window.partitionBy("conv_id").orderBy("turn", "one", "two")
    placed = rows.withColumn("n", F.row_number().over(order)).withColumn("last", F.lead("n").over(order).isNull())
    # XOR of hashes that include the place: a hash of the sequence so far that rolls on.
    rolling = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefixes = stored(placed.select("conv_id", "n", "last", *[
        F.bit_xor(F.xxhash64("n", c)).over(rolling).alias(c) for c in ("one", "two")]), "prefixes")
    whole = prefixes.where("last").groupBy("n", "one", "two").agg(F.min("conv_id").alias("conv_id"))
    continued = prefixes.where("not last").select("n", "one", "two").distinct()
    return whole.join(continued, ["n", "one", "two"], "left_anti").select("conv_id", F.col("n").alias("n_turns"))


def render(turns: DataFrame, kept: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text): the kept conversations, each turn under a line with its role.

    A NULL role is written as ``unknown``, a NULL text as an empty one.
    """
    said = F.struct(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    row = F.struct("turn", F.xxhash64(F.lit(1), said).alias("one"), F.xxhash64(F.lit(2), said).alias("two"), F.concat(
        F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"), F.coalesce("text", F.lit("")), F.lit("\n")).alias("line"))
    return (turns.join(kept, "conv_id").select("conv_id", "n_turns", row.alias("row")).distinct()
            .groupBy("conv_id", "n_turns").agg(F.array_sort(F.collect_list("row")).alias("rows"))
            .select("conv_id", "n_turns", F.array_join(F.col("rows.line"), "").alias("text")))


def rendered_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All conversations that are no snapshot of a longer one, as training text."""
    turns = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    return render(turns, maximal_conversations(turns))
