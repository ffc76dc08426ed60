"""Mix sources to target weights by systematic sampling of whole documents.

A source that should give ``c`` copies of each of its documents on average lays them on a
line, ``c`` apart, shifted by one random offset; a document is emitted once for each integer
boundary that its stretch crosses.  Documents lie in order of size, so every stretch of the
line is a fair sample and the words taken come close to the target.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranks import rank_within
from .storage import stored
from .text_arrays import slices, word_counts

_OFFSETS = 16


def _size(text: str) -> Column:
    """Number of words: runs without ASCII white space; 0 for NULL."""
    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.concat_arrays([pa.array([], pa.int64()), *(pa.array(word_counts(data, offsets)) for _, _, data, offsets in slices(column))])

    return count(text)


def _targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """(source, source_size, target): shares by weight, none above its cap.

    What a capped source can't take is shared among the others by weight.  Each pass is one
    aggregate over the sources; only three sums come back.
    """
    totals = rank_within(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), [], ["source"])
    cycle = F.array(*[F.lit(w) for w in weights])
    totals = stored(totals.withColumn("weight", F.get(cycle, (F.col("rank") % len(weights)).cast("int"))), "sources")
    level, capped = 0.0, None
    while True:
        full = F.col("weight") * F.lit(level) >= F.col("source_size") * most_copies
        total, held, free, n = totals.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("source_size")).otherwise(0)),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))), F.count(F.when(full, 1))).first()
        if not free or (capped == n and level):
            break
        level, capped = (total - most_copies * held) / free, n
    target = F.least(F.col("weight") * F.lit(float(level)), (F.col("source_size") * most_copies).cast("double"))
    return totals.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 17) -> DataFrame:
    """(doc_id, size, source_size, target, copies) for each row of ``docs`` (doc_id, text, source, ...).

    ``size`` counts words.  Sources in order of code points, NULL last, weigh ``weights`` in
    turn and share the words of all documents; no source gets more than ``most_copies``
    times its words.  The same rows and seed give the same result under any partitioning.
    NULL and blank texts have size 0; equal rows are interchangeable; an empty table gives
    an empty result; other columns are ignored.
    """
    sizes = stored(docs.select("doc_id", "source", _size("text").alias("size")), "sizes")
    targets = _targets(sizes, weights, most_copies)
    targets = targets.withColumnRenamed("source", "_source")
    ranked = rank_within(sizes, ["source"], ["size", "doc_id"])
    joined = ranked.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    step = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def crossed(offset):
        n = F.floor(offset + (F.col("rank") + 1) * step) - F.floor(offset + F.col("rank") * step)
        return F.least(n, F.lit(most_copies)).cast("long")

    # One very long document can miss the target; of a few offsets, take the closest.
    start = F.pmod(F.xxhash64(F.lit(seed), "_source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    offsets = [(start + i / _OFFSETS) % 1.0 for i in range(_OFFSETS)]
    taken = joined.groupBy("_source").agg(F.first("target").alias("target"), *[
        F.sum(F.col("size") * crossed(u)).alias(f"taken{i}") for i, u in enumerate(offsets)])
    misses = [F.struct(F.abs(F.col(f"taken{i}") - F.col("target")).alias("miss"), u.alias("offset")) for i, u in enumerate(offsets)]
    chosen = taken.select("_source", F.array_min(F.array(*misses))["offset"].alias("offset"))
    targets = stored(targets.join(chosen.withColumnRenamed("_source", "_named"), F.col("_source").eqNullSafe(F.col("_named"))), "offsets")
    return (ranked.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "size", "source_size", "target", crossed(F.col("offset")).alias("copies")))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes from each document."""
    return (mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))
