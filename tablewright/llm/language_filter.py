"""Language identification with a bit-sliced Bloom filter of n-grams.

Each slot of the filter holds one bit per language.  The bitwise AND of an n-gram's slots
gives at once all languages that contain it.  A text gets, for each language, the number of
its n-grams found there, less those that the filter's fill lets through by chance; the
largest count decides.

An n-gram belongs to the languages that use it at least ``rivalry`` times as often as the
language that uses it most, so that stray foreign passages do not teach a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .storage import stored
from .text_arrays import mix, prefix_hash, slices, span_hash

UNDETERMINED = "und"
_SIZES = (3, 5)  # bytes of UTF-8, with one space at each end of a word
_SLOTS = 1 << 22
_HASHES = 2


@dataclass
class LanguageFilter:
    """The trained filter: ``slots`` has one bit per entry of ``languages``, in rows of up to 64."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray  # of an unknown n-gram to be found, by language


def letters(text: Column) -> Column:
    """Lower-case words of letters with single spaces around them; empty without letters."""
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}]+", " "))
    return F.when(F.length(words) > 0, F.concat(F.lit(" "), words, F.lit(" "))).otherwise("")


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the hash at each byte, and whether it lies within one text."""
    prefix = prefix_hash(data)
    for size in _SIZES:
        start = np.arange(max(0, len(data) - size + 1))
        outside = np.zeros(len(data) + 1, np.int32)
        np.add.at(outside, np.maximum(offsets[:-1], offsets[1:] - size + 1), 1)
        np.add.at(outside, offsets[1:], -1)
        yield mix(span_hash(prefix, start, start + size) + np.uint64(size)), np.cumsum(outside[:len(start)]) == 0


def train(docs: DataFrame, texts_per_language: int = 2000, rivalry: float = 0.3, least_uses: int = 3) -> LanguageFilter:
    """Fit the filter on ``docs`` (text, lang); rows with a NULL are left out.

    The fit reads at most about ``texts_per_language`` distinct texts of each language, chosen by the
    hash of the text, so that copies don't crowd out others.  The filter takes 32 MB for every 64 languages, less for few.
    """
    spark = docs.sparkSession
    docs = docs.where("lang is not null and text is not null").select("text", "lang")
    sizes = (docs.groupBy("lang").agg(F.count(F.lit(1)).alias("count"), F.approx_count_distinct("text").alias("texts"))
             .orderBy(F.desc("count"), "lang").collect())
    languages = [r["lang"] for r in sizes]
    if not languages:
        return LanguageFilter([], np.zeros((0, _SLOTS), np.uint64), np.zeros(0))
    shares = spark.createDataFrame([(r["lang"], i, 1.2 * texts_per_language / r["texts"]) for i, r in enumerate(sizes)],
                                   "lang string, bit int, share double")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    ranked = Window.partitionBy("bit").orderBy(F.xxhash64("text"))
    # Copies merge within each task first, so a text in many rows is not a burden for the window either.
    sample = (docs.join(F.broadcast(shares), "lang").where(draw < F.col("share")).dropDuplicates(["bit", "text"])
              .withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= texts_per_language)
              .select(letters(F.col("text")).alias("text"), "bit"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(1).to_numpy()
            for lo, hi, data, offsets in slices(batch.column(0)):
                bit = np.repeat(bits[lo:hi], np.diff(offsets))
                for value, inside in _grams(data, offsets):
                    for one in np.unique(bit):
                        found, n = np.unique(value[inside & (bit[:len(value)] == one)], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(found.view(np.int64)), pa.array(np.full(len(found), one, np.int32)), pa.array(n)], ["gram", "bit", "n"])

    uses = stored(sample.mapInArrow(count, "gram long, bit int, n long").groupBy("gram", "bit").agg(F.sum("n").alias("n")), "grams")
    rates = uses.join(F.broadcast(uses.groupBy("bit").agg(F.sum("n").alias("total"))), "bit").withColumn("rate", F.col("n") / F.col("total"))
    kept = (rates.join(rates.groupBy("gram").agg(F.max("rate").alias("top")), "gram")
            .where((F.col("rate") >= F.col("top") * rivalry) & (F.col("n") >= least_uses)))
    slot = F.explode(F.array(*[F.shiftright("gram", 22 * i).bitwiseAND(_SLOTS - 1) for i in range(_HASHES)]))
    masks = stored(kept.select(slot.alias("slot"), F.expr("bit div 64").alias("word"), F.expr("shiftleft(1L, bit % 64)").alias("mask"))
                   .groupBy("word", "slot").agg(F.bit_or("mask").alias("mask")), "masks")
    slots = np.zeros((-(-len(languages) // 64), _SLOTS), np.uint64)
    for word, masked in enumerate(slots):
        rows = masks.where(F.col("word") == word).toArrow()  # at most one row per slot
        masked[rows["slot"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
    fill = np.array([np.count_nonzero(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))]) / _SLOTS
    width = next(t for t, n in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64)) if min(64, len(languages)) <= n)
    return LanguageFilter(languages, slots.astype(width), fill ** _HASHES)


def predict(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` with lang_pred, score and known, which replace columns of these names.

    See ``identify`` for what they mean.
    """
    results = ["lang_pred", "score", "known"]
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in results]
    return identify(docs, model).select(*kept, *results)


def identify(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """(row, lang_pred, score, known) for each row of ``docs``, which stays whole as a struct.

    ``known`` is the share of n-grams found in the predicted language, ``score`` its count as
    a share of its own and the runner-up's.  NULL texts and texts without a letter are
    ``und`` with score 0, as is everything if nothing was learned.  Ties go to the more frequent
    language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, known double")
    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for column in columns:
            parts = []
            for lo, hi, data, offsets in slices(column):
                hits, total = np.zeros((len(model.languages), hi - lo)), np.zeros(hi - lo)
                for value, inside in _grams(data, offsets) if model.languages else ():
                    ends = np.minimum(offsets, len(value))
                    total += np.diff(np.append(0, np.cumsum(inside))[ends])
                    for word, slots in enumerate(model.slots):
                        found = slots[value & np.uint64(_SLOTS - 1)]
                        for i in range(1, _HASHES):
                            found &= slots[value >> np.uint64(22 * i) & np.uint64(_SLOTS - 1)]
                        found[~inside] = 0
                        for i, hit in enumerate(hits[64 * word:64 * word + 64]):
                            hit += np.diff(np.append(0, np.cumsum(found >> found.dtype.type(i) & found.dtype.type(1), dtype=np.int64))[ends])
                blank = (np.diff(offsets) == 0) | (len(model.languages) == 0)
                if len(hits):
                    hits = np.maximum(0, hits - total * model.chance[:, None]) / (1 - model.chance[:, None])
                    best = hits.argmax(0)
                    top = hits.max(0)
                    second = np.sort(hits, 0)[-2] if len(hits) > 1 else np.zeros(hi - lo)
                else:
                    best, top, second = np.zeros(hi - lo, int), np.zeros(hi - lo), np.zeros(hi - lo)
                best = np.where(blank, len(model.languages), best)
                score = np.where(blank, 0, top / np.maximum(top + second, 1e-9))
                known = np.where(blank, 0, np.minimum(1, top / np.maximum(total, 1)))
                parts.append(pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(known)],
                                                        ["lang_pred", "score", "known"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("known", pa.float64())]))

    # Only the letters go to Python.  Not deterministic, so that a filter on the result does not run it again.
    return (docs.select(F.struct("*").alias("row"), found.asNondeterministic()(letters(F.col("text"))).alias("found"))
            .select("row", "found.*"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out))
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return predict(texts, model).select("doc_id", "held_out", "lang_pred", "score")
