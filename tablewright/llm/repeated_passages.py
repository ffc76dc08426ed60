"""Remove passages that repeat anywhere in a corpus, to the byte.

A byte goes when a string of ``length`` bytes covers it that also starts earlier: in a
document with a smaller doc_id, or earlier in the same one.

Sorting every suffix of a large corpus moves many times its size, so only text that can
repeat is looked at closely:

1. Every ``length``-byte window has an anchor, its smallest ``gram``-byte hash.  Equal windows
   have equal anchors at equal places, so neighbouring windows with one anchor form a run
   and only runs whose anchor occurs again can repeat.
2. A run that repeats as a whole is covered wherever it is not the first.
3. Runs that share an anchor but differ, as at the ends of a passage, are compared window by
   window, each distinct run once.

Steps 2 and 3 are grouped minima and joins, which a passage found in a third of all documents
does not bring into one task.  Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import may_contain, membership_bits, release, stored
from .text_arrays import mix, prefix_hash, slices, span_hash

_PLACE_BITS = 24


def _runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int):
    """Anchor hash, run hash, first and last window start of each run of windows."""
    none = np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(data) < length:
        return none
    prefix, place = prefix_hash(data), np.arange(len(data) - gram + 1)
    grams = mix(span_hash(prefix, place, place + gram))
    low = np.uint64((1 << max(_PLACE_BITS, len(data).bit_length())) - 1)
    least, width, cover = (grams & ~low) | place.astype(np.uint64), length - gram + 1, 1
    while cover * 2 <= width:
        least = np.minimum(least[:-cover], least[cover:])
        cover *= 2
    if cover < width:
        least = np.minimum(least[:cover - width], least[width - cover:])
    anchor = (least & low).astype(np.int64)
    # Windows lie within one text: none starts in its last length - 1 bytes.
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
    np.add.at(change, offsets[1:], -1)
    inside = np.cumsum(change[:len(anchor)]) == 0
    breaks = np.append(True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(breaks)
    last = np.append(first[1:], len(anchor)) - 1
    first, last = first[inside[first]], last[inside[first]]
    body = mix(span_hash(prefix, first, last + length) + (last - first).astype(np.uint64))
    return grams[anchor[first]], body, first, last


def _anchors(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """Anchor hashes; a hash that occurs more than once in a slice of texts is given twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                value, n = np.unique(_runs(data, offsets, length, gram)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(value, value[n > 1]).view(np.int64))], ["anchor"])

    return docs.select("text").mapInArrow(run, "anchor long")


def _repeated_runs(docs: DataFrame, length: int, gram: int, bits) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in slices(batch.column(2)):
                anchor, body, first, last = _runs(data, offsets, length, gram)
                hit = may_contain(bits.value, anchor)
                anchor, body, first, last = anchor[hit], body[hit], first[hit], last[hit]
                text = np.searchsorted(offsets, first, "right") - 1
                row = pa.array(lo + text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(body.view(np.int64)), batch.column(0).take(row), batch.column(1).take(row),
                     pa.array((first - offsets[text]).astype(np.int32)), pa.array((last - offsets[text]).astype(np.int32))],
                    ["anchor", "body", "doc_id", "row", "first", "last"])

    return docs.mapInArrow(run, "anchor long, body long, doc_id long, row long, first int, last int")


def _by_text(spans: DataFrame) -> DataFrame:
    """The spans of each text as an array of (first, last)."""
    return stored(spans.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "spans")


def _with_texts(docs: DataFrame, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts with their array of spans, and the texts that have none."""
    bits = docs.sparkSession.sparkContext.broadcast(membership_bits(spans, "row", 23))

    def picked(inside: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hit = may_contain(bits.value, batch.column(1).to_numpy().view(np.uint64)) == inside
                yield batch.filter(pa.array(hit))
        return docs.mapInArrow(run, docs.schema)

    return picked(True).join(spans, "row", "left").select("doc_id", "row", "text", "spans"), picked(False)


def _span_arrays(column: pa.ListArray, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, first and last of all spans of rows lo to hi."""
    column = column.slice(lo, hi - lo)
    n = column.value_lengths().fill_null(0).to_numpy()
    values = column.flatten()
    return np.repeat(np.arange(hi - lo), n), values.field("first").to_numpy(), values.field("last").to_numpy()


def _windows(texts: DataFrame, length: int, bits=None) -> DataFrame:
    """The windows that start within a span of their text.

    Without ``bits`` only their hashes, twice if repeated in a slice of texts; with them, the
    place of each window whose hash they may contain.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column(2)):
                text, first, last = _span_arrays(batch.column(3), lo, hi)
                n = last - first + 1
                start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                text = np.repeat(text, n)
                at = start + offsets[text]
                value = mix(span_hash(prefix_hash(data), at, at + length))
                if bits is None:
                    value, n = np.unique(value, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.append(value, value[n > 1]).view(np.int64))], ["window"])
                    continue
                hit = may_contain(bits.value, value)
                row = pa.array(lo + text[hit])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value[hit].view(np.int64)), batch.column(0).take(row), batch.column(1).take(row), pa.array(start[hit].astype(np.int32))],
                    ["window", "doc_id", "row", "first"])

    return texts.mapInArrow(run, "window long" if bits is None else "window long, doc_id long, row long, first int")


def _cut(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column(2)):
                text, first, last = _span_arrays(batch.column(3), lo, hi)
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, first + offsets[text], 1)
                np.add.at(change, last + offsets[text] + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                opens = gone & ~np.append(False, gone[:-1])
                inner = offsets[:-1][offsets[:-1] < len(data)]
                opens[inner] = gone[inner]
                count = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
                removed = count(gone)
                sizes = np.append(0, np.cumsum(np.diff(offsets) - removed)).astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), hi - lo, [None, pa.py_buffer(sizes), pa.py_buffer(data[~gone].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(np.diff(offsets)), pa.array(removed), pa.array(count(opens)), kept],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeats(docs: DataFrame, length: int = 100, gram: int | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs`` (doc_id, text, ...).

    ``kept`` holds the UTF-8 bytes that stay, ``n_spans`` counts the removed stretches.  Strings
    are judged on the input, not on what is left.  NULL text is empty; texts shorter than
    ``length`` stay whole; rows equal in doc_id and text count as one document and get the
    same result; a NULL doc_id comes before all others; other columns are ignored.
    """
    spark, gram = docs.sparkSession, gram or max(1, length // 2)
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    repeated = stored(_anchors(docs, length, gram).groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                      .select("anchor"), "anchors")
    bits = spark.sparkContext.broadcast(membership_bits(repeated, "anchor"))
    runs = stored(_repeated_runs(docs, length, gram, bits), "runs")
    release(repeated)
    place = F.struct("doc_id", "row", "first")

    bodies = stored(runs.groupBy("anchor", "body").agg(F.min(F.struct("doc_id", "row", "first", "last")).alias("at"),
                                                       F.count(F.lit(1)).alias("n")), "bodies")
    copies = (runs.drop("anchor").join(bodies.where("n > 1").select("body", F.struct("at.doc_id", "at.row", "at.first").alias("low")), "body")
              .where(place > F.col("low")).select("row", "first", "last"))

    differing = bodies.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    edges = _by_text(bodies.join(differing, "anchor").select("at.row", "at.first", "at.last"))
    texts = stored(_with_texts(docs, edges)[0].where("spans is not null").dropDuplicates(["row"]), "edge-texts")
    again = stored(_windows(texts, length).groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window"), "windows")
    bits = spark.sparkContext.broadcast(membership_bits(again, "window"))
    windows = stored(_windows(texts, length, bits), "repeated-windows")
    release(edges, texts, again)
    earliest = windows.groupBy("window").agg(F.min(place).alias("low"))
    single = (windows.join(earliest, "window").where(place > F.col("low"))
              .select("row", "first", F.col("first").alias("last")))

    spans = _by_text(copies.unionByName(single))
    release(runs, bodies, windows)
    changed, whole = _with_texts(docs, spans)
    size = F.octet_length("text").cast("long")
    return _cut(changed, length).unionByName(
        whole.select("doc_id", size.alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                     F.lit(0).cast("long").alias("n_spans"), F.encode("text", "UTF-8").alias("kept")))


def passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings seen earlier, as a SHA-256."""
    return (without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), 100)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
