"""Near-duplicate documents: an exact Jaccard join of word shingles through parity sketches.

A sketch flips one bit per shingle, so two sketches differ in at most as many bits as
the sets differ in shingles.  Sets with Jaccard similarity ``t`` or more differ in at most
``(1 - t) / (1 + t) * (|A| + |B|)`` shingles; cut into more blocks than that, their
sketches share a block exactly (pigeonhole).  Documents therefore join on (size band,
block, odd bits of the block), and the candidates are verified on their texts.

* A sketch is sparse (a block has 2**32 bits), so a block is kept as the XOR of a 64-bit
  code for each flipped bit: flipping a bit twice cancels, as parity does.
* Empty blocks say nothing.  Each sketch has ``slack`` spare blocks, so a document with at
  most that many empty blocks need not emit them and still shares a filled one.
* Equal sets collapse into one node first.  In a group of near copies each node is compared
  with the centre of each shared block; only nodes that are then still in different
  components are compared directly, if the shingles they share with anyone could make them
  similar enough.  Texts are read only for pairs whose dense sketches differ in few enough bits.  Every link between components is found.

Nodes are 64-bit fingerprints of shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .storage import may_contain, membership_bits, release, stored, texts_of
from .text_arrays import mix, shingles, slices

_BAND_RATIO = 1.2
_SKETCH_WORDS = 16
_SKETCH = [f"bits_{i}" for i in range(_SKETCH_WORDS)]


class _Bands:
    """Size bands with the number of blocks and spare blocks of each."""

    def __init__(self, percent: int, largest: int):
        lows = [1]
        while lows[-1] <= largest * 100 // percent + 1:
            lows.append(max(lows[-1], int(lows[-1] * _BAND_RATIO)) + 1)
        self.low = np.array(lows)
        high = np.append(self.low[1:] - 1, int(self.low[-1] * _BAND_RATIO))
        differ = (100 - percent) * 2 * high // (100 + percent)
        self.slack = np.where(differ > 0, 2 + differ // 20, 0)
        #: No blocks where only equal sets can be similar enough.
        self.blocks = np.where(differ > 0, differ + 1 + self.slack, 0)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.low, sizes, "right") - 1


def _block_keys(value: np.ndarray, text: np.ndarray, n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of each text's sketch blocks, and their text index."""
    bands = _Bands(percent, int(n.max(initial=1)))
    first, last = bands.of(np.maximum(n, 1)), bands.of(np.maximum(n, 1) * 100 // percent)
    keys, owners = [], []
    for step in range(int((last - first).max(initial=0)) + 1):
        band = np.minimum(first + step, last)
        blocks = np.where((first + step <= last) & (n > 0), bands.blocks[band], 0)
        use = blocks[text] > 0
        v, t = value[use], text[use]
        if not len(v):
            continue
        block = ((v >> np.uint64(32)) * blocks[t].astype(np.uint64)) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (t[1:] != t[:-1])))
        odd_bits = np.bitwise_xor.reduceat(mix(v + np.uint64(0x632BE59BD9B4E019)), starts)
        owner, place = t[starts], block[starts]
        empty = blocks - np.bincount(owner, minlength=len(n))
        for i in np.flatnonzero(empty > np.where(blocks > 0, bands.slack[band], len(value) + 1)):
            gaps = np.setdiff1d(np.arange(blocks[i], dtype=np.uint64), place[owner == i])
            owner, place = np.append(owner, np.full(len(gaps), i)), np.append(place, gaps)
            odd_bits = np.append(odd_bits, np.zeros(len(gaps), np.uint64))
        keys.append(mix(odd_bits ^ mix(place + (band[owner].astype(np.uint64) << np.uint64(32)) + np.uint64(1))))
        owners.append(owner)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def _fingerprints(value: np.ndarray, text: np.ndarray, n: np.ndarray) -> np.ndarray:
    running = np.append(np.uint64(0), np.cumsum(mix(value ^ np.uint64(0xA0761D6478BD642F)), dtype=np.uint64))
    ends = np.cumsum(n)
    return mix(running[ends] - running[ends - n] + n.astype(np.uint64))


def _all_keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                value, text = shingles(data, offsets, size)
                n = np.bincount(text, minlength=len(offsets) - 1)
                # Equal sets give equal keys: a set repeated in the slice counts once.
                _, fresh = np.unique(_fingerprints(value, text, n), return_index=True)
                keys, owner = _block_keys(value, text, n, percent)
                kept = np.zeros(len(n), bool)
                kept[fresh] = True
                yield pa.RecordBatch.from_arrays([pa.array(keys[kept[owner]].view(np.int64))], ["key"])

    return docs.select("text").mapInArrow(run, "key long")


def _dense_sketches(value: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """``_SKETCH_WORDS`` words for each text, with one bit flipped for each shingle."""
    bits = np.zeros((_SKETCH_WORDS, n), np.uint64)
    word = (value >> np.uint64(32)) % np.uint64(_SKETCH_WORDS)
    np.bitwise_xor.at(bits, (word.astype(np.int64), text), np.uint64(1) << (value & np.uint64(63)))
    return bits


def _wide_sketches(value: np.ndarray, text: np.ndarray, n: np.ndarray) -> pa.ListArray:
    """As ``_dense_sketches``, but of a power of two of words, with at least two bits for each shingle."""
    words = _SKETCH_WORDS << np.ceil(np.log2(np.maximum(n * 2 / (64 * _SKETCH_WORDS), 1))).astype(np.int64)
    starts = np.append(0, np.cumsum(words))
    bits = np.zeros(starts[-1], np.uint64)
    word = (value >> np.uint64(32)).astype(np.int64) & (words[text] - 1)
    np.bitwise_xor.at(bits, starts[text] + word, np.uint64(1) << (value & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(bits.view(np.int64)))


def _plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose wide sketches allow a link; only these are worth reading texts for."""
    for x in "ab":
        pairs = pairs.join(sketches.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("wide").alias(f"wide_{x}")), x)

    def halved(bits: str, other: str) -> Column:  # XOR of its halves is the sketch of half the width
        half = (F.size(bits) / 2).cast("int")
        return F.when(F.size(bits) > F.size(other), F.zip_with(F.slice(bits, 1, half), F.slice(bits, half + 1, half), lambda p, q: p.bitwiseXOR(q))).otherwise(F.col(bits))

    for _ in range(1 + int(np.ceil(np.log2(100 / percent)))):  # similar sets are at most so many widths apart
        pairs = pairs.select("a", "b", "n_a", "n_b", halved("wide_a", "wide_b").alias("wide_a"), halved("wide_b", "wide_a").alias("wide_b"))
    distance = F.aggregate(F.zip_with("wide_a", "wide_b", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, more: total + more)
    return pairs.where(distance * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)).select("a", "b")


def _near_enough(percent: int) -> Column:
    """Whether the sketches of two nodes, a and b, differ in few enough bits for their sizes."""
    distance = sum(F.bit_count(F.col(f"{name}_a").bitwiseXOR(F.col(f"{name}_b"))) for name in _SKETCH)
    return distance * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)


def _nodes(docs: DataFrame, size: int, percent: int, bits) -> DataFrame:
    """(doc_id, n_shingles, node, keys, bits_0, ...): the keys are those that ``bits`` may contain."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column(1)):
                value, text = shingles(data, offsets, size)
                n = np.bincount(text, minlength=hi - lo)
                keys, owner = _block_keys(value, text, n, percent)
                hit = may_contain(bits.value, keys)
                keys, owner = keys[hit], owner[hit]
                keys = keys[np.argsort(owner, kind="stable")]
                ends = np.append(0, np.cumsum(np.bincount(owner, minlength=hi - lo))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(n.astype(np.int64)),
                     pa.array(_fingerprints(value, text, n).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64))),
                     _wide_sketches(value, text, n), *(pa.array(b.view(np.int64)) for b in _dense_sketches(value, text, hi - lo))],
                    ["doc_id", "n_shingles", "node", "keys", "wide", *_SKETCH])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, node long, keys array<long>, wide array<long>, " + ", ".join(f"{name} long" for name in _SKETCH))


def _node_texts(docs: DataFrame, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """(node, n, text) for each wanted node, from the first document of the node."""
    owners = stored(nodes.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"),
                                                                   F.first("n_shingles").alias("n")), "owners")
    texts = stored(texts_of(docs, owners).join(owners, "doc_id").dropDuplicates(["node"]).select("node", "n", "text"), "texts")
    release(owners)
    return texts


def _shared_shingles(texts: DataFrame, size: int) -> DataFrame:
    """(node, n, common): how many of a node's shingles another node of ``texts`` has too."""
    def values(known) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                node = batch.column(0).to_numpy()
                for lo, _, data, offsets in slices(batch.column(1)):
                    value, text = shingles(data, offsets, size)
                    if known is not None:
                        hit = may_contain(known.value, value)
                        value, text = value[hit], text[hit]
                    yield pa.RecordBatch.from_arrays([pa.array(node[lo + text]), pa.array(value.view(np.int64))], ["node", "value"])

        return texts.select("node", "text").mapInArrow(run, "node long, value long")

    common = stored(values(None).groupBy("value").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("value"), "common")
    # Most shingles are a node's own; a filter of fixed size keeps them out of the join.
    known = texts.sparkSession.sparkContext.broadcast(membership_bits(common, "value"))
    shared = stored(values(known).join(common, "value").groupBy("node").agg(F.count(F.lit(1)).alias("common"))
                    .join(texts.select("node", "n"), "node"), "shared")
    release(common)
    return shared


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose shingle sets are similar enough."""
    left, right = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column(2)):
                one, at_one = shingles(data, offsets, size)
                rest = [shingles(d, o, size) + (i,) for i, _, d, o in slices(batch.column(3).slice(lo, hi - lo))]
                value = np.concatenate([one, *(x[0] for x in rest)])
                pair = np.concatenate([at_one, *(x[1] + x[2] for x in rest)])
                order = np.lexsort((value, pair))
                value, pair = value[order], pair[order]
                same = (value[1:] == value[:-1]) & (pair[1:] == pair[:-1])
                both = np.bincount(pair[1:][same], minlength=hi - lo)
                either = np.bincount(pair, minlength=hi - lo) - both
                hit = pa.array(100 * both >= percent * either)
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(lo, hi - lo).filter(hit) for i in (0, 1)], ["a", "b"])

    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text, ...).

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` over their sets of distinct
    ``shingle_words``-word shingles; a shorter text is one shingle.  ``component_id`` is the
    smallest doc_id reachable over links.  NULL, empty and blank texts have no shingles and
    link with nothing; repeated rows stay; an empty table gives an empty result; other
    columns are ignored.
    """
    spark = docs.sparkSession
    repeated = stored(_all_keys(docs, shingle_words, percent).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("key"), "repeated-keys")
    bits = spark.sparkContext.broadcast(membership_bits(repeated, "key"))
    with_keys = stored(_nodes(docs, shingle_words, percent, bits), "nodes")
    nodes = stored(with_keys.select("doc_id", "n_shingles", "node"), "nodes")
    sketches = stored(with_keys.select("node", F.col("n_shingles").alias("n"), "wide", *_SKETCH).dropDuplicates(["node"]), "sketches")
    keyed = with_keys.select("node", "n_shingles", F.explode("keys").alias("key")).distinct()
    holders = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    keyed = stored(keyed.join(holders, "key"), "keyed")
    release(repeated, with_keys)

    # Compare each node with the one that shares most blocks: the likely centre of its group.
    weights = keyed.groupBy("node").agg(F.sum("holders").alias("weight"))
    centres = (keyed.join(weights, "node").groupBy("key")
               .agg(F.max(F.struct("weight", "node", "n_shingles")).alias("top"))
               .select("key", F.col("top.node").alias("centre"), F.col("top.n_shingles").alias("n_centre")))
    pairs = (keyed.join(centres, "key").where("node <> centre")
             .where(F.least("n_shingles", "n_centre") * 100 >= F.greatest("n_shingles", "n_centre") * percent)
             .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())
    pairs = stored(_plausible(pairs, sketches, percent), "pairs")
    texts = _node_texts(docs, nodes, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links = stored(_verified(pairs, texts, shingle_words, percent), "links")
    groups = stored(components(links), "groups")
    release(texts)

    # Blocks whose holders are still in different components: compare those directly, the nodes
    # outside a block's largest component with all others, so that a large group of copies is
    # not compared with itself.  A pair has at most the shingles in common that both share with
    # anyone, which rules out most.
    placed = keyed.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("members")).groupBy("key")
             .agg(F.count(F.lit(1)).alias("parts"), F.max(F.struct("members", "component")).alias("largest"))
             .where("parts > 1"))
    placed = stored(placed.join(mixed, "key").select("key", "node", "component",
                                                     (F.col("component") != F.col("largest.component")).alias("outside")), "open-keys")
    release(keyed, groups)
    texts = _node_texts(docs, nodes, placed.select("node").distinct())
    left, before = texts.count(), None
    shares = texts.select("node")
    while before is None or left < 0.9 * before:  # fewer nodes have fewer shingles in common
        shares = (_shared_shingles(texts.join(shares.select("node"), "node"), shingle_words)
                  .where(F.col("common") * 100 >= F.col("n") * percent))
        left, before = shares.count(), left
    placed = placed.join(shares.join(sketches.drop("n", "wide"), "node"), "node")
    one, other = (placed.select("key", *[F.col(c).alias(f"{c}_{x}") for c in placed.columns if c != "key"]) for x in "ab")
    most = F.least("common_a", "common_b")
    rest = stored(one.where("outside_a").join(other, (one["key"] == other["key"]) & (F.col("component_a") != F.col("component_b"))
                           & (~F.col("outside_b") | (F.col("node_a") < F.col("node_b")))
                           & (most * 100 >= (F.col("n_a") + F.col("n_b") - most) * percent)
                           & _near_enough(percent))
                  .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
                  .join(pairs, ["a", "b"], "left_anti"), "rest")
    groups = components(links.unionByName(_verified(_plausible(rest, sketches, percent), texts, shingle_words, percent)))
    release(pairs, links, texts, rest, sketches)
    members = nodes.where("n_shingles > 0").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (members.join(first, "component").select("doc_id", "n_shingles", "component_id")
            .unionByName(nodes.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def document_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters of documents with 85% of their 4-word shingles in common."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), 4, 85)
