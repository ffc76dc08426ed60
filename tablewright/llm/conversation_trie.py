"""The prefix trie of conversations: which openings they share, and what sharing would save.

Conversations are put in an order in which those with a common opening are neighbours.  Each pair
of neighbours is an edge as deep as the turns they share.  Taking the edges from the deepest up and
merging what they connect, every merge is a turn after which conversations branch.  Tasks do this
for stretches of the order.  What a stretch can't finish, because its neighbours may share more, it
hands on as merged pieces, which the next round joins across the borders.  The pieces of a stretch
lie at different depths, so there are at most about as many as the square root of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranks import rank_within
from .storage import release, stored

#: Turns, or blocks of turns, that one row holds, as a power of two; also stretches that a round joins.
BLOCK_BITS = 5
BLOCK = 1 << BLOCK_BITS
#: Conversation ids that are written into one text before hashing, as a power of two.
ID_BITS = 12

_PIECES = ("closed boolean, rank long, conv_id long, n long, depth long, bytes long, children long, leaves long, saved long, "
           "run long, node string, prev_depth long, next_depth long, next_bytes long, next_node string")


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0).cast("long"), lambda a, b: a + b)


def _blocks(parts: DataFrame) -> DataFrame:
    """(conv_id, block, keys, sizes) from (conv_id, place, key, size): up to ``BLOCK`` neighbours in a row."""
    return (parts.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "key", "size"))).alias("rows"))
            .select("conv_id", "block", F.col("rows.key").alias("keys"), F.col("rows.size").alias("sizes")))


def _ranked(blocks: DataFrame) -> DataFrame:
    """(keys, rank): the distinct ``keys``, numbered from 0 in their order."""
    return rank_within(blocks.select("keys").distinct(), [], ["keys"], "rank")


def _levels(turns: DataFrame, everyone: DataFrame) -> list[DataFrame]:
    """Blocks of turns, blocks of the ranks of these, and so on until a conversation is one row."""
    first = _blocks(rank_within(turns, ["conv_id"], ["known", "turn", "key"], "place"))
    silent = (everyone.join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
              .select("conv_id", F.lit(0).cast("long").alias("block"), *[F.array().cast(first.schema[c].dataType).alias(c) for c in ("keys", "sizes")]))
    levels = [stored(first.unionByName(silent), "turns")]
    while (levels[-1].agg(F.max("block")).first()[0] or 0) > 0:
        parts = levels[-1].join(_ranked(levels[-1]), "keys").select(
            "conv_id", F.col("block").alias("place"), F.col("rank").alias("key"), _total(F.col("sizes")).alias("size"))
        levels.append(stored(_blocks(parts), "turns"))
    return levels


def _edges(sequences: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(rank, next_depth, next_bytes, next_node): what each of ``sequences`` (rank, conv_id) shares with the next.

    The top level tells in which block the two part, the level below in which part of that, and so
    on down to the turn.  ``next_node`` is a digest of the shared opening.
    """
    pairs = (sequences.select("rank", F.col("conv_id").alias("a"))
             .join(sequences.select((F.col("rank") - 1).alias("rank"), F.col("conv_id").alias("b")), "rank")
             .select("rank", "a", "b", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("bytes"), F.lit("").alias("node")))
    for level in reversed(levels):
        ours = level.select(F.col("conv_id").alias("a"), "block", F.col("keys").alias("ours"), "sizes")
        theirs = level.select(F.col("conv_id").alias("b"), "block", F.col("keys").alias("theirs"))
        # The lesser sequence may have ended before this block.
        same = F.zip_with(F.coalesce("ours", F.slice("theirs", 1, 0)), "theirs", lambda x, y: F.coalesce(x == y, F.lit(False)))
        found = (pairs.join(ours, ["a", "block"], "left").join(theirs, ["b", "block"])
                 .withColumn("shared", F.array_position(same, False).cast("int") - 1))
        opening = F.transform(F.slice("ours", 1, F.col("shared")), lambda key: key.cast("string"))
        pairs = found.select(
            "rank", "a", "b", (F.shiftleft("block", BLOCK_BITS) + F.col("shared")).alias("block"),
            F.when(F.col("shared") > 0, F.col("bytes") + _total(F.slice("sizes", 1, F.col("shared")))).otherwise(F.col("bytes")).alias("bytes"),
            F.when(F.col("shared") > 0, F.md5(F.concat_ws(",", "node", opening))).otherwise(F.col("node")).alias("node"))
    return pairs.select("rank", F.col("block").alias("next_depth"), F.col("bytes").alias("next_bytes"), F.col("node").alias("next_node"))


def merge_stretch(pieces: pa.Table) -> pa.Table:
    """Merge neighbouring pieces from the deepest edge up, as far as the stretch allows.

    A piece is a node with all that is merged below it.  An edge waits if one of its sides still
    has a deeper edge beyond the stretch.  Nodes that got a parent, and the root, come out closed.
    """
    pieces = pieces.sort_by("rank")
    rows = pieces.to_pylist()
    root, last, wait = list(range(len(rows))), list(range(len(rows))), [-1] * len(rows)
    wait[0] = rows[0]["prev_depth"]
    wait[-1] = max(wait[-1], rows[-1]["next_depth"])
    edges = [(r["next_depth"], r["next_bytes"], r["next_node"]) for r in rows]
    closed = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    def close(piece: dict, depth: int, node: str | None) -> None:
        piece.update(closed=True, next_depth=depth, next_node=node, leaves=piece["leaves"] if piece["children"] else 1)
        closed.append(piece)

    for i in np.argsort([-depth for depth, _, _ in edges[:-1]], kind="stable").tolist():
        depth, size, node = edges[i]
        a, b = find(i), find(i + 1)
        if max(wait[a], wait[b]) > depth:
            wait[a], wait[b] = max(wait[a], depth), max(wait[b], depth)
            continue
        merged = dict(rows[a], depth=depth, bytes=size, node=node, children=0, leaves=0, saved=0, run=None, n=0)
        for piece in (rows[a], rows[b]):
            merged["n"] += piece["n"]
            merged["conv_id"] = min(merged["conv_id"], piece["conv_id"])
            if piece["depth"] > depth:
                close(piece, depth, node)
                merged["children"] += 1
                merged["saved"] += (piece["n"] - 1) * (piece["bytes"] - size)
            else:  # another part of the same node
                merged["children"] += piece["children"]
                merged["run"] = piece["run"] if merged["run"] is None else merged["run"]
            merged["leaves"] += piece["leaves"]
            merged["saved"] += piece["saved"]
        rows[a], root[b], last[a], wait[a] = merged, a, last[b], max(wait[a], wait[b])
    left = [i for i in range(len(rows)) if root[i] == i]
    for i in left:
        depth, size, node = edges[last[i]]
        rows[i].update(prev_depth=edges[i - 1][0] if i else rows[0]["prev_depth"], next_depth=depth, next_bytes=size, next_node=node)
    if len(left) == 1 and rows[0]["prev_depth"] == rows[0]["next_depth"] == -1:
        close(rows[0], -1, None)
        left = []
    return pa.Table.from_pylist([*closed, *[rows[i] for i in left]], pieces.schema)


def _compact(pieces: DataFrame, last_rank: int, stretch_bits: int) -> tuple[DataFrame, list[DataFrame]]:
    """All closed nodes of the trie, and the tables that hold them."""
    rounds = []
    while True:
        stretch = F.shiftright("rank", stretch_bits)
        rounds.append(stored(pieces.groupBy(stretch).applyInArrow(merge_stretch, _PIECES), "trie"))
        if last_rank >> stretch_bits == 0:
            break
        pieces, stretch_bits = rounds[-1].where("not closed"), stretch_bits + BLOCK_BITS
    nodes = rounds[0].where("closed")
    for more in rounds[1:]:
        nodes = nodes.unionByName(more.where("closed"))
    return nodes, rounds


def _end_digests(members: DataFrame) -> DataFrame:
    """(run, ends_sha256): for equal conversations (rank, conv_id), the digest of their ids, joined by commas.

    Ids are written out in parallel; only the hash itself, which is sequential, reads a group in one task.
    """
    texts = (rank_within(members, ["rank"], ["conv_id"], "seat")
             .groupBy("rank", F.shiftright("seat", ID_BITS).alias("part"))
             .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, state = None, None
        for batch in batches:
            done = []
            for rank, ids in zip(batch["rank"].to_pylist(), batch["ids"].to_pylist()):
                if rank == run:
                    state.update(b",")
                else:
                    if state:
                        done.append((run, state.hexdigest()))
                    run, state = rank, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([r for r, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["run", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_pydict({"run": [run], "ends_sha256": [state.hexdigest()]})

    n = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (texts.repartition(n, "rank").sortWithinPartitions("rank", "part").select("rank", "ids")
            .mapInArrow(digests, "run long, ends_sha256 string"))


def _sizes_before(levels: list[DataFrame]) -> DataFrame:
    """(conv_id, block, sizes, before): the blocks of turns with the bytes of all turns before them."""
    found = levels[-1].select("conv_id", "block", "sizes", F.lit(0).cast("long").alias("before"))
    for level in reversed(levels[:-1]):
        before = found.select("conv_id", "block", "before", "sizes", F.posexplode("sizes").alias("i", "_")).select(
            "conv_id", (F.shiftleft("block", BLOCK_BITS) + F.col("i")).alias("block"),
            (F.col("before") + _total(F.slice("sizes", 1, F.col("i")))).alias("before"))
        found = level.select("conv_id", "block", "sizes").join(before, ["conv_id", "block"])
    return found


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch_bits: int = 12) -> DataFrame:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text), one row for each node.

    A node of depth d stands for a distinct sequence of d first turns; the root, of depth 0, for
    none.  Its members are the conversations that begin so.  Returns conv_id (its smallest member),
    depth, parent_conv_id, n_convs (members), n_children, n_leaves (nodes without children at or
    below it), saved_tokens (the bytes that would be stored once instead of for each member, at and
    below it) and ends_sha256 (digest of the ids of members with just d turns, ascending, joined by
    commas).

    Turns follow their number, NULL first, then a digest of what is said.  A NULL role or text is
    empty, and repeated rows are turns of their own.  Rows without conv_id are left out.
    ``conversations`` (conv_id) may name some without turns, which are members of the root only.
    Further columns are ignored, and empty tables give no rows.  ``stretch_bits`` is how many
    neighbours a task merges at first, as a power of two.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").isNotNull().alias("known"), "turn",
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("key"), F.octet_length(text).cast("long").alias("size"))
    everyone = said.select("conv_id") if conversations is None else conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))
    levels = _levels(said, everyone.distinct())

    members = stored(levels[-1].join(_ranked(levels[-1]), "keys").select("rank", "conv_id"), "members")
    sequences = stored(members.groupBy("rank").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n")), "sequences")
    edges = stored(_edges(sequences, levels), "edges")
    lengths = levels[0].groupBy("conv_id").agg(F.sum(F.size("sizes")).alias("depth"), F.sum(_total(F.col("sizes"))).alias("bytes"))
    zero = F.lit(0).cast("long")
    pieces = (sequences.join(lengths, "conv_id").join(edges, "rank", "left")
              .join(edges.select((F.col("rank") + 1).alias("rank"), F.col("next_depth").alias("prev_depth")), "rank", "left")
              .select(F.lit(False).alias("closed"), "rank", "conv_id", "n", "depth", "bytes", zero.alias("children"), zero.alias("leaves"),
                      zero.alias("saved"), F.col("rank").alias("run"), F.lit(None).cast("string").alias("node"),
                      F.coalesce("prev_depth", F.lit(-1)).cast("long").alias("prev_depth"),
                      F.coalesce("next_depth", F.lit(-1)).cast("long").alias("next_depth"), "next_bytes", "next_node"))
    nodes, rounds = _compact(pieces, sequences.agg(F.max("rank")).first()[0] or 0, stretch_bits)

    # A closed node stands for itself and for those above it that have no other child, up to its parent.
    parents = nodes.where("node is not null").select(F.col("node").alias("next_node"), F.col("conv_id").alias("parent_conv_id"))
    chains = nodes.join(parents, "next_node", "left").join(_end_digests(members), "run", "left")

    def block(depth: Column) -> Column:
        return F.shiftright(F.greatest(depth, F.lit(1)) - 1, BLOCK_BITS)

    top = F.col("next_depth") + 1
    parts = (chains.withColumn("block", F.explode(F.sequence(block(top), block(F.col("depth")))))
             .join(_sizes_before(levels), ["conv_id", "block"]))
    start = F.shiftleft("block", BLOCK_BITS)
    shown = parts.withColumn("at", F.explode(F.sequence(
        F.greatest(top, F.when(start > 0, start + 1).otherwise(0)), F.least("depth", start + BLOCK))))
    earlier = F.col("before") + _total(F.slice("sizes", 1, (F.greatest(F.col("at") - 1, F.lit(0)) - start).cast("int")))
    ends = F.col("at") == F.col("depth")
    trie = stored(shown.select(
        "conv_id", F.col("at").alias("depth"), F.when(F.col("at") == top, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.when(ends, F.col("children")).otherwise(1).alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("saved") + (F.col("n") - 1) * (F.col("bytes") - earlier)).alias("saved_tokens"),
        F.coalesce(F.when(ends, F.col("ends_sha256")), F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")), "nodes")
    release(*levels, members, sequences, edges, *rounds)
    return trie
