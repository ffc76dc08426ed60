"""Pack token sequences into as few fixed-length sequences as possible.

How the pieces fit depends only on how many there are of each length, so the packing is
planned on that histogram, at most ``capacity`` numbers whatever the corpus size:

1. A knapsack dynamic programme prices configurations (multisets of lengths that fit together).
   Prices follow multiplicative weights: lengths that lag behind in being covered cost more.
   One table of the programme gives, for every length, the dearest configuration that holds it,
   so each step advances the linear programme for all lengths.  Steps take whole numbers of
   copies, which rounds it, and only configurations that leave next to no room.
2. The few pieces that fill no sequence together go where they fit best, in order of length.

Spark then numbers the pieces of each length, and a number leads to a sequence and a place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranks import rank_within
from .storage import stored
from .tokens import default_folder, encode


def pieces(docs: DataFrame, folder: str, capacity: int, separator: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each text's ids and a separator, cut where too long.

    All pieces but the first are full, so a document leaves at most one short piece.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encode(folder, text.as_py() or ""), separator).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    owner.append(i)
                    rows.append((k, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _fillings(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> list[int]:
    """For each size of a gap, one length (its place in ``lengths``) of the dearest filling; -1 if none fits."""
    best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(lengths[0], capacity + 1):
        value = best[room - lengths[:fitting[room]]] + prices[:fitting[room]]
        pick[room] = value.argmax()
        best[room] = value[pick[room]]
    return pick.tolist()


def configurations(histogram: dict[int, int], capacity: int, rate: float = 0.2, waste: float = 0.001) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences) covering ``histogram`` exactly.

    Configurations may leave the share ``waste`` of a sequence empty, and more once there are no
    fuller ones.
    """
    lengths = np.array(sorted(histogram))
    wanted = np.array([histogram[x] for x in lengths], np.int64)
    left, groups = wanted.copy(), {}

    def add(group: tuple[int, ...], n: int) -> None:
        if n:
            groups[group] = groups.get(group, 0) + n

    full = lengths == capacity
    for n in left[full]:
        add((capacity,), int(n))
    left[full] = 0
    spare = int(waste * capacity)
    while left.any():
        live = np.flatnonzero(left)
        own, lag = lengths[live], left[live] / wanted[live]
        filling = _fillings(own, own * np.exp(rate * (lag - lag.max()) * own / capacity), capacity)
        sizes, rest, taken = own.tolist(), left[live].tolist(), False
        for longest in reversed(range(len(sizes))):
            counts, gap = {longest: 1}, capacity - sizes[longest]
            while filling[gap] >= 0:
                i = filling[gap]
                counts[i] = counts.get(i, 0) + 1
                gap -= sizes[i]
            copies = min(rest[i] // n for i, n in counts.items())
            if copies and gap <= spare:
                copies, taken = -(-copies // 2), True  # half of them, as prices change
                for i, n in counts.items():
                    rest[i] -= n * copies
                add(tuple(sorted(sizes[i] for i, n in counts.items() for _ in range(n))), copies)
        left[live] = rest
        if not taken:
            if left.sum() <= 2 * len(live) or spare >= capacity:
                break
            spare = 2 * spare + 1

    room = {}  # free space: groups of sequences that have it
    for group in groups:
        room.setdefault(capacity - sum(group), []).append(group)
    for i in np.flatnonzero(left)[::-1]:
        length, n = int(lengths[i]), int(left[i])
        while n:
            gap = min((g for g, held in room.items() if g >= length and held), default=None)
            if gap is None:
                each = capacity // length
                for size, many in ((each, n // each), (n % each, 1)):
                    if size and many:
                        group = (length,) * size
                        add(group, many)
                        room.setdefault(capacity - length * size, []).append(group)
                break
            group = room[gap].pop()
            moved = min(n, groups.get(group, 0))
            if not moved:
                continue
            groups[group] -= moved
            if groups[group]:
                room[gap].append(group)
            joined = tuple(sorted((*group, length)))
            add(joined, moved)
            room.setdefault(gap - length, []).append(joined)
            n -= moved
    return [(group, n) for group, n in groups.items() if n]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): ranks on from the first go to sequences on from it."""
    used, rows, sequence = {}, [], 0
    for group, n in plan:
        offset = 0
        for length in group:
            rows.append((length, used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + n
            offset += length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, folder: str, capacity: int = 2048) -> DataFrame:
    """The pieces of each row of ``docs`` (doc_id, text, ...) with sequence_id and offset.

    Offsets in a sequence have no gaps.  NULL and empty texts are one separator; equal
    rows are packed each; an empty table gives an empty result; other columns are ignored.
    """
    found = stored(pieces(docs, folder, capacity), "pieces")
    counted = found.groupBy("length").count().collect()  # at most ``capacity`` rows
    table = _places(configurations({r["length"]: r["count"] for r in counted}, capacity))
    places = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_at, rank_at, sequence_at, offset_at = places.value.T
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.searchsorted((length_at << 48) + rank_at, (length << 48) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence_at[at] + rank - rank_at[at]), pa.array(offset_at[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    return rank_within(found, ["length"], ["doc_id", "piece"]).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_folder(), 2048)
