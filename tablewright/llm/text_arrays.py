"""Whole columns of text as byte arrays: words, spans and their hashes without a Python loop.

An Arrow string column is one buffer of UTF-8 bytes with offsets.  The functions here
work on slices of whole texts of about ``SLICE_BYTES``, so memory stays bounded whatever
the batch size; only a single text longer than that makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n, SLICE_BYTES) + 1
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = (tables[0], tables[1])
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of whole texts; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        hi = min(hi, len(column))
        yield lo, hi, raw[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; ``span_hash`` reads the hash of any span from it."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power_tables(len(data))[0][:len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each span, the same wherever the span lies."""
    inverse = _power_tables(len(prefix))[1]
    return (prefix[end] - prefix[start]) * inverse[start]


def _opens(solid: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where a word begins: after white space or at the edge of a text."""
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    opens[edges] |= solid[edges]
    return opens


def word_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of words of each text, as ``words`` finds them."""
    opens = _opens(~_SPACE[data], offsets[offsets < len(data)])
    return np.diff(np.append(0, np.cumsum(opens))[offsets])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of each word: runs without ASCII white space, A-Z lower-cased."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    solid = ~_SPACE[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens = _opens(solid, edges)
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    closes[edges - 1] |= solid[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = mix(span_hash(prefix_hash(_LOWER[data]), start, end) + (end - start).astype(np.uint64))
    return hashes, np.searchsorted(offsets, start, "right") - 1


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size``-word shingles, sorted within each text, and their text index.

    A text with fewer words has its whole word sequence as one shingle.
    """
    word, text = words(data, offsets)
    n = np.bincount(text, minlength=len(offsets) - 1)
    length = np.minimum(n, size)[text]
    step = np.uint64(0xD6E8FEB86659FD93)
    total, hashed = np.zeros(len(word), np.uint64), np.arange(len(word))
    for k in range(size):
        inside = length > k
        at = np.minimum(hashed + k, len(word) - 1)
        total = np.where(inside, total * step + word[at], total)
    first = np.concatenate(([0], np.cumsum(n)))[text]
    starts = hashed - first + length <= n[text]
    value, text = mix(total + length.astype(np.uint64))[starts], text[starts]
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[fresh], text[fresh]
