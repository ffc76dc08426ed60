"""Token counts of the sections of a text, from one encoding of the whole.

Counting each section on its own gives other tokens than the whole text has, as merges
cross the borders.  Here a text is encoded once, each token keeps its span, and spans are
matched with the sections' spans.  A token that crosses a border goes to one section, by rule:

* ``first``: where it starts,
* ``last``: where it ends,
* ``most``: where most of its bytes lie, the earlier one if equal.

So the counts of a text's sections always add up to its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .text_arrays import slices
from .tokens import default_folder, encode, token_bytes


def sections_of(starts: np.ndarray, token_ends: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token; ``starts`` are the first bytes of the sections, from 0."""
    token_starts = np.append(0, token_ends[:-1])
    first = np.searchsorted(starts, token_starts, "right") - 1
    last = np.searchsorted(starts, np.maximum(token_starts, token_ends - 1), "right") - 1
    if rule == "first":
        return first
    if rule == "last":
        return last
    best, held = first.copy(), np.minimum(token_ends, np.append(starts, token_ends[-1:])[first + 1]) - token_starts
    for i in np.flatnonzero(last > first):  # few tokens cross a border
        for section in range(first[i] + 1, last[i] + 1):
            end = starts[section + 1] if section + 1 < len(starts) else token_ends[i]
            size = min(end, token_ends[i]) - starts[section]
            if size > held[i]:
                best[i], held[i] = section, size
    return best


def count_by_line(docs: DataFrame, folder: str, rule: str = "first") -> DataFrame:
    """(doc_id, section, start, n_chars, n_tokens) for each line of each row of ``docs`` (doc_id, text, ...).

    Lines keep the newline that ends them; ``start`` and ``n_chars`` count characters.  NULL and
    empty texts have one empty section; repeated rows are counted each; other columns are ignored.
    """
    if rule not in ("first", "last", "most"):
        raise ValueError(f"unknown rule {rule!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = token_bytes(folder)
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column(1)):
                parts = []
                for i in range(hi - lo):
                    own = data[offsets[i]:offsets[i + 1]]
                    breaks = np.flatnonzero(own == 10) + 1
                    starts = np.append(0, breaks[breaks < len(own)])
                    ends = np.cumsum(sizes[encode(folder, own.tobytes().decode())])
                    n = np.bincount(sections_of(starts, ends, rule), minlength=len(starts)) if len(ends) else np.zeros(1, np.int64)
                    chars = np.append(0, np.cumsum(own & 0xC0 != 0x80))[np.append(starts, len(own))]
                    parts.append((np.full(len(starts), lo + i), np.arange(len(starts)), chars[:-1], np.diff(chars), n))
                row, section, start, n_chars, n = (np.concatenate(x) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(section.astype(np.int32)), pa.array(start), pa.array(n_chars), pa.array(n)],
                    ["doc_id", "section", "start", "n_chars", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, section int, start long, n_chars long, n_tokens long")


def line_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_by_line(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_folder())
