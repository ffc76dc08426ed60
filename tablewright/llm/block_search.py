"""Top-k search of query vectors against data vectors that share a cell, in bounded blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 2048

#: Scores of every query (rows) against every vector (columns); smaller is nearer.
Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]


def usable(vector: Column, allow_zero: bool) -> Column:
    """Whether a vector has only finite components, and one that isn't zero if asked for."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x.cast("double")))
    good = vector.isNotNull() & (F.size(vector) > 0) & finite
    return F.coalesce(good if allow_zero else good & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal-length vectors as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """(cell, number of blocks that its rows fill)."""
    return rows.groupBy(F.col("cell").alias("_cell")).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))


def top_in_cells(queries: DataFrame, data: DataFrame, k: int, measure: Measure) -> DataFrame:
    """(query_id, rank, vec_id, score): the k smallest scores of each query within its cells.

    ``queries`` and ``data`` have cell, vec_id and vector; both may lie in several cells.  A cell
    with many rows is searched in blocks of about ``BLOCK_ROWS`` queries by as many vectors,
    so no task holds a whole cell.  A row is no candidate of its own id; ties go to the smaller.
    """
    sizes = _blocks(data, "data_blocks").join(_blocks(queries, "query_blocks"), "_cell")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        joined = rows.join(sizes, F.col("cell") == F.col("_cell"))
        every = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return (joined.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")).withColumn(other, every)
                .select("cell", "data_blocks", "query_blocks", "vec_id", "vector"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [], [], []
        if len(left) and len(right):
            ids, vectors = right["vec_id"].to_numpy(), matrix(right["vector"])
            asked, wanted = left["vec_id"].to_numpy(), matrix(left["vector"])
            for lo in range(0, len(asked), 256):
                scores = measure(wanted[lo:lo + 256], vectors)
                for query, row in zip(asked[lo:lo + 256], scores):
                    row[ids == query] = np.inf
                    near = np.flatnonzero(row <= np.partition(row, k - 1)[k - 1]) if len(row) > k else np.arange(len(row))
                    near = near[np.lexsort((ids[near], row[near]))][:k]
                    near = near[row[near] < np.inf]
                    for out, values in zip(found, (np.full(len(near), query), ids[near], row[near])):
                        out.append(values)
        arrays = [np.concatenate(x) if x else np.zeros(0, t) for x, t in zip(found, (np.int64, np.int64, np.float64))]
        return pa.table(arrays, ["query_id", "vec_id", "score"])

    keys = ["cell", "data_blocks", "query_blocks"]
    local = (dealt(queries, "query_blocks", "data_blocks").groupBy(*keys)
             .cogroup(dealt(data, "data_blocks", "query_blocks").groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
