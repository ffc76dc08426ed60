"""Exact top-k by inner product as a k-nearest-neighbour join over Voronoi cells.

One more coordinate gives all data vectors the length of the longest; then the largest inner
product is the smallest Euclidean distance, and triangle inequalities hold.  Queries and data go
to the nearest of a few pivots.  From small summaries of the data cells (the k + 1 smallest
distances to the pivot, and the largest) follows, for each group of queries, a distance within
which all its answers lie.  Only data that can be that near to some group takes part.  It stays in
its cell; the queries, which are few, are copied to the cells that may hold answers of their group,
and each cell is solved on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .block_search import matrix, top_in_cells, usable
from .storage import stored


def negative_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact for whole numbers while products stay under 2**53."""
    return -(queries @ vectors.T)


def _to_pivots(vectors: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """Each vector's nearest pivot and the distance to it; ``longest`` 0 leaves the extra coordinate at 0."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1))
            extra = np.sqrt(np.maximum(0, longest - np.einsum("ij,ij->i", points, points)))
            points = np.column_stack([points, extra])
            apart = np.array([np.sqrt(((points - p) ** 2).sum(1)) for p in shared.value]).T
            pivot = apart.argmin(1)
            yield pa.RecordBatch.from_arrays([pa.array(pivot), pa.array(apart[np.arange(len(pivot)), pivot]), *batch.columns],
                                             ["pivot", "reach", "vec_id", "vector"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "pivot long, reach double, vec_id long, vector array<double>")


def top_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, n_pivots: int = 12) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows of ``vectors`` (vec_id, embedding) where ``is_query``.

    Components become ``floor(scale * x)``; ``score`` is the whole-number inner product.  Vectors
    that are NULL or not finite take no part, nor do those of another length than most; ties
    go to the smaller vec_id; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"), allow_zero=True)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sizes = (good.groupBy(F.size("vector").alias("n")).agg(F.count(F.lit(1)).alias("count"), F.max(squares).alias("longest"))
             .orderBy(F.desc("count"), "n").limit(1).collect())
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not sizes:
        return empty
    longest = sizes[0]["longest"]
    good = good.where(F.size("vector") == sizes[0]["n"])
    points = matrix(good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).select("vector").toArrow()["vector"])
    pivots = np.column_stack([points, np.sqrt(np.maximum(0, longest - (points ** 2).sum(1)))])

    data = stored(_to_pivots(good, pivots, longest), "cells")
    queries = stored(_to_pivots(good.where("asks"), pivots, 0.0), "query-cells")
    # Summaries: k + 2 numbers for each pivot, and one for each group of queries.
    closest = data.withColumn("place", F.row_number().over(Window.partitionBy("pivot").orderBy("reach"))).where(F.col("place") <= k + 1)
    reaches = [(r["pivot"], r["reach"]) for r in closest.select("pivot", "reach").collect()]
    farthest = {r["pivot"]: r["reach"] for r in data.groupBy("pivot").agg(F.max("reach").alias("reach")).collect()}
    widths = {r["pivot"]: r["width"] for r in queries.groupBy("pivot").agg(F.max("reach").alias("width")).collect()}
    if not widths:
        return empty
    rows = []
    for group, width in widths.items():
        apart = np.sqrt(((pivots - pivots[group]) ** 2).sum(1))
        # A query's own row may be among the k + 1 nearest, so k others are within this distance.
        bounds = sorted(width + apart[pivot] + reach for pivot, reach in reaches)
        within = bounds[min(k, len(bounds) - 1)] if len(bounds) > k else float("inf")
        # A vector is at least (distance of the pivots - both reaches) away from the group.
        for pivot, reach in farthest.items():
            least = float(apart[pivot] - width - within) * (1 - 1e-9) - 1e-6
            if reach >= least:
                rows.append((int(group), pivot, least))
    visits = F.broadcast(spark.createDataFrame(rows, "pivot long, cell long, least_reach double"))  # pairs of pivots
    needed = F.broadcast(visits.groupBy("cell").agg(F.min("least_reach").alias("least_reach")))
    near = (data.withColumnRenamed("pivot", "cell").join(needed, "cell").where(F.col("reach") >= F.col("least_reach"))
            .select("cell", "vec_id", "vector"))
    found = top_in_cells(queries.join(visits, "pivot").select("cell", "vec_id", "vector"), near, k, negative_products)
    return found.withColumn("score", (-F.col("score")).cast("long"))


def embedding_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding."""
    return top_products(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
