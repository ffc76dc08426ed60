"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is built on a bounded sample; every vector then goes down to one leaf.  A query
visits leaves best bin first: a priority queue holds the branches seen so far, and the one
whose centre is nearest opens next.  How many leaves to visit is calibrated: for a few
queries the true neighbours are found among all vectors, and the visits widen until the
wanted share of them lies in a visited leaf.  Outliers may have a leaf almost to themselves, so
a query also goes on until its leaves hold enough vectors for a full answer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .block_search import BLOCK_ROWS, matrix, top_in_cells, usable
from .storage import stored


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, from differences, so that equal vectors are at 0."""
    out = np.empty((len(queries), len(vectors)))
    for i, query in enumerate(queries):
        apart = vectors - query
        out[i] = np.sqrt(np.einsum("ij,ij->i", apart, apart))
    return out


def _near(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances up to a term that is the same for all centres."""
    return np.einsum("ij,ij->i", centres, centres) - 2 * points @ centres.T


class MeansTree:
    """Nodes have up to ``branches`` children; ``children[node]`` is empty for a leaf."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, branches: int = 8, seed: int = 3):
        self.centres, self.children = [sample.mean(0)], [[]]
        draw, open_nodes = np.random.default_rng(seed), [(0, sample)]
        while open_nodes:
            node, points = open_nodes.pop()
            if len(points) <= leaf_rows:
                continue
            means = points[draw.choice(len(points), branches, replace=False)]
            for _ in range(8):
                nearest = _near(points, means).argmin(1)
                means = np.array([points[nearest == i].mean(0) if (nearest == i).any() else means[i] for i in range(branches)])
            nearest = _near(points, means).argmin(1)
            parts = [i for i in range(branches) if (nearest == i).any()]
            if len(parts) < 2:  # copies of one vector
                continue
            for i in parts:
                self.children[node].append(len(self.centres))
                open_nodes.append((len(self.centres), points[nearest == i]))
                self.centres.append(means[i])
                self.children.append([])
        self.centres = np.array(self.centres)
        self.leaves = sum(not c for c in self.children)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        node, inner = np.zeros(len(points), np.int64), [np.arange(len(points))]
        while inner:
            rows = inner.pop()
            below = self.children[node[rows[0]]] if len(rows) else []
            if below:
                chosen = np.array(below)[_near(points[rows], self.centres[below]).argmin(1)]
                node[rows] = chosen
                inner += [rows[chosen == child] for child in np.unique(chosen)]
        return node

    def visits(self, query: np.ndarray, leaves: int, rows: np.ndarray | None = None, least_rows: int = 0) -> list[int]:
        """The first ``leaves`` leaves in best-bin-first order, and more until they hold ``least_rows``.

        ``rows`` has the number of vectors in each node that is a leaf.
        """
        queue, found, seen = [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or seen < least_rows):
            _, node = heapq.heappop(queue)
            below = self.children[node]
            if not below:
                found.append(node)
                seen += 0 if rows is None else rows[node]
            for gap, child in zip(_near(query[None], self.centres[below])[0], below) if below else ():
                heapq.heappush(queue, (gap, child))
        return found


def _placed(vectors: DataFrame, tree, visits: int = 0, rows=None, least_rows: int = 0) -> DataFrame:
    """Vectors with their leaf as cell or, if ``visits`` is set, with each leaf they visit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = matrix(batch.column(1))
            if visits:
                cells = [tree.value.visits(p, visits, rows.value, least_rows) for p in points]
                row = np.repeat(np.arange(len(points)), [len(c) for c in cells])
                cell = np.array([x for c in cells for x in c], np.int64)
            else:
                row, cell = np.arange(len(points)), tree.value.leaf_of(points)
            yield pa.RecordBatch.from_arrays([pa.array(cell), *(c.take(pa.array(row)) for c in batch.columns)], ["cell", "vec_id", "vector"])

    return vectors.select("vec_id", "vector").mapInArrow(run, "cell long, vec_id long, vector array<double>")


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10, recall: float = 0.985,
                       sample_rows: int = 20_000, calibration_queries: int = 200, leaf_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows of ``vectors`` (vec_id, embedding) where ``is_query``.

    ``score`` is the Euclidean distance.  Vectors that are NULL, zero or not finite take no
    part, nor do those of another length than the first few; copies of a vector are all
    candidates; fewer than ``k`` candidates are all returned; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"), allow_zero=False))
    good = good.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    good = good.where(F.size("vector") == sizes[0]["n"])

    def drawn(rows: int, salt: str) -> DataFrame:
        """About ``rows`` vectors, chosen by a hash of the id."""
        share = min(1.0, rows / sizes[0]["count"])
        return good.where(F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(1 << 30)) <= int(share * (1 << 30)))

    sample = matrix(drawn(sample_rows, "tree").orderBy("vec_id").select("vector").toArrow()["vector"])
    # A leaf should fill about one block of the search, whatever the number of vectors.
    tree = spark.sparkContext.broadcast(MeansTree(sample, max(48, leaf_rows * len(sample) // sizes[0]["count"])))
    data = stored(_placed(good, tree), "leaves")

    trial = drawn(calibration_queries, "trial").select(F.lit(0).cast("long").alias("cell"), "vec_id", "vector")
    truth = top_in_cells(trial, data.withColumn("cell", F.lit(0).cast("long")), k, distances)
    homes = truth.join(data.select("vec_id", "cell"), "vec_id").select("query_id", "cell").toArrow()
    asked = trial.select("vec_id", "vector").toArrow()
    order = {q: {leaf: i for i, leaf in enumerate(tree.value.visits(v, tree.value.leaves))}
             for q, v in zip(asked["vec_id"].to_pylist(), matrix(asked["vector"]))}
    needed = sorted(order[q][leaf] + 1 for q, leaf in zip(homes["query_id"].to_pylist(), homes["cell"].to_pylist()))
    visits = needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else tree.value.leaves

    held = data.groupBy("cell").count().toArrow()  # one row per leaf
    rows = np.zeros(len(tree.value.children), np.int64)
    rows[held["cell"].to_numpy()] = held["count"].to_numpy()
    # One more than k, as a query is no neighbour of itself.
    asking = _placed(good.where("asks"), tree, visits, spark.sparkContext.broadcast(rows), k + 1)
    return top_in_cells(asking, data, k, distances)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
