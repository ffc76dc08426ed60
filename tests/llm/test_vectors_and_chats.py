"""Vector searches and conversation snapshots against plain Python, on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm.snapshots import maximal_conversations, render
from tablewright.llm.vector_tree import nearest_neighbours
from tablewright.llm.voronoi_join import top_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def _vectors():
    """Clusters, one of them copies of a single vector, and rows that take no part."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    points = [(centres[i % 6] + (0 if i % 6 == 0 else 0.2 * draw.normal(size=8))).astype(np.float32).tolist() for i in range(900)]
    rows = [(i, p, "x") for i, p in enumerate(points)]
    return rows, [(2000, None, "x"), (2010, [None] * 8, "x"), (2020, [float("nan")] * 8, "x"), (2030, [float("inf")] * 8, "x"), (2040, [], "x")]


def test_neighbours_reach_the_recall(spark):
    rows, odd = _vectors()
    got = {}
    for r in nearest_neighbours(spark.createDataFrame([*rows, *odd, (2050, [0.0] * 8, "x")], SCHEMA), F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    points = np.array([r[1] for r in rows], float)
    hits = 0
    for query in range(0, 900, 10):
        apart = np.sqrt(((points - points[query]) ** 2).sum(1))
        apart[query] = np.inf
        best = np.lexsort((np.arange(900), apart))[:10]
        found = sorted(got.pop(query))
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert all(abs(apart[v] - s) < 1e-12 for _, v, s in found)
        hits += len({v for _, v, _ in found} & set(best.tolist()))
    assert not got and hits >= 0.9 * 900


def test_recall_holds_over_many_leaves(spark):
    points = np.random.default_rng(7).normal(size=(3000, 6))
    table = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points.astype(np.float32))], SCHEMA)
    found = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(table, F.col("vec_id") % 4 == 0, leaf_rows=48).collect()}
    hits = 0
    for query in range(0, 3000, 4):
        apart = ((points - points[query]) ** 2).sum(1)
        hits += sum((query, int(i)) in found for i in np.argsort(apart)[1:11])
    assert hits >= 0.975 * 7500


def test_outliers_get_all_their_neighbours(spark):
    # Eight tight clusters and three outliers in a leaf of their own, which is all that half the recall visits.
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(8, 4))
    points = np.concatenate([centres[np.arange(4800) % 8] + 0.01 * draw.normal(size=(4800, 4)), np.full((3, 4), 1e4) + np.eye(4)[:3]])
    table = spark.createDataFrame([(i, p.tolist(), "x") for i, p in enumerate(points)], SCHEMA)
    got = nearest_neighbours(table, F.col("vec_id") >= 4796, recall=0.5).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == {i: 10 for i in range(4796, 4803)}


def test_products_are_exact(spark):
    rows, odd = _vectors()
    got = top_products(spark.createDataFrame([*rows, *odd], SCHEMA), F.col("vec_id") % 10 == 0).collect()
    points = np.floor(256 * np.array([r[1] for r in rows], float)).astype(int)
    want = []
    for query in range(0, 900, 10):
        product = points @ points[query]
        order = [i for i in np.lexsort((np.arange(900), -product)) if i != query][:5]
        want += [(query, k + 1, int(i), int(product[i])) for k, i in enumerate(order)]
    assert sorted(map(tuple, got)) == want


def test_few_or_no_vectors(spark):
    none, few = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(0, [1.0, 2.0], "x"), (7, [1.0, 3.0], "x")], SCHEMA)
    for search in (nearest_neighbours, top_products):
        assert search(none, F.lit(True)).count() == 0
        assert [(r["query_id"], r["vec_id"]) for r in search(few, F.col("vec_id") == 0).collect()] == [(0, 7)]


def test_only_maximal_conversations_stay(spark):
    # Chat turns made up for the test.
    turns = [("user", "hello"), ("assistant", "hi"), ("user", "more"), ("assistant", None)]
    rows = [(conv, i, *turn, 0) for conv, n in ((1, 2), (2, 4), (3, 3), (4, 4)) for i, turn in enumerate(turns[:n])]
    rows += [(5, 0, "user", "hello", 0), (5, 1, "assistant", "other", 0), (2, 0, "user", "hello", 0), (None, 0, "user", "lost", 0), (6, None, None, "", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_turns int").drop("n_turns")
    got = {r["conv_id"]: (r["n_turns"], r["text"]) for r in render(table, maximal_conversations(table)).collect()}
    assert got == {2: (4, "<|user|>\nhello\n<|assistant|>\nhi\n<|user|>\nmore\n<|assistant|>\n\n"),
                   5: (2, "<|user|>\nhello\n<|assistant|>\nother\n"), 6: (1, "<|unknown|>\n\n")}
    assert maximal_conversations(table.limit(0)).count() == 0
