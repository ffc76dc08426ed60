"""Gap-free ids follow a plain sort of the rows under any partitioning."""

import pytest

from tablewright.operators.ids import assign_ids, nulls_last


def _rows():
    # Made-up rows: a hot key holding a third of them, ties broken by the second key,
    # NULLs in both keys and a repeated whole row.
    rows = [("hot", i, f"p{i % 7}") for i in range(100)]
    rows += [(f"k{i % 37:02d}", i, "x") for i in range(200)]
    rows += [(None, 5, "n"), (None, None, "m"), ("k01", None, "z"), ("hot", 3, "p3")]
    return rows


def _expected(rows, nulls_last_first_key):
    def sort_key(r):
        a, b, c = r
        a_key = ((a is None) if nulls_last_first_key else (a is not None), a or "")
        return a_key, (b is not None, b or 0), c
    return sorted(rows, key=sort_key)


@pytest.mark.parametrize("partitions", [1, 7, 60])
@pytest.mark.parametrize("last", [False, True])
def test_ids_follow_the_order_without_gaps(spark, partitions, last):
    rows = _rows()
    df = spark.createDataFrame(rows, "a string, b bigint, c string").repartition(5)
    first = nulls_last("a") if last else "a"
    out = assign_ids(df, [first, "b", "c"], partitions=partitions)
    got = sorted(out.collect(), key=lambda r: r["id"])
    assert [r["id"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r["a"], r["b"], r["c"]) for r in got] == _expected(rows, last)


def test_ids_start_where_asked(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k bigint")
    out = assign_ids(df, ["k"], start=10, partitions=3)
    assert sorted((r["id"], r["k"]) for r in out.collect()) == [(10, 1), (11, 2), (12, 3)]


def test_ids_over_many_whole_row_copies(spark):
    # Made-up rows: one whole row repeated 150 times next to a few distinct rows, over
    # small partitions, so the copies must be split.
    rows = [("same", 1, "c")] * 150 + [(f"k{i}", i, "d") for i in range(30)]
    df = spark.createDataFrame(rows, "a string, b bigint, c string").repartition(4)
    out = assign_ids(df, ["a", "b", "c"], partitions=9).collect()
    assert sorted(r["id"] for r in out) == list(range(1, len(rows) + 1))
    ordered = [(r["a"], r["b"], r["c"]) for r in sorted(out, key=lambda r: r["id"])]
    assert ordered == sorted(rows)


def test_ids_follow_a_replaced_source(spark, scratch_dir):
    path = f"{scratch_dir}/rows"
    for n in (5, 3):
        spark.range(n).write.mode("overwrite").parquet(path)
        assert assign_ids(spark.read.parquet(path).withColumnRenamed("id", "k"), ["k"]).count() == n
