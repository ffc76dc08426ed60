"""Staged table writes: create, append and overwrite publish whole versions, and a
version that breaks its keys is never published."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewright.operators import quality
from tablewright.operators.quality import repeated_keys
from tablewright import spec as S
from tablewright.sources import publish, read_published, write_table

ITEMS = S.table("items", "id bigint, name string", not_null=("name",), primary_key=("id",), required=("id",))


def _df(spark, rows):
    return spark.createDataFrame(rows, "id bigint, name string")


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_create_append_overwrite(spark, scratch_dir):
    r = write_table(spark, _df(spark, [(1, "a"), (2, "b")]), scratch_dir, "items", "create", ITEMS).first()
    assert (r["rows_written"], r["row_count"], r["published"]) == (2, 2, True)
    with pytest.raises(ValueError):
        write_table(spark, _df(spark, [(9, "z")]), scratch_dir, "items", "create", ITEMS)

    r = write_table(spark, _df(spark, [(3, "c")]), scratch_dir, "items", "append", ITEMS).first()
    assert (r["rows_written"], r["row_count"], r["published"]) == (1, 3, True)
    assert _ids(read_published(spark, scratch_dir, "items")) == [1, 2, 3]

    r = write_table(spark, _df(spark, [(7, "q")]), scratch_dir, "items", "overwrite", ITEMS).first()
    assert (r["row_count"], r["published"]) == (1, True)
    assert _ids(read_published(spark, scratch_dir, "items")) == [7]


def test_breaking_append_keeps_the_old_version(spark, scratch_dir):
    write_table(spark, _df(spark, [(1, "a"), (2, "b")]), scratch_dir, "items", "create", ITEMS)
    # Made-up bad rows: a repeated key and a NULL name.
    r = write_table(spark, _df(spark, [(2, "again"), (5, None)]), scratch_dir, "items", "append", ITEMS).first()
    assert r["published"] is False and r["violations"] == 3
    assert _ids(read_published(spark, scratch_dir, "items")) == [1, 2]


def test_append_to_a_missing_table_creates_it(spark, scratch_dir):
    r = write_table(spark, _df(spark, [(4, "d")]), scratch_dir, "fresh", "append").first()
    assert (r["rows_written"], r["published"]) == (1, True)
    assert _ids(read_published(spark, scratch_dir, "fresh")) == [4]


def test_an_append_that_comes_second_keeps_both(spark, scratch_dir, monkeypatch):
    write_table(spark, _df(spark, [(1, "a")]), scratch_dir, "items", "create", ITEMS)
    create = publish._try_publish

    def another_first(*args):
        # Another writer publishes between this one's check and its log entry.
        monkeypatch.setattr(publish, "_try_publish", create)
        assert write_table(spark, _df(spark, [(2, "b"), (3, "c")]), scratch_dir, "items", "append", ITEMS).first()["published"]
        return create(*args)

    monkeypatch.setattr(publish, "_try_publish", another_first)
    r = write_table(spark, _df(spark, [(4, "d"), (5, "e"), (6, "f")]), scratch_dir, "items", "append", ITEMS).first()
    assert (r["rows_written"], r["row_count"], r["published"]) == (3, 6, True)
    assert _ids(read_published(spark, scratch_dir, "items")) == [1, 2, 3, 4, 5, 6]


def test_appends_from_many_threads_all_stay(spark, scratch_dir):
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda i: write_table(spark, _df(spark, [(i, "x")]), scratch_dir, "items", "append", ITEMS), range(12)))
    assert _ids(read_published(spark, scratch_dir, "items")) == list(range(12))
    assert publish.published(spark, scratch_dir).number == 12


def test_loads_count_once_and_ids_go_on(spark, scratch_dir):
    def rows(n):
        def build(version):
            last = version.tables["items"].last_id if version.number else 0
            return {"items": _df(spark, [(last + i, "x") for i in range(1, n + 1)])}
        return build

    for load, n in (("a", 2), ("b", 3), ("a", 2), ("b", 3)):
        version = publish.add_load(spark, scratch_dir, load, rows(n), specs={"items": ITEMS}, id_col="id")
    assert version.loads == ("a", "b") and version.tables["items"].last_id == 5
    assert _ids(version.read(spark, "items")) == [1, 2, 3, 4, 5]
    assert publish.published(spark, scratch_dir).tables["items"].spec == ITEMS


def test_only_replaced_versions_are_stale(spark, scratch_dir):
    for row in ((1, "a"), (2, "b"), (3, "c")):
        write_table(spark, _df(spark, [row]), scratch_dir, "items", "overwrite")
    assert publish.stale_folders(spark, scratch_dir, dt.timedelta(days=1)) == []
    stale = publish.stale_folders(spark, scratch_dir, dt.timedelta(0))
    assert sorted(_ids(spark.read.parquet(*stale))) == [1, 2]


def test_repeated_numbers_are_found_among_neighbours(spark):
    # Made-up ids: neighbours without gaps, a few repeated, negative and far ones, NULLs.
    ids = [*range(-70, 300), 5, 5, 64, -64, 1 << 40, 1 << 40, (1 << 40) + 1, None, None]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    assert {(r["id"], r["copies"]) for r in repeated_keys(df, ["id"]).collect()} == {(5, 3), (64, 2), (-64, 2), (1 << 40, 2)}


def test_ids_without_repeats_are_checked_without_a_row_for_each(spark, monkeypatch):
    sizes = []
    matched = quality._matched
    monkeypatch.setattr(quality, "_matched", lambda df, found, *how: sizes.append(found.count()) or matched(df, found, *how))
    assert repeated_keys(spark.range(10_000), ["id"]).isEmpty()
    assert sizes == [0]
