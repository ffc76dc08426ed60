"""References told from values: against plain Python on small tables, and against SQL on whole ones."""

import random

from tablewright.operators.references import key_references
from tablewright.plans import source_checks
from tablewright.spec import table

from .oracle import same_rows


def test_matches_sql(spark, sf001):
    found = source_checks.source_key_references(spark, sf001)
    same_rows(found, sf001, source_checks.KEY_REFERENCES_SQL)
    rows = {(r["child_table"], r["child_column"], r["parent_table"]): r for r in found.collect()}
    assert rows["steps", "run_id", "runs"]["declared"] and rows["steps", "run_id", "runs"]["coverage"] == 1


def test_matches_plain_sets_over_many_columns(spark):
    rng = random.Random(5)
    names = [f"c{i}" for i in range(70)]  # more columns than one word has bits
    wide = [tuple(rng.choice([None, *range(rng.choice([3, 9]))]) for _ in names) for _ in range(6)]
    specs = {"wide": table("wide", ", ".join(f"{n} bigint" for n in names), primary_key=("c69",)),
             "keys": table("keys", "id bigint, label string", primary_key=("id",))}
    keys = [(i, str(i)) for i in range(5)] + [(1, "x" * 500), (None, None)]
    tables = {"wide": spark.createDataFrame(wide, specs["wide"].struct_type()),
              "keys": spark.createDataFrame(keys, specs["keys"].struct_type())}
    values = {("wide", n): {r[i] for r in wide} - {None} for i, n in enumerate(names)} | {("keys", "id"): set(range(5))}
    expected = {(*child, *parent, len(v), len(v & values[parent])) for child, v in values.items()
                for parent in (("wide", "c69"), ("keys", "id")) if child != parent and v and len(v & values[parent]) >= 0.5 * len(v)}
    found = key_references(spark, tables, specs, least_coverage=0.5).drop("coverage", "key_share", "declared")
    assert {tuple(r) for r in found.collect()} == expected


def test_declared_keys_stay_and_long_texts_compare(spark):
    specs = {"child": table("child", "ref string, gone string", foreign_keys=(("gone", "parent", "name"),)),
             "parent": table("parent", "name string", unique=("name",))}
    long = "long name " * 50
    children = spark.createDataFrame([(long, None), (long, None)], specs["child"].struct_type())
    parents = spark.createDataFrame([(long,), (long + "!",)], specs["parent"].struct_type())
    found = {r["child_column"]: tuple(r)[4:] for r in key_references(spark, {"child": children, "parent": parents}, specs).collect()}
    assert found == {"ref": (1, 1, 1.0, 0.5, False), "gone": (0, 0, None, 0.0, True)}
    empty = {n: df.limit(0) for n, df in (("child", children), ("parent", parents))}
    assert [tuple(r)[4:] for r in key_references(spark, empty, specs).collect()] == [(0, 0, None, None, True)]
