import pytest

from .oracle import same_rows


def test_removals_name_their_root(spark):
    from tablewright.plans.company_chain import tighten
    tables = {"companies": spark.createDataFrame([(1,)], "id bigint"),
              "departments": spark.createDataFrame([(10, 1, "a"), (11, 1, None), (12, 9, None), (13, None, "b")],
                                                   "id bigint, company_id bigint, name string"),
              "employees": spark.createDataFrame([(20, 10, 1.0), (21, 11, 1.0), (22, 11, None), (23, 10, None)],
                                                 "id bigint, department_id bigint, salary double"),
              "assets": spark.createDataFrame([(30, 20), (31, 21), (32, 22), (33, 99)], "id bigint, employee_id bigint")}
    out = tighten(tables)
    assert {n: [r["id"] for r in out[n].collect()] for n in tables} == {
        "companies": [1], "departments": [10], "employees": [20], "assets": [30]}
    assert {(r["source_id"], r["reason"], r["root_table"], r["root_id"]) for r in out["removals"].collect()} == {
        (11, "null_name", "departments", 11), (12, "orphaned_record", "departments", 12), (13, "null_key", "departments", 13),
        (21, "cascaded_orphan", "departments", 11), (22, "null_salary", "employees", 22), (23, "null_salary", "employees", 23),
        (31, "cascaded_orphan", "departments", 11), (32, "cascaded_orphan", "employees", 22), (33, "orphaned_record", "assets", 33)}


def test_changes_build_on_each_other(spark, sf0001, scratch_dir):
    from tablewright.plans.table_ops import apply_delete, apply_update
    apply_update(spark, sf0001, "legacy_orders", "id % 3 = 0", {"order_status": "'first'"}, scratch_dir)
    apply_update(spark, sf0001, "legacy_orders", "id % 3 = 1", {"order_status": "'second'"}, scratch_dir)
    left = apply_delete(spark, sf0001, "legacy_orders", "id % 3 = 2", scratch_dir)
    assert {(r["id"] % 3, r["order_status"]) for r in left.collect()} == {(0, "first"), (1, "second")}


def test_only_queries_run(spark, scratch_dir):
    from tablewright.sources import run_sql
    t = {"t": spark.range(3)}
    assert run_sql(spark, t, "-- how many\n(SELECT count(*) AS n FROM t);").first()["n"] == 3
    with pytest.raises(ValueError):
        run_sql(spark, t, f"WITH a AS (SELECT * FROM t) INSERT OVERWRITE DIRECTORY '{scratch_dir}/x' USING parquet SELECT * FROM a")
