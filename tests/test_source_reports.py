"""Reports on the source tables and the step log, each recounted another way."""

import os
from collections import Counter

import pyarrow.parquet as pq

from tablewright.plans import run_logs, source_checks, table_ops

from .oracle import duck_rows

TYPES = {"int64": "bigint", "double": "double", "string": "string", "large_string": "string", "bool": "boolean"}


def test_catalog_lists_the_stored_columns(spark, sf0001):
    want = set()
    for name in table_ops.MIGRATION_TABLES:
        for place, field in enumerate(pq.read_schema(os.path.join(sf0001, f"{name}.parquet")), 1):
            kind = str(field.type)
            want.add((name, field.name, place, "timestamp" if kind.startswith("timestamp") else TYPES[kind]))
    assert set(map(tuple, table_ops.table_catalog(spark, sf0001).collect())) == want


def test_integrity_report_counts_violations(spark, sf001):
    rows = source_checks.source_integrity_report(spark, sf001).collect()
    found = {(r["kind"], r["constraint_name"]): r["violations"] for r in rows}
    assert len(found) == len(rows)
    assert {r["all_ok"] for r in rows} == {not any(found.values())}
    repeated = "SELECT sum(n) FROM (SELECT count(*) AS n FROM {0} GROUP BY {1} HAVING count(*) > 1)"
    orphans = "SELECT count(*) FROM {0} WHERE {1} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {2} p WHERE p.{3} = {0}.{1})"
    for key, sql in {
        ("primary_key", "sales_records.id"): repeated.format("sales_records", "id"),
        ("primary_key", "legacy_customers.id"): repeated.format("legacy_customers", "id"),
        ("foreign_key", "legacy_orders.customer_id"): orphans.format("legacy_orders", "customer_id", "legacy_customers", "id"),
        ("foreign_key", "modern_transactions.user_uuid"): orphans.format("modern_transactions", "user_uuid", "modern_users", "uuid"),
        ("foreign_key", "steps.run_id"): orphans.format("steps", "run_id", "runs", "run_id"),
    }.items():
        assert found[key] == (duck_rows(sf001, sql)[1][0][0] or 0), key
    assert found["primary_key", "sales_records.id"] > 0 and found["foreign_key", "legacy_orders.customer_id"] > 0


def test_statement_mix_adds_up_by_task(spark, sf001):
    task = dict(duck_rows(sf001, "SELECT run_id, task FROM runs")[1])
    counts = Counter((task[r["run_id"]], r["label"]) for r in run_logs.statement_audit(spark, sf001).collect() if r["run_id"] in task)
    totals = Counter()
    for (name, _), n in counts.items():
        totals[name] += n
    got = {(r["task"], r["label"]): (r["statements"], r["share"]) for r in run_logs.statement_mix_by_task(spark, sf001).collect()}
    assert got == {key: (n, n / totals[key[0]]) for key, n in counts.items()}
