import re

import pytest

from tablewright.plans import consolidation as q

from .oracle import same_rows

CASES = [
    (q.q_unified_customers, q.UNIFIED_CUSTOMERS_SQL),
    (q.q_unified_products, q.UNIFIED_PRODUCTS_SQL),
    (q.q_unified_orders, q.UNIFIED_ORDERS_SQL),
    (q.consolidation_control_totals, q.CONTROL_TOTALS_SQL),
    (q.q_consolidation_issues, q.CONSOLIDATION_ISSUES_SQL),
    (q.q_consolidation_dropped_rows, q.DROPPED_ROWS_SQL),
    (q.q_customer_match_rate, q.MATCH_RATE_SQL),
    (q.q_near_miss_email_matches, q.NEAR_MISS_SQL),
    (q.q_product_code_collisions, q.CODE_COLLISIONS_SQL),
    (q.q_legacy_order_amounts, q.LEGACY_ORDER_AMOUNTS_SQL),
    (q.q_order_status_spellings, q.ORDER_STATUS_SPELLINGS_SQL),
    (q.q_consolidation_issue_days, q.ISSUE_DAYS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    same_rows(fn(spark, sf001), sf001, sql)


def test_lenient_amounts(spark):
    from tablewright.functions import is_clean_money, lenient_number
    raw = ["$1,234.56", "$ 12.50", "12.5USD", "-$3.00", "N/A", "", None, "12.", ".5", "1e3", "1e", "TBD", "+4"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [(r["a"], r["c"]) for r in df.select(lenient_number("raw").alias("a"), is_clean_money("raw").alias("c")).collect()]
    assert got == [(1234.56, True), (12.5, True), (12.5, False), (-3.0, True), (0.0, False), (0.0, False),
                   (None, None), (12.0, True), (0.5, True), (1000.0, True), (1.0, False), (0.0, False), (4.0, True)]


def test_whole_job_blocks_on_code_collisions(spark, sf0001, scratch_dir):
    report = q.two_system_consolidation(spark, sf0001, scratch_dir).collect()
    assert [r["table_name"] for r in report] == ["unified_customers", "unified_products", "unified_orders",
                                                 "migration_issues"]
    assert len({r["published"] for r in report}) == 1


def test_status_spellings_group_case_and_spaces(spark):
    # Made-up statuses: one status in three spellings, another once.
    rows = [(1, "Shipped"), (2, " shipped "), (3, "SHIPPED"), (4, "shipped"), (5, "pending")]
    df = spark.createDataFrame(rows, "id bigint, order_status string")
    got = {(r["status"], r["spelling"]): (r["rows"], r["status_rows"]) for r in q.status_spellings(df).collect()}
    assert got == {("shipped", "Shipped"): (1, 4), ("shipped", " shipped "): (1, 4), ("shipped", "SHIPPED"): (1, 4),
                   ("shipped", "shipped"): (1, 4), ("pending", "pending"): (1, 1)}


def test_issue_days_add_up_to_the_issue_log(spark, sf001):
    days = q.q_consolidation_issue_days(spark, sf001)
    log = q.q_consolidation_issues(spark, sf001)
    by_type = {r["issue_type"]: r["n"] for r in days.groupBy("issue_type").agg({"issues": "sum"})
               .withColumnRenamed("sum(issues)", "n").collect()}
    assert by_type == {r["issue_type"]: r["count"] for r in log.groupBy("issue_type").count().collect()}


def test_unified_customers_shared_mailboxes_match_plain_python(spark):
    from tablewright.plans.consolidation import TIER_LABELS, unified_customers

    # Made-up customers: one mailbox shared by many rows on both sides, NULL emails on
    # both sides, an email differing only in case, and one-sided emails.
    legacy = [(i, f"L{i}", "shared@x.io", None, "gold" if i % 2 else None, "2020-01-01") for i in range(1, 13)]
    legacy += [(20, "L20", None, "555", "free", "2020-02-02"), (21, "L21", "a@x.io", None, "pro", "2020-03-03"),
               (22, "L22", "B@x.io", None, None, "2020-04-04")]
    modern = [(f"u{i:02d}", f"M{i}", "shared@x.io", i % 6, "2021-01-01") for i in range(9)]
    modern += [("v1", "MV1", None, 2, "2021-02-02"), ("v2", "MV2", "b@x.io", 3, "2021-03-03"),
               ("v3", "MV3", "a@x.io", None, "2021-04-04")]
    ldf = spark.createDataFrame(legacy, "id bigint, full_name string, contact_email string, phone string, "
                                        "account_type string, join_date string").repartition(3)
    mdf = spark.createDataFrame(modern, "uuid string, display_name string, email_address string, "
                                        "subscription_tier bigint, created_at string").repartition(3)
    want = []
    modern_emails = {m[2] for m in modern if m[2] is not None}
    legacy_emails = {c[2] for c in legacy if c[2] is not None}
    for c in sorted(legacy):
        if c[2] is None or c[2] not in modern_emails:
            want.append((c[0], None, c[1], c[2], c[3], c[4] or "free", "legacy", c[5]))
    for m in sorted(modern):
        if m[2] is not None and m[2] not in legacy_emails:
            want.append((None, m[0], m[1], m[2], None, TIER_LABELS.get(m[3], "free"), "modern", m[4]))
    for c in sorted(legacy):
        for m in sorted(modern):
            if c[2] is not None and c[2] == m[2]:
                want.append((c[0], m[0], c[1], c[2], c[3], TIER_LABELS.get(m[3], "free"), "both", c[5]))
    got = [tuple(r)[1:] for r in sorted(unified_customers(ldf, mdf).collect(), key=lambda r: r["id"])]
    assert got == want


def test_control_totals_spread_orders_over_tasks(spark, sf001, monkeypatch):
    orders = spark.read.parquet(f"{sf001}/legacy_orders.parquet").count() + spark.read.parquet(f"{sf001}/modern_transactions.parquet").count()
    monkeypatch.setattr(q, "_ORDERS_PER_TASK", orders // 20)
    totals = q.consolidation_control_totals(spark, sf001)
    plan = totals._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(rf"hashpartitioning\(source#\d+, order_id#\d+L, {orders // (orders // 20) + 1}\), REPARTITION_BY_NUM", plan)) == 2
    same_rows(totals, sf001, q.CONTROL_TOTALS_SQL)
