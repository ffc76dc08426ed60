import pytest
from tablewright.plans import sales_star as q

from .oracle import same_rows

CASES = [
    (q.sales_salespersons, q.SALESPERSONS_SQL),
    (q.sales_customers, q.CUSTOMERS_SQL),
    (q.sales_products, q.PRODUCTS_SQL),
    (q.sales_facts, q.FACTS_SQL),
    (q.sales_data_issues, q.DATA_ISSUES_SQL),
    (q.sales_dimension_key_conflicts, q.KEY_CONFLICTS_SQL),
    (q.sales_duplicate_exports, q.DUPLICATE_EXPORTS_SQL),
    (q.sales_late_dates, q.LATE_DATES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    same_rows(fn(spark, sf001), sf001, sql)


def test_whole_job_reports_and_blocks_conflicts(spark, sf0001, scratch_dir):
    report = {r["table_name"]: r for r in q.sales_star_migration(spark, sf0001, scratch_dir).collect()}
    assert list(report) == ["salespersons", "customers", "products", "sales", "data_issues"]
    total = sum(r["violations"] for r in report.values())
    assert all(r["published"] == (total == 0) for r in report.values())
    # The export writes some rep emails under two regions, so the unique email check fails.
    assert report["salespersons"]["violations"] > 0


def test_late_dates_against_a_plain_median(spark):
    import datetime
    import statistics
    # Made-up sales rows: dates rise with id; a few lie weeks or a year early, one is
    # repeated, one does not parse.
    base = datetime.date(2023, 1, 1)
    rows = [(i, (base + datetime.timedelta(days=i // 3)).isoformat()) for i in range(1, 2500)]
    rows[10] = (11, "2022-01-01")
    rows[1500] = (1501, (base + datetime.timedelta(days=1501 // 3 - 20)).isoformat())
    rows[1600] = (1601, (base + datetime.timedelta(days=1601 // 3 - 10)).isoformat())
    rows.append(rows[10])
    rows.append((2600, "not a date"))
    df = spark.createDataFrame(rows, "id bigint, sale_date string")
    assert q.late_block_size(df) == 4
    got = {(r["id"], r["days_before_median"]) for r in q.late_sale_dates(df).collect()}

    distinct = sorted(set(rows))
    days = {}
    for i, d in distinct:
        try:
            days[(i, d)] = (datetime.date.fromisoformat(d) - datetime.date(1970, 1, 1)).days
        except ValueError:
            days[(i, d)] = None
    blocks = {}
    for (i, d), day in days.items():
        blocks.setdefault(i // 4, []).append(day)
    want = set()
    for (i, d), day in days.items():
        if day is None:
            continue
        med = statistics.median(v for v in blocks[i // 4] if v is not None)
        if med - day >= 14:
            want.add((i, float(med - day)))
    assert got == want
    assert {11, 1501} <= {i for i, _ in got}
