"""A sales star that grows by later exports keeps ids, links new facts to all rows and takes a load once."""

import os

from tablewright import spec as S
from tablewright.plans import sales_loads
from tablewright.sources.publish import published, published_catalog

from .oracle import same_rows


def _sales(spark, rows):
    """(id, rep, customer email, sku, date) as sales records; made up for the test."""
    return spark.createDataFrame(
        [(i, rep, f" {rep}@x.org", "north", "Ann", email, "gold", "Pen", sku, "office", 1, 2.0, 0, date) for i, rep, email, sku, date in rows],
        S.SALES_RECORDS.ddl())


def test_both_loads_match_sql(spark, sf001):
    same_rows(sales_loads.sales_star_increment(spark, sf001), sf001, sales_loads.SALES_STAR_INCREMENT_SQL)


def test_ids_go_on_and_a_load_counts_once(spark, scratch_dir):
    first = _sales(spark, [(5, "bo", "a@x", "s1", "2022-01-01"), (6, "cy", "", "s2", "2022-01-02")])
    later = _sales(spark, [(1, "al", "a@x", "s1", "2023-01-01"), (2, "bo", "b@x", "s3", "2023-01-02"), (2, "bo", "b@x", "s3", "2023-01-02"),
                           (3, "bo", None, "s3", "2023-01-03")])
    sales_loads.extend_star(spark, first, scratch_dir, 1)
    before = published(spark, scratch_dir).read(spark, "sales").collect()
    for _ in range(2):
        star = sales_loads.extend_star(spark, later, scratch_dir, 2)
    rows = {name: sorted(map(tuple, star.read(spark, name).collect())) for name in star.tables}
    assert [r[:2] for r in rows["salespersons"]] == [(1, "bo"), (2, "cy"), (3, "al")]
    assert [(r[0], r[2]) for r in rows["customers"]] == [(1, "a@x"), (2, "b@x")]
    assert [(r[0], r[2]) for r in rows["products"]] == [(1, "s1"), (2, "s2"), (3, "s3")]
    assert [(*r[:4], r[8]) for r in rows["sales"]] == [(1, 1, 1, 1, 1), (2, 3, 1, 1, 2), (3, 1, 2, 3, 2), (4, 1, 2, 3, 2)]
    assert tuple(before[0]) == rows["sales"][0] and [r[:3] for r in rows["data_issues"]] == [(1, "sales_records", 6), (2, "sales_records", 3)]


def test_an_export_that_adds_nothing_new(spark, scratch_dir):
    star = sales_loads.extend_star(spark, _sales(spark, []), scratch_dir, 1)
    assert star.read(spark, "sales").count() == 0 and os.listdir(scratch_dir)
    star = sales_loads.extend_star(spark, _sales(spark, [(1, "bo", "a@x", "s1", "2022-01-01")]), scratch_dir, 2)
    assert star.read(spark, "sales").first()["id"] == 1


def test_the_star_tells_its_own_keys(spark, scratch_dir):
    sales_loads.extend_star(spark, _sales(spark, []), scratch_dir, 1)
    rows = {(r["table_name"], r["column_name"]): r for r in published_catalog(spark, scratch_dir).collect()}
    assert {c: r["refers_to"] for (t, c), r in rows.items() if r["refers_to"]} == {
        "salesperson_id": "salespersons.id", "customer_id": "customers.id", "product_id": "products.id"}
    assert [rows["products", c]["key"] for c in ("id", "name", "sku")] == ["primary", None, "unique"]
    assert rows["sales", "load"]["position"] == 9 and not rows["sales", "load"]["required"]
