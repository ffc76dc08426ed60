"""Versions of entities over time, and order references repaired, on source tables and made-up rows."""

from tablewright import spec as S
from tablewright.plans import reference_repair as repair
from tablewright.plans import sales_history as history
from tablewright.sources import read_published

from .oracle import same_rows


def test_versions_match_sql(spark, sf001, scratch_dir):
    same_rows(history.sales_dimension_history(spark, sf001, scratch_dir), sf001, history.SALES_DIMENSION_HISTORY_SQL)
    sales = spark.read.parquet(f"{sf001}/sales_records.parquet").where("customer_email <> ''").count()
    assert read_published(spark, scratch_dir, "dated_sales").count() == sales


def test_details_that_return_start_a_new_version(spark):
    rows = [(1, "2022-01-01", "Bo", "north"), (2, "2022-01-02", "Bo", "south"), (3, "2022-01-02", "Bo", "north"), (9, "2022-01-03", "Bo", None),
            (9, "2022-01-03", "Bo", None), (5, "2022-01-03", "Bo", "x"), (4, "2022-01-04", "Bo", None), (6, "2022-01-05", "Bo", "north")]
    sales = spark.createDataFrame([(i, name, " bo@x ", region, "Ann", "", "gold", "Pen", "s", "office", 1, 2.0, 0, date) for i, date, name, region in rows],
                                  S.SALES_RECORDS.ddl())
    found = history.versions(history.daily_details(sales, "salespersons")).collect()
    assert sorted(map(tuple, found)) == [("bo@x", "2022-01-01", "2022-01-03", "Bo", "north"), ("bo@x", "2022-01-03", "2022-01-05", "Bo", None),
                                         ("bo@x", "2022-01-05", None, "Bo", "north")]
    assert history.daily_details(sales, "customers").count() == 0


def test_repairs_match_sql(spark, sf001, scratch_dir):
    same_rows(repair.order_reference_repair(spark, sf001, scratch_dir), sf001, repair.ORDER_REFERENCE_REPAIR_SQL)


def test_only_clear_references_change(spark):
    orders = spark.createDataFrame([(1, "a"), (2, " A\t"), (3, "B"), (4, "zz"), (5, None), (6, " A\t")], "id int, code string")
    products = spark.createDataFrame([("a",), ("a",), ("b",), ("b ",), (None,)], "code string")
    broken = repair.broken_references(orders, "code", products, "code")
    assert sorted(map(tuple, broken.collect())) == [(" A\t", 2, 1, "a"), ("B", 1, 2, None), ("zz", 1, 0, None)]
    repaired = repair.repair(orders, "code", broken)
    assert sorted(map(tuple, repaired.collect())) == [(1, "a", None), (2, "a", " A\t"), (3, "B", None), (4, "zz", None), (5, None, None), (6, "a", " A\t")]
    assert repair.broken_references(repaired, "code", products, "code").filter("repaired_value IS NOT NULL").count() == 0
