"""The history of salespersons, customers and products whose details change.

The star keeps every spelling of an entity side by side.  Here each entity has versions that
follow one another in time, and each sale belongs to the versions valid on its date.  An
entity has at most one set of details a day, so what orders by time is as long as the
calendar, not as the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import spec as S
from ..functions import clean_key
from ..operators.quality import violation_counts
from ..session import output_root
from ..sources import PublishRefused, publish_tables
from ..sources.publish import published
from .sales_star import _sales

#: Per entity: the prefix of its columns in the sales, and how its key and its two details are read.
ENTITIES = {
    "salespersons": ("salesperson", clean_key, "rep_email", "rep_name", "rep_region"),
    "customers": ("customer", F.col, "customer_email", "customer_name", "customer_tier"),
    "products": ("product", F.col, "product_sku", "product_name", "product_category"),
}


def _spec(entity: str) -> S.TableSpec:
    return S.table(f"{entity}_history", "key_value string, valid_from string, valid_to string, name string, detail string",
                   not_null=("key_value", "valid_from"), primary_key=("key_value", "valid_from"))


DATED_SALES = S.table(
    "dated_sales",
    "id bigint, sale_date string, quantity bigint, unit_price double, discount_pct bigint, salesperson_key string, salesperson_from string, "
    "customer_key string, customer_from string, product_key string, product_from string",
    not_null=("salesperson_from", "customer_from", "product_from"))


def daily_details(sales: DataFrame, entity: str) -> DataFrame:
    """(key_value, sale_date, name, detail, valid_from): an entity's details on each day that it has sales.

    The row with the largest id decides a day; ``valid_from`` is the day since which the
    details are as they are.  Sales without a key or a date, and customers without an email, have none.
    """
    _, read, key, name, detail = ENTITIES[entity]
    days = (sales.select(read(key).alias("key_value"), "sale_date", F.struct("id", F.col(name).alias("name"), F.col(detail).alias("detail")).alias("row"))
            .filter(F.col("key_value").isNotNull() & F.col("sale_date").isNotNull() & ((F.col("key_value") != "") | F.lit(entity != "customers")))
            .groupBy("key_value", "sale_date").agg(F.max("row").alias("row")))
    time = Window.partitionBy("key_value").orderBy("sale_date")
    details = F.struct("row.name", "row.detail")
    changed = F.lag("sale_date").over(time).isNull() | ~details.eqNullSafe(F.lag(details).over(time))
    return (days.withColumn("start", F.when(changed, F.col("sale_date")))
            .select("key_value", "sale_date", "row.name", "row.detail", F.last("start", ignorenulls=True).over(time).alias("valid_from")))


def versions(days: DataFrame) -> DataFrame:
    """One row for each version; ``valid_to`` is the day the next one begins, NULL for the last."""
    following = F.lead("valid_from").over(Window.partitionBy("key_value").orderBy("valid_from"))
    return (days.filter(F.col("sale_date") == F.col("valid_from"))
            .select("key_value", "valid_from", following.alias("valid_to"), "name", "detail"))


def dated_sales(sales: DataFrame, days: dict[str, DataFrame]) -> DataFrame:
    """Each sale with a customer email, with the key and first day of its three versions."""
    linked = sales.filter(F.col("customer_email") != "")
    for entity, (prefix, read, key, _, _) in ENTITIES.items():
        day = days[entity].select(F.col("key_value").alias(f"{prefix}_key"), F.col("sale_date").alias("day"), F.col("valid_from").alias(f"{prefix}_from"))
        linked = linked.join(day, (read(key) == F.col(f"{prefix}_key")) & (F.col("sale_date") == F.col("day")), "left").drop("day")
    return linked.select(*DATED_SALES.column_names)


def sales_dimension_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the three histories and the sales linked to them, all or none; return all versions.

    Raises ``PublishRefused`` if a sale lacks a version of some kind or versions overlap.
    """
    sales = _sales(spark, source_dir)
    days = {entity: daily_details(sales, entity) for entity in ENTITIES}
    specs = {f"{entity}_history": _spec(entity) for entity in ENTITIES} | {"dated_sales": DATED_SALES}
    tables = {f"{entity}_history": versions(days[entity]) for entity in ENTITIES} | {"dated_sales": dated_sales(sales, days)}
    root = output_root(spark, "sales_history", out_dir)
    report = publish_tables(spark, tables, root, lambda staged: violation_counts(staged, specs), specs=specs).collect()  # four rows
    if not report[0]["published"]:
        raise PublishRefused([(r["table_name"], r["row_count"], r["violations"]) for r in report])
    version, found = published(spark, root), None
    for entity in ENTITIES:
        rows = version.read(spark, f"{entity}_history").select(F.lit(entity).alias("entity"), "*")
        found = rows if found is None else found.unionByName(rows)
    return found


SALES_DIMENSION_HISTORY_SQL = """
WITH e AS (
  SELECT 'salespersons' AS entity, trim(rep_email, ' ') AS key_value, sale_date, id, rep_name AS name, rep_region AS detail FROM sales_records
  UNION ALL SELECT 'customers', customer_email, sale_date, id, customer_name, customer_tier FROM sales_records WHERE customer_email <> ''
  UNION ALL SELECT 'products', product_sku, sale_date, id, product_name, product_category FROM sales_records),
d AS (SELECT DISTINCT ON (entity, key_value, sale_date) * FROM e ORDER BY entity, key_value, sale_date, id DESC),
c AS (SELECT *, row_number() OVER w = 1 OR (name, detail) IS DISTINCT FROM (lag(name) OVER w, lag(detail) OVER w) AS changed
      FROM d WINDOW w AS (PARTITION BY entity, key_value ORDER BY sale_date))
SELECT entity, key_value, sale_date AS valid_from, lead(sale_date) OVER (PARTITION BY entity, key_value ORDER BY sale_date) AS valid_to, name, detail
FROM c WHERE changed
"""
