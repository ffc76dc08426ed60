"""Later sales exports added to an existing sales star.

A star grows load by load.  Salespersons, customers and products that it already has keep
their ids, new ones are numbered on, and so are the facts, which link to old and new ones
alike.  The log of the published star remembers each table's largest id and which loads it
holds, so a load that runs twice, after a stop for instance, adds nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec as S
from ..session import output_root
from ..sources.publish import PublishedTable, Version, add_load, new_run_tag
from . import sales_star

DIMENSIONS = {
    "salespersons": (sales_star.salespersons, ["id", "name", "email", "region"]),
    "customers": (sales_star.customers, ["id", "name", "email", "tier"]),
    "products": (sales_star.products, ["id", "name", "sku", "category"]),
}


def star_rows(spark: SparkSession, sales: DataFrame, star: Version, load: int) -> dict[str, DataFrame]:
    """The rows that ``sales`` adds to each table of ``star``; facts carry their load's number."""
    def after(name: str) -> int:
        return star.tables.get(name, PublishedTable(())).last_id + 1

    new, all_known = {}, {}
    for name, (extract, columns) in DIMENSIONS.items():
        known = star.read(spark, name) if name in star.tables else None
        new[name] = extract(sales, known, after(name)).select(*columns)
        all_known[name] = new[name] if known is None else known.unionByName(new[name])
    facts = sales_star.facts(sales, *[all_known[name] for name in DIMENSIONS], start=after("sales"))
    return {**new, "sales": facts.withColumn("load", F.lit(load).cast("bigint")),
            "data_issues": sales_star.data_issues(sales, after("data_issues"))}


def extend_star(spark: SparkSession, sales: DataFrame, root: str, load: int) -> Version:
    """Add export ``load`` to the star under ``root``, all five tables or none.

    Rows that break a constraint are added too: with exports that come in parts, a broken
    row must not hold back the others; the integrity report lists it.
    """
    specs = {s.name: s for s in S.SALES_STAR_TARGETS}
    return add_load(spark, root, str(load), lambda star: star_rows(spark, sales, star, load), specs=specs, id_col="id")


#: Where the second export of the sales begins.
SECOND_EXPORT = "2023-01-01"


def sales_star_increment(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the sales before 2023 as a first export and the others as a second one; return all facts.

    Without ``out_dir`` the star stands alone, in a folder of its own; with it, a star that
    is there already gets only the loads it lacks.
    """
    sales = sales_star._sales(spark, source_dir)
    root = out_dir.rstrip("/") if out_dir else f"{output_root(spark, 'sales_loads')}/{new_run_tag()}"
    early = F.coalesce(F.col("sale_date") < SECOND_EXPORT, F.lit(False))
    extend_star(spark, sales.filter(early), root, 1)
    return extend_star(spark, sales.filter(~early), root, 2).read(spark, "sales")


def _next_members(table: str, columns: str, source: str) -> str:
    """SQL for a dimension after both loads: (id, columns), new tuples numbered on."""
    return f"""{table} AS (
  WITH t AS (SELECT {source}, min(id) FILTER (sale_date < '{SECOND_EXPORT}') AS first_old, min(id) AS first_any
             FROM {'known_sales' if table == 'cu' else 'sales_records'} GROUP BY ALL)
  SELECT row_number() OVER (ORDER BY first_old IS NULL, coalesce(first_old, first_any), {columns}) AS id, first_old IS NULL AS is_new, * FROM t)"""


SALES_STAR_INCREMENT_SQL = f"""
WITH known_sales AS (SELECT * FROM sales_records WHERE customer_email <> ''),
{_next_members('sp', 'rep_name, email, rep_region', "rep_name, trim(rep_email, ' ') AS email, rep_region")},
{_next_members('cu', 'customer_name, customer_email, customer_tier', 'customer_name, customer_email, customer_tier')},
{_next_members('pr', 'product_name, product_sku, product_category', 'product_name, product_sku, product_category')},
f AS (
  SELECT s.id AS source_id, sp.id AS salesperson_id, cu.id AS customer_id, pr.id AS product_id, quantity, unit_price, discount_pct,
         sale_date, CASE WHEN sale_date < '{SECOND_EXPORT}' THEN 1 ELSE 2 END AS load
  FROM known_sales s
  JOIN sp ON sp.email = trim(s.rep_email, ' ') AND (s.sale_date >= '{SECOND_EXPORT}' OR NOT sp.is_new)
  JOIN cu ON cu.customer_email = s.customer_email AND (s.sale_date >= '{SECOND_EXPORT}' OR NOT cu.is_new)
  JOIN pr ON pr.product_sku = s.product_sku AND (s.sale_date >= '{SECOND_EXPORT}' OR NOT pr.is_new))
SELECT row_number() OVER (ORDER BY load, source_id, salesperson_id, customer_id, product_id) AS id,
       salesperson_id, customer_id, product_id, quantity, unit_price, discount_pct, sale_date, CAST(load AS BIGINT) AS load
FROM f
"""
