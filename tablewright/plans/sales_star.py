"""Flat sales export -> star schema: salespersons, customers, products, sales, data_issues.

Each dimension is the distinct (name, key, attribute) tuples of the export, numbered by
the first sale that shows them; a key written two ways gives two dimension rows, which
the unique-key check then reports instead of silently picking one.  Sales without a
customer email become issues instead of facts.

Scale notes: the dimension aggregates combine on the map side, so a sales rep holding a
tenth of all rows costs one partial row per task.  Sales with a blank email link to every
customer with one, so there can be far more facts than sales: the facts are numbered
without sorting them, and a key that gives very many is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec as S
from ..functions import clean_key
from ..operators.ids import assign_ids
from ..operators.joins import number_links, resolve_keys
from ..operators.quality import violation_counts
from ..operators.reshape import extract_dimension
from ..session import output_root
from ..sources import load_table, publish_tables


def _has_email(sales: DataFrame):
    return F.col("customer_email").isNotNull() & (F.col("customer_email") != "")


def salespersons(sales: DataFrame, known: DataFrame | None = None, start: int = 1) -> DataFrame:
    reps = sales.select("id", "rep_name", clean_key("rep_email").alias("email"), "rep_region")
    dim = extract_dimension(reps, ["rep_name", "email", "rep_region"], "id",
                            rename={"rep_name": "name", "rep_region": "region"}, known=known, start=start)
    return dim


def customers(sales: DataFrame, known: DataFrame | None = None, start: int = 1) -> DataFrame:
    rows = sales.filter(_has_email(sales)).select("id", "customer_name", "customer_email", "customer_tier")
    return extract_dimension(rows, ["customer_name", "customer_email", "customer_tier"], "id",
                             rename={"customer_name": "name", "customer_email": "email",
                                     "customer_tier": "tier"}, known=known, start=start)


def products(sales: DataFrame, known: DataFrame | None = None, start: int = 1) -> DataFrame:
    rows = sales.select("id", "product_name", "product_sku", "product_category")
    return extract_dimension(rows, ["product_name", "product_sku", "product_category"], "id",
                             rename={"product_name": "name", "product_sku": "sku",
                                     "product_category": "category"}, known=known, start=start)


def facts(sales: DataFrame, reps: DataFrame, custs: DataFrame, prods: DataFrame, start: int = 1, number=assign_ids) -> DataFrame:
    rows = sales.filter(_has_email(sales)).select(
        F.col("id").alias("source_id"), "rep_email", "customer_email", "product_sku",
        "quantity", "unit_price", "discount_pct", "sale_date")
    lookups = [
        (reps, clean_key("rep_email"), "email", "salesperson_id"),
        (custs, F.col("customer_email"), "email", "customer_id"),
        (prods, F.col("product_sku"), "sku", "product_id"),
    ]
    if number is assign_ids:
        numbered = number_links(rows, lookups, "source_id", start=start)
    else:
        numbered = number(resolve_keys(rows, lookups), ["source_id", "salesperson_id", "customer_id", "product_id"], start=start)
    return numbered.select("id", "salesperson_id", "customer_id", "product_id", "quantity", "unit_price",
                           "discount_pct", "sale_date")


def data_issues(sales: DataFrame, start: int = 1, number=assign_ids) -> DataFrame:
    rows = sales.filter(~_has_email(sales) | F.col("customer_email").isNull()).select(
        F.lit("sales_records").alias("source_table"), F.col("id").alias("source_row_id"),
        F.lit("empty_email").alias("issue_type"),
        F.concat(F.lit("Customer email is empty for: "), F.col("customer_name")).alias("issue_detail"))
    numbered = number(rows, ["source_row_id"], start=start)
    return numbered.select("id", "source_table", "source_row_id", "issue_type", "issue_detail")


def build(sales: DataFrame, number=assign_ids) -> dict[str, DataFrame]:
    """The tables of the star; ``number`` gives ids to those that no other table refers to."""
    reps, custs, prods = salespersons(sales), customers(sales), products(sales)
    return {
        "salespersons": reps.select("id", "name", "email", "region"),
        "customers": custs.select("id", "name", "email", "tier"),
        "products": prods.select("id", "name", "sku", "category"),
        "sales": facts(sales, reps, custs, prods, number=number),
        "data_issues": data_issues(sales, number=number),
    }


def key_conflicts(sales: DataFrame) -> DataFrame:
    """Unique dimension keys carried by two or more dimension rows.

    Works on the distinct dimension tuples (no ids needed): group them by key and keep
    keys with several tuples, with the smallest first-seen sales id among them.
    """
    def conflicts(dim_name: str, rows: DataFrame, cols: list[str], key: str) -> DataFrame:
        tuples = rows.groupBy(*cols).agg(F.min("id").alias("first_seen"))
        return (tuples.groupBy(key).agg(F.count(F.lit(1)).alias("variants"),
                                        F.min("first_seen").alias("first_source_id"))
                .filter(F.col("variants") > 1)
                .select(F.lit(dim_name).alias("dimension"), F.col(key).alias("key_value"),
                        F.col("variants").cast("bigint"), F.col("first_source_id").cast("bigint")))

    reps = sales.select("id", "rep_name", clean_key("rep_email").alias("email"), "rep_region")
    custs = sales.filter(_has_email(sales)).select("id", "customer_name", "customer_email", "customer_tier")
    prods = sales.select("id", "product_name", "product_sku", "product_category")
    return (conflicts("salespersons", reps, ["rep_name", "email", "rep_region"], "email")
            .unionByName(conflicts("customers", custs, ["customer_name", "customer_email", "customer_tier"],
                                   "customer_email"))
            .unionByName(conflicts("products", prods, ["product_name", "product_sku", "product_category"],
                                   "product_sku")))


def duplicate_exports(sales: DataFrame) -> DataFrame:
    """Ids on two or more rows, with copy count and whether all copies are identical.

    The ids alone tell which are repeated; only rows with such an id are then compared, as
    distinct whole rows with their counts (NULLs group together).
    """
    repeated = sales.groupBy("id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(F.col("id").alias("repeated_id"))
    rows = sales.join(repeated, F.col("id").eqNullSafe(F.col("repeated_id")), "left_semi")
    variants = rows.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("n"))
    per_id = variants.groupBy("id").agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("variants"))
    return per_id.select("id", F.col("copies").cast("bigint"), (F.col("variants") == 1).alias("identical"))


# --- query functions -------------------------------------------------------------

LATE_DAYS = 14


def _dated(sales: DataFrame) -> DataFrame:
    return (sales.select("id", "sale_date").distinct()
            .withColumn("day", F.datediff(F.try_to_date("sale_date"), F.lit("1970-01-01").cast("date"))))


def late_block_size(sales: DataFrame) -> int:
    """Ids in about two days of sales, from one aggregate: 2 * rows / days spanned."""
    r = _dated(sales).filter(F.col("day").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if not r["n"]:
        return 1
    return max(1, int((2 * r["n"]) // (r["hi"] - r["lo"] + 1)))


def late_sale_dates(sales: DataFrame, block: int | None = None, min_days: int = LATE_DAYS) -> DataFrame:
    """Sales whose date lies at least ``min_days`` days before the median date of their
    block of consecutive ids, as candidates for wrong export dates.

    Export ids grow with time, so a block of neighbouring ids -- by default about two
    days of sales, see ``late_block_size`` -- spans a short stretch of dates and its
    median resists the few late values.  Repeated exports count once.  The median is
    exact (``median`` keeps a block's day numbers, one count for each distinct day, and merges
    partial aggregates), and blocks are joined back on their number; no window spans
    the whole table.  Dates that do not parse are not judged.
    """
    block = block or late_block_size(sales)
    rows = _dated(sales).withColumn("block", F.floor(F.col("id") / F.lit(block)))
    medians = rows.groupBy("block").agg(F.median("day").alias("median_day"))
    return (rows.filter(F.col("day").isNotNull()).join(medians, "block")
            .filter(F.col("median_day") - F.col("day") >= F.lit(min_days))
            .select("id", "sale_date", (F.col("block") * F.lit(block)).cast("bigint").alias("block_first_id"),
                    (F.col("median_day") - F.col("day")).alias("days_before_median")))


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(spark, source_dir, "sales_records", S.SALES_RECORDS)


def sales_salespersons(spark: SparkSession, source_dir: str) -> DataFrame:
    return salespersons(_sales(spark, source_dir)).select("id", "name", "email", "region")


def sales_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers(_sales(spark, source_dir)).select("id", "name", "email", "tier")


def sales_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return products(_sales(spark, source_dir)).select("id", "name", "sku", "category")


def sales_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = _sales(spark, source_dir)
    return facts(sales, salespersons(sales), customers(sales), products(sales))


def sales_data_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return data_issues(_sales(spark, source_dir))


def sales_dimension_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_conflicts(_sales(spark, source_dir))


def sales_duplicate_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_exports(_sales(spark, source_dir))


def sales_late_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_sale_dates(_sales(spark, source_dir))


def sales_star_migration(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the five star tables, check keys, not-null and foreign keys on the written
    files, and publish all five or none.  Returns one report row per table."""
    tables = build(_sales(spark, source_dir))
    specs = {s.name: s for s in S.SALES_STAR_TARGETS}
    root = output_root(spark, "sales_star", out_dir)
    return publish_tables(spark, tables, root, lambda staged: violation_counts(staged, specs), specs=specs)


# --- reference SQL (DuckDB dialect) stating what the dimension and fact queries return ---

SALESPERSONS_SQL = """
WITH t AS (
  SELECT rep_name, trim(rep_email, ' ') AS email, rep_region, min(id) AS first_seen
  FROM sales_records GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY first_seen, rep_name, email, rep_region) AS BIGINT) AS id,
       rep_name AS name, email, rep_region AS region
FROM t
"""

CUSTOMERS_SQL = """
WITH t AS (
  SELECT customer_name, customer_email, customer_tier, min(id) AS first_seen
  FROM sales_records WHERE customer_email IS NOT NULL AND customer_email <> ''
  GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY first_seen, customer_name, customer_email, customer_tier) AS BIGINT) AS id,
       customer_name AS name, customer_email AS email, customer_tier AS tier
FROM t
"""

PRODUCTS_SQL = """
WITH t AS (
  SELECT product_name, product_sku, product_category, min(id) AS first_seen
  FROM sales_records GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY first_seen, product_name, product_sku, product_category) AS BIGINT) AS id,
       product_name AS name, product_sku AS sku, product_category AS category
FROM t
"""

FACTS_SQL = f"""
WITH sp AS ({SALESPERSONS_SQL}), cu AS ({CUSTOMERS_SQL}), pr AS ({PRODUCTS_SQL}),
f AS (
  SELECT s.id AS source_id, sp.id AS salesperson_id, cu.id AS customer_id, pr.id AS product_id,
         s.quantity, s.unit_price, s.discount_pct, s.sale_date
  FROM sales_records s
  JOIN sp ON sp.email = trim(s.rep_email, ' ')
  JOIN cu ON cu.email = s.customer_email
  JOIN pr ON pr.sku = s.product_sku
  WHERE s.customer_email IS NOT NULL AND s.customer_email <> '')
SELECT CAST(row_number() OVER (ORDER BY source_id, salesperson_id, customer_id, product_id) AS BIGINT) AS id,
       salesperson_id, customer_id, product_id, quantity, unit_price, discount_pct, sale_date
FROM f
"""

DATA_ISSUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS id, 'sales_records' AS source_table,
       id AS source_row_id, 'empty_email' AS issue_type,
       'Customer email is empty for: ' || customer_name AS issue_detail
FROM sales_records WHERE customer_email IS NULL OR customer_email = ''
"""

KEY_CONFLICTS_SQL = """
WITH sp AS (SELECT rep_name, trim(rep_email, ' ') AS k, rep_region, min(id) AS f FROM sales_records GROUP BY 1, 2, 3),
cu AS (SELECT customer_name, customer_email AS k, customer_tier, min(id) AS f FROM sales_records
       WHERE customer_email IS NOT NULL AND customer_email <> '' GROUP BY 1, 2, 3),
pr AS (SELECT product_name, product_sku AS k, product_category, min(id) AS f FROM sales_records GROUP BY 1, 2, 3)
SELECT 'salespersons' AS dimension, k AS key_value, CAST(count(*) AS BIGINT) AS variants, CAST(min(f) AS BIGINT) AS first_source_id
FROM sp GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'customers', k, CAST(count(*) AS BIGINT), CAST(min(f) AS BIGINT) FROM cu GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'products', k, CAST(count(*) AS BIGINT), CAST(min(f) AS BIGINT) FROM pr GROUP BY k HAVING count(*) > 1
"""

DUPLICATE_EXPORTS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM sales_records GROUP BY ALL)
SELECT id, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical
FROM v GROUP BY id HAVING sum(n) > 1
"""

LATE_DATES_SQL = f"""
WITH r AS (
  SELECT DISTINCT id, sale_date, datediff('day', DATE '1970-01-01', TRY_CAST(sale_date AS DATE)) AS day
  FROM sales_records),
s AS (
  SELECT CAST(greatest(1, coalesce(floor(2 * count(*) / (max(day) - min(day) + 1)), 0))
              AS BIGINT) AS block
  FROM r WHERE day IS NOT NULL),
b AS (SELECT r.*, CAST(floor(r.id / s.block) AS BIGINT) AS blk, s.block FROM r, s),
m AS (SELECT blk, median(day) AS median_day FROM b GROUP BY blk)
SELECT b.id, b.sale_date, CAST(b.blk * b.block AS BIGINT) AS block_first_id,
       CAST(m.median_day - b.day AS DOUBLE) AS days_before_median
FROM b JOIN m ON m.blk = b.blk
WHERE b.day IS NOT NULL AND m.median_day - b.day >= {LATE_DAYS}
"""
