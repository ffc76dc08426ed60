"""Legacy + modern systems -> unified_customers, unified_products, unified_orders and an
issue log.

Customers merge on exact email in one full outer join (instead of two anti joins and an
inner join).  NULL emails are split off first: they can never match, and would all hash
into one shuffle partition.  Orders link to unified customers through the legacy id,
or for modern transactions through the user's uuid or email; that OR-condition is
evaluated as two equi-joins, the second excluding pairs the first already matched, so
it never degenerates into a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import spec as S
from ..functions import lenient_number, map_codes
from ..functions.numbers import is_clean_money
from ..functions.text import py_strip
from ..operators.ids import assign_ids
from ..operators.joins import join_any_key, lookup_optional
from ..operators.quality import flag_rows, violation_counts
from ..operators.reshape import union_sources
from ..session import output_root
from ..sources import load_tables, publish_tables

# Subscription tier codes of the modern system and their labels; anything else is 'free'.
TIER_LABELS = {1: "free", 2: "basic", 3: "premium", 4: "enterprise"}
# Modern transaction status codes and their labels; anything else is 'unknown'.
STATUS_LABELS = {1: "pending", 2: "processing", 3: "complete", 4: "failed", 5: "refunded"}

SOURCES = ("legacy_customers", "legacy_orders", "legacy_products", "modern_users", "modern_transactions",
           "modern_catalog")

#: Source orders that one task of the control totals compares with their unified rows.
_ORDERS_PER_TASK = 1 << 18

_CUSTOMER_COLS = ["id", "legacy_id", "modern_uuid", "name", "email", "phone", "tier", "source", "created_at"]


def unified_customers(legacy: DataFrame, modern: DataFrame) -> DataFrame:
    lg = legacy.select(
        F.col("id").alias("legacy_id"), F.col("full_name").alias("l_name"),
        F.col("contact_email").alias("l_email"), F.col("phone").alias("l_phone"),
        F.col("account_type").alias("l_type"), F.col("join_date").alias("l_created"))
    md = modern.select(
        F.col("uuid").alias("modern_uuid"), F.col("display_name").alias("m_name"),
        F.col("email_address").alias("m_email"), F.col("subscription_tier").alias("m_tier"),
        F.col("created_at").alias("m_created"))
    legacy_null = lg.filter(F.col("l_email").isNull())
    lk = lg.filter(F.col("l_email").isNotNull())
    mk = md.filter(F.col("m_email").isNotNull())
    # An inner join for the pairs plus two anti joins against distinct emails, rather
    # than one full outer join: adaptive execution can split a skewed partition of an
    # inner or anti join but not of a full outer one, and a mailbox shared by many
    # customers on both sides yields all of their pairs.
    both = lk.join(mk, F.col("l_email") == F.col("m_email"), "inner")
    legacy_only = lk.join(mk.select("m_email").distinct(), F.col("l_email") == F.col("m_email"), "left_anti")
    modern_only = mk.join(lk.select("l_email").distinct(), F.col("m_email") == F.col("l_email"), "left_anti")
    tier = map_codes("m_tier", TIER_LABELS, "free")

    def legacy_side(df: DataFrame, src_branch) -> DataFrame:
        return df.select(
            F.col("legacy_id"), F.col("modern_uuid") if "modern_uuid" in df.columns
            else F.lit(None).cast("string").alias("modern_uuid"),
            F.col("l_name").alias("name"), F.col("l_email").alias("email"), F.col("l_phone").alias("phone"),
            F.coalesce(F.col("l_type"), F.lit("free")).alias("tier"),
            F.lit("legacy").alias("source"), F.col("l_created").alias("created_at"),
            F.lit(src_branch).alias("branch"))

    pairs = both.select(
        "legacy_id", "modern_uuid", F.col("l_name").alias("name"), F.col("l_email").alias("email"),
        F.col("l_phone").alias("phone"), tier.alias("tier"), F.lit("both").alias("source"),
        F.col("l_created").alias("created_at"), F.lit(2).alias("branch"))
    modern_rows = modern_only.select(
        F.lit(None).cast("bigint").alias("legacy_id"), "modern_uuid", F.col("m_name").alias("name"),
        F.col("m_email").alias("email"), F.lit(None).cast("string").alias("phone"), tier.alias("tier"),
        F.lit("modern").alias("source"), F.col("m_created").alias("created_at"), F.lit(1).alias("branch"))
    rows = legacy_side(legacy_only, 0).unionByName(modern_rows).unionByName(pairs)
    rows = rows.unionByName(legacy_side(legacy_null, 0))
    numbered = assign_ids(rows, ["branch", "legacy_id", "modern_uuid"])
    return numbered.select(*_CUSTOMER_COLS)


def unified_products(legacy_products: DataFrame, catalog: DataFrame) -> DataFrame:
    stacked = union_sources([(legacy_products, {"title": "description", "price": lenient_number("unit_price")}),
                             (catalog, {"code": "sku", "price": "base_price"})],
                            S.UNIFIED_PRODUCTS, "source", ["legacy", "modern"])
    # The tags sort legacy products first.
    return assign_ids(stacked.drop("id"), ["source", "code"]).select("id", "code", "title", "price", "source")


def _modern_customer_links(tx_users: DataFrame, customers: DataFrame) -> DataFrame:
    """(tx id, customer id) pairs: customer's uuid equals the user's, or emails are equal.

    Two equi-joins; the email join drops pairs already linked by uuid, so a customer
    matching both ways counts once.
    """
    cu = customers.select(F.col("id").alias("customer_id"), F.col("modern_uuid").alias("c_uuid"),
                          F.col("email").alias("c_email"))
    return join_any_key(tx_users, cu, [("user_uuid", "c_uuid"), ("u_email", "c_email")]).drop("c_uuid", "c_email")


def _linked_orders(t: dict[str, DataFrame], customers: DataFrame, products: DataFrame) -> DataFrame:
    """Rows of the unified orders before they get ids, with the ``order_id`` of their source order."""
    legacy_ids = t["legacy_customers"].select(F.col("id").alias("lc_id"))
    lo = t["legacy_orders"].join(legacy_ids, F.col("customer_id") == F.col("lc_id"), "left_semi")
    lcust = customers.filter(F.col("legacy_id").isNotNull()).select(
        F.col("id").alias("uc_id"), F.col("legacy_id").alias("uc_legacy"))
    legacy_linked = lo.join(lcust, F.col("customer_id") == F.col("uc_legacy"), "inner")
    legacy_part = (lookup_optional(legacy_linked, products, "product_code", "code", "product_id")
                   .select(F.col("id").alias("order_id"), F.col("uc_id").alias("customer_id"), "product_id",
                           lenient_number("total_amount").alias("amount"), F.lit("USD").alias("currency"),
                           F.col("order_status").alias("status"), F.col("order_date"),
                           F.lit("legacy").alias("source"), F.lit(0).alias("branch")))
    tx_users = _tx_with_users(t)
    modern_part = (lookup_optional(_modern_customer_links(tx_users, customers), products, "item_sku", "code", "product_id")
                   .select(F.col("tx_id").alias("order_id"), "customer_id", "product_id",
                           F.col("amount"), F.coalesce(F.col("currency"), F.lit("USD")).alias("currency"),
                           map_codes("tx_status", STATUS_LABELS, "unknown").alias("status"),
                           F.col("tx_created").alias("order_date"), F.lit("modern").alias("source"),
                           F.lit(1).alias("branch")))
    return legacy_part.unionByName(modern_part)


def unified_orders(t: dict[str, DataFrame], customers: DataFrame, products: DataFrame, number=assign_ids) -> DataFrame:
    numbered = number(_linked_orders(t, customers, products), ["branch", "order_id", "customer_id", "product_id"])
    return numbered.select("id", "customer_id", "product_id", "amount", "currency", "status", "order_date",
                           "source")


def control_totals(t: dict[str, DataFrame], customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders and money per source and currency: in the sources, lost, counted again, and unified.

    The unified rows are counted per source order first, so a source order is joined to one row
    however often it was multiplied.  A missing amount adds 0.

    Orders are dealt over as many tasks as their number asks for.  By size alone they would go
    to few: ids compress so well that a small file of them fills the memory of a task.
    """
    orders = (t["legacy_orders"].select(F.lit("legacy").alias("source"), F.col("id").alias("order_id"),
                                        lenient_number("total_amount").alias("amount"), F.lit("USD").alias("currency"))
              .unionByName(t["modern_transactions"].select(
                  F.lit("modern").alias("source"), F.col("id").alias("order_id"), "amount",
                  F.coalesce("currency", F.lit("USD")).alias("currency"))))
    parts = max(int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions")), orders.count() // _ORDERS_PER_TASK + 1)
    copies = (_linked_orders(t, customers, products).select("source", "order_id").repartition(parts, "source", "order_id")
              .groupBy("source", "order_id").agg(F.count(F.lit(1)).alias("copies")))
    counted = orders.repartition(parts, "source", "order_id").join(copies, ["source", "order_id"], "left").withColumns(
        {"copies": F.coalesce("copies", F.lit(0)), "amount": F.coalesce("amount", F.lit(0.0))})
    times = {"source": F.lit(1), "lost": (F.col("copies") == 0).cast("int"),
             "extra": F.greatest(F.col("copies") - 1, F.lit(0)), "unified": F.col("copies")}
    names = {"source": "source_orders", "lost": "lost_orders", "extra": "extra_rows", "unified": "unified_rows"}
    return counted.groupBy("source", "currency").agg(*[
        column for name, n in times.items()
        for column in (F.sum(n).cast("bigint").alias(names[name]), F.sum(n * F.col("amount")).alias(f"{name}_amount"))])


def _tx_with_users(t: dict[str, DataFrame]) -> DataFrame:
    users = t["modern_users"].select(F.col("uuid").alias("u_uuid"), F.col("email_address").alias("u_email"))
    tx = t["modern_transactions"].select(F.col("id").alias("tx_id"), "user_uuid", "item_sku", "amount",
                                         "currency", "tx_status", F.col("created_at").alias("tx_created"))
    return tx.join(users, F.col("user_uuid") == F.col("u_uuid"), "inner").drop("u_uuid")


def migration_issues(t: dict[str, DataFrame], number=assign_ids) -> DataFrame:
    legacy = flag_rows(t["legacy_customers"], [("null_email", F.col("contact_email").isNull())]).select(
        F.lit(0).alias("branch"), F.col("id").alias("key"), F.lit("legacy").alias("source_system"),
        F.lit("legacy_customers").alias("source_table"), F.col("id").cast("string").alias("source_id"),
        "issue_type", F.lit("Imported without email").alias("resolution"))
    users = t["modern_users"].select(F.col("uuid").alias("u_uuid"))
    orphans = (t["modern_transactions"].filter(F.col("user_uuid").isNotNull())
               .join(users, F.col("user_uuid") == F.col("u_uuid"), "left_anti")
               .select(F.lit(1).alias("branch"), F.col("id").alias("key"), F.lit("modern").alias("source_system"),
                       F.lit("modern_transactions").alias("source_table"),
                       F.col("id").cast("string").alias("source_id"), F.lit("orphaned_record").alias("issue_type"),
                       F.concat(F.lit("User UUID not found: "), F.col("user_uuid")).alias("resolution")))
    numbered = number(legacy.unionByName(orphans), ["branch", "key"])
    return numbered.select("id", "source_system", "source_table", "source_id", "issue_type", "resolution")


def dropped_rows(t: dict[str, DataFrame]) -> DataFrame:
    """Source rows that reach no unified row, with the reason.

    Every user with an email has a unified customer, so a transaction of a known user lacks
    one exactly when that user has no email.
    """
    null_email = t["modern_users"].filter(F.col("email_address").isNull()).select(
        F.lit("modern_users").alias("source_table"), F.col("uuid").alias("source_id"),
        F.lit("null_email").alias("reason"))
    lo = t["legacy_orders"]
    lc = t["legacy_customers"].select(F.col("id").alias("lc_id"))
    lo_null = lo.filter(F.col("customer_id").isNull()).select(
        F.lit("legacy_orders").alias("source_table"), F.col("id").cast("string").alias("source_id"),
        F.lit("null_key").alias("reason"))
    lo_orphan = (lo.filter(F.col("customer_id").isNotNull())
                 .join(lc, F.col("customer_id") == F.col("lc_id"), "left_anti")
                 .select(F.lit("legacy_orders").alias("source_table"), F.col("id").cast("string").alias("source_id"),
                         F.lit("orphaned_record").alias("reason")))
    tx = t["modern_transactions"]
    users = t["modern_users"].select(F.col("uuid").alias("u_uuid"))
    tx_null = tx.filter(F.col("user_uuid").isNull()).select(
        F.lit("modern_transactions").alias("source_table"), F.col("id").cast("string").alias("source_id"),
        F.lit("null_key").alias("reason"))
    tx_orphan = (tx.filter(F.col("user_uuid").isNotNull())
                 .join(users, F.col("user_uuid") == F.col("u_uuid"), "left_anti")
                 .select(F.lit("modern_transactions").alias("source_table"),
                         F.col("id").cast("string").alias("source_id"), F.lit("orphaned_record").alias("reason")))
    tx_unlinked = (_tx_with_users(t).filter(F.col("u_email").isNull())
                   .select(F.lit("modern_transactions").alias("source_table"),
                           F.col("tx_id").cast("string").alias("source_id"),
                           F.lit("no_unified_customer").alias("reason")))
    return (null_email.unionByName(lo_null).unionByName(lo_orphan).unionByName(tx_null)
            .unionByName(tx_orphan).unionByName(tx_unlinked))


def match_rate(legacy: DataFrame, modern: DataFrame) -> DataFrame:
    emails = (modern.filter(F.col("email_address").isNotNull()).select(F.col("email_address").alias("m_email"))
              .distinct().withColumn("hit", F.lit(True)))
    flagged = legacy.join(emails, F.col("contact_email") == F.col("m_email"), "left")
    return (flagged.groupBy("account_type")
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(F.col("hit").isNotNull()).alias("matched"))
            .select("account_type", F.col("customers").cast("bigint"), F.col("matched").cast("bigint"),
                    (F.col("matched") / F.col("customers")).alias("match_rate")))


def near_miss_emails(legacy: DataFrame, modern: DataFrame) -> DataFrame:
    """Pairs whose emails agree after trimming white space and lower-casing, but not as written."""
    lg = legacy.filter(F.col("contact_email").isNotNull()).select(
        F.col("id").alias("legacy_id"), F.col("contact_email").alias("legacy_email"),
        F.lower(py_strip("contact_email")).alias("k"))
    md = modern.filter(F.col("email_address").isNotNull()).select(
        F.col("uuid").alias("modern_uuid"), F.col("email_address").alias("modern_email"),
        F.lower(py_strip("email_address")).alias("mk"))
    return (lg.join(md, F.col("k") == F.col("mk"), "inner")
            .filter(F.col("legacy_email") != F.col("modern_email"))
            .select("legacy_id", "modern_uuid", "legacy_email", "modern_email"))


def code_collisions(legacy_products: DataFrame, catalog: DataFrame) -> DataFrame:
    return (legacy_products.join(catalog, F.col("code") == F.col("sku"), "inner")
            .select("code", F.col("description").alias("legacy_description"), F.col("title").alias("modern_title")))


def issue_days(t: dict[str, DataFrame]) -> DataFrame:
    """Consolidation issues per source day and issue type, to spot bad export days.

    The day is the date part of the source row's own date: a legacy customer's join
    date for ``null_email``, a transaction's creation time for ``orphaned_record``.
    Issues are the rows of ``migration_issues``; counting needs no ids, so the rows are
    grouped straight from the sources (partial aggregates on the map side).
    """
    legacy = t["legacy_customers"].filter(F.col("contact_email").isNull()).select(
        F.substring("join_date", 1, 10).alias("issue_day"), F.lit("null_email").alias("issue_type"))
    users = t["modern_users"].select(F.col("uuid").alias("u_uuid"))
    orphans = (t["modern_transactions"].filter(F.col("user_uuid").isNotNull())
               .join(users, F.col("user_uuid") == F.col("u_uuid"), "left_anti")
               .select(F.substring("created_at", 1, 10).alias("issue_day"),
                       F.lit("orphaned_record").alias("issue_type")))
    return (legacy.unionByName(orphans).groupBy("issue_day", "issue_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("issues")))


def status_spellings(orders: DataFrame) -> DataFrame:
    """Legacy order statuses by cleaned form (trimmed of spaces, lower case): each raw
    spelling with its rows and the cleaned form's total rows.

    Rows are counted per raw spelling first (combined on the map side, so a hot status
    costs one partial row per task); the total per cleaned form is a window over those
    few spelling counts.
    """
    per_raw = orders.groupBy(F.col("order_status").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    status = F.lower(F.trim(F.col("spelling")))
    total = F.sum("rows").over(Window.partitionBy(status))
    return per_raw.select(status.alias("status"), "spelling", F.col("rows").cast("bigint"),
                          total.cast("bigint").alias("status_rows"))


def build(t: dict[str, DataFrame], number=assign_ids) -> dict[str, DataFrame]:
    """The unified tables; ``number`` gives ids to those that no other table refers to."""
    customers = unified_customers(t["legacy_customers"], t["modern_users"])
    products = unified_products(t["legacy_products"], t["modern_catalog"])
    return {
        "unified_customers": customers,
        "unified_products": products,
        "unified_orders": unified_orders(t, customers, products, number),
        "migration_issues": migration_issues(t, number),
    }


# --- query functions -------------------------------------------------------------

def _load(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return load_tables(spark, source_dir, SOURCES)


def q_unified_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _load(spark, source_dir)
    return unified_customers(t["legacy_customers"], t["modern_users"])


def q_unified_products(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _load(spark, source_dir)
    return unified_products(t["legacy_products"], t["modern_catalog"])


def q_unified_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return build(_load(spark, source_dir))["unified_orders"]


def consolidation_control_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """What order money the consolidation loses or counts more than once."""
    t = _load(spark, source_dir)
    return control_totals(t, unified_customers(t["legacy_customers"], t["modern_users"]),
                          unified_products(t["legacy_products"], t["modern_catalog"]))


def q_consolidation_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    return migration_issues(_load(spark, source_dir))


def q_consolidation_dropped_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _load(spark, source_dir)
    return dropped_rows(t)


def q_customer_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _load(spark, source_dir)
    return match_rate(t["legacy_customers"], t["modern_users"])


def q_near_miss_email_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _load(spark, source_dir)
    return near_miss_emails(t["legacy_customers"], t["modern_users"])


def q_product_code_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _load(spark, source_dir)
    return code_collisions(t["legacy_products"], t["modern_catalog"])


def q_legacy_order_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = _load(spark, source_dir)["legacy_orders"]
    return orders.select("id", F.col("total_amount").alias("raw"), lenient_number("total_amount").alias("amount"),
                         is_clean_money("total_amount").alias("clean"))


def q_consolidation_issue_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return issue_days(_load(spark, source_dir))


def q_order_status_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_spellings(_load(spark, source_dir)["legacy_orders"])


def two_system_consolidation(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the four unified tables, check them on the written files, publish all or none."""
    tables = build(_load(spark, source_dir))
    specs = {s.name: s for s in S.CONSOLIDATION_TARGETS}
    root = output_root(spark, "consolidation", out_dir)
    return publish_tables(spark, tables, root, lambda staged: violation_counts(staged, specs))


# --- reference SQL (DuckDB dialect) stating what the consolidation queries return ---

_LEAD = r"^ *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def _sql_lenient(col: str) -> str:
    cleaned = f"replace(replace({col}, '$', ''), ',', '')"
    prefix = f"regexp_extract({cleaned}, '{_LEAD}', 1)"
    return f"(CASE WHEN {col} IS NULL THEN NULL WHEN {prefix} = '' THEN 0.0 ELSE CAST({prefix} AS DOUBLE) END)"


_TIER_SQL = ("CASE m.subscription_tier WHEN 1 THEN 'free' WHEN 2 THEN 'basic' WHEN 3 THEN 'premium' "
             "WHEN 4 THEN 'enterprise' ELSE 'free' END")

UNIFIED_CUSTOMERS_SQL = f"""
WITH lo AS (
  SELECT l.id AS legacy_id, CAST(NULL AS VARCHAR) AS modern_uuid, l.full_name AS name, l.contact_email AS email,
         l.phone, coalesce(l.account_type, 'free') AS tier, 'legacy' AS source, l.join_date AS created_at, 0 AS branch
  FROM legacy_customers l
  WHERE l.contact_email IS NULL
     OR NOT EXISTS (SELECT 1 FROM modern_users m WHERE m.email_address = l.contact_email)),
mo AS (
  SELECT CAST(NULL AS BIGINT), m.uuid, m.display_name, m.email_address, CAST(NULL AS VARCHAR), {_TIER_SQL},
         'modern', m.created_at, 1
  FROM modern_users m
  WHERE m.email_address IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM legacy_customers l WHERE l.contact_email = m.email_address)),
bo AS (
  SELECT l.id, m.uuid, l.full_name, l.contact_email, l.phone, {_TIER_SQL}, 'both', l.join_date, 2
  FROM legacy_customers l JOIN modern_users m ON l.contact_email = m.email_address),
u AS (SELECT * FROM lo UNION ALL SELECT * FROM mo UNION ALL SELECT * FROM bo)
SELECT CAST(row_number() OVER (ORDER BY branch, legacy_id NULLS FIRST, modern_uuid NULLS FIRST) AS BIGINT) AS id,
       legacy_id, modern_uuid, name, email, phone, tier, source, created_at
FROM u
"""

UNIFIED_PRODUCTS_SQL = f"""
WITH u AS (
  SELECT 0 AS branch, code, description AS title, {_sql_lenient('unit_price')} AS price, 'legacy' AS source
  FROM legacy_products
  UNION ALL
  SELECT 1, sku, title, base_price, 'modern' FROM modern_catalog)
SELECT CAST(row_number() OVER (ORDER BY branch, code) AS BIGINT) AS id, code, title, price, source FROM u
"""

_LINKED_ORDERS_SQL = f"""
WITH uc AS ({UNIFIED_CUSTOMERS_SQL}), up AS ({UNIFIED_PRODUCTS_SQL}),
lg AS (
  SELECT o.id AS order_id, uc.id AS customer_id, up.id AS product_id, {_sql_lenient('o.total_amount')} AS amount,
         'USD' AS currency, o.order_status AS status, o.order_date, 'legacy' AS source, 0 AS branch
  FROM legacy_orders o
  JOIN uc ON uc.legacy_id = o.customer_id
  LEFT JOIN up ON up.code = o.product_code
  WHERE o.customer_id IN (SELECT id FROM legacy_customers)),
md AS (
  SELECT t.id, uc.id, up.id, t.amount, coalesce(t.currency, 'USD'),
         CASE t.tx_status WHEN 1 THEN 'pending' WHEN 2 THEN 'processing' WHEN 3 THEN 'complete'
              WHEN 4 THEN 'failed' WHEN 5 THEN 'refunded' ELSE 'unknown' END,
         t.created_at, 'modern', 1
  FROM modern_transactions t
  JOIN modern_users u ON u.uuid = t.user_uuid
  JOIN uc ON uc.modern_uuid = t.user_uuid OR (u.email_address IS NOT NULL AND uc.email = u.email_address)
  LEFT JOIN up ON up.code = t.item_sku),
a AS (SELECT * FROM lg UNION ALL SELECT * FROM md)"""

UNIFIED_ORDERS_SQL = f"""
{_LINKED_ORDERS_SQL}
SELECT CAST(row_number() OVER (ORDER BY branch, order_id, customer_id, product_id NULLS FIRST) AS BIGINT) AS id,
       customer_id, product_id, amount, currency, status, order_date, source
FROM a
"""

CONTROL_TOTALS_SQL = f"""
{_LINKED_ORDERS_SQL},
o AS (
  SELECT 'legacy' AS source, id, {_sql_lenient('total_amount')} AS amount, 'USD' AS currency FROM legacy_orders
  UNION ALL
  SELECT 'modern', id, amount, coalesce(currency, 'USD') FROM modern_transactions),
numbered AS (SELECT source, currency, amount, row_number() OVER (PARTITION BY source, order_id) AS k FROM a),
u AS (
  SELECT source, currency, count(*) AS n, sum(amount) AS amount, count(*) FILTER (WHERE k > 1) AS extra,
         sum(amount) FILTER (WHERE k > 1) AS extra_amount
  FROM numbered GROUP BY source, currency),
s AS (
  SELECT source, currency, count(*) AS n, sum(amount) AS amount, count(*) FILTER (WHERE lost) AS lost,
         sum(amount) FILTER (WHERE lost) AS lost_amount
  FROM (SELECT o.*, NOT EXISTS (SELECT 1 FROM a WHERE a.source = o.source AND a.order_id = o.id) AS lost FROM o)
  GROUP BY source, currency)
SELECT s.source, s.currency, s.n AS source_orders, coalesce(s.amount, 0) AS source_amount,
       s.lost AS lost_orders, coalesce(s.lost_amount, 0) AS lost_amount,
       coalesce(u.extra, 0) AS extra_rows, coalesce(u.extra_amount, 0) AS extra_amount,
       coalesce(u.n, 0) AS unified_rows, coalesce(u.amount, 0) AS unified_amount
FROM s LEFT JOIN u ON u.source = s.source AND u.currency = s.currency
"""

CONSOLIDATION_ISSUES_SQL = """
WITH a AS (
  SELECT 0 AS branch, id AS k, 'legacy' AS source_system, 'legacy_customers' AS source_table,
         CAST(id AS VARCHAR) AS source_id, 'null_email' AS issue_type, 'Imported without email' AS resolution
  FROM legacy_customers WHERE contact_email IS NULL
  UNION ALL
  SELECT 1, t.id, 'modern', 'modern_transactions', CAST(t.id AS VARCHAR), 'orphaned_record',
         'User UUID not found: ' || t.user_uuid
  FROM modern_transactions t
  WHERE t.user_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM modern_users u WHERE u.uuid = t.user_uuid))
SELECT CAST(row_number() OVER (ORDER BY branch, k) AS BIGINT) AS id, source_system, source_table, source_id,
       issue_type, resolution
FROM a
"""

DROPPED_ROWS_SQL = f"""
WITH uc AS ({UNIFIED_CUSTOMERS_SQL})
SELECT 'modern_users' AS source_table, uuid AS source_id, 'null_email' AS reason
FROM modern_users WHERE email_address IS NULL
UNION ALL
SELECT 'legacy_orders', CAST(id AS VARCHAR), 'null_key' FROM legacy_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'legacy_orders', CAST(o.id AS VARCHAR), 'orphaned_record' FROM legacy_orders o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM legacy_customers c WHERE c.id = o.customer_id)
UNION ALL
SELECT 'modern_transactions', CAST(id AS VARCHAR), 'null_key' FROM modern_transactions WHERE user_uuid IS NULL
UNION ALL
SELECT 'modern_transactions', CAST(t.id AS VARCHAR), 'orphaned_record' FROM modern_transactions t
WHERE t.user_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM modern_users u WHERE u.uuid = t.user_uuid)
UNION ALL
SELECT 'modern_transactions', CAST(t.id AS VARCHAR), 'no_unified_customer'
FROM modern_transactions t JOIN modern_users u ON u.uuid = t.user_uuid
WHERE NOT EXISTS (SELECT 1 FROM uc WHERE uc.modern_uuid = t.user_uuid
                  OR (u.email_address IS NOT NULL AND uc.email = u.email_address))
"""

MATCH_RATE_SQL = """
WITH f AS (
  SELECT l.account_type,
         l.contact_email IS NOT NULL AND EXISTS (
           SELECT 1 FROM modern_users m WHERE m.email_address = l.contact_email) AS hit
  FROM legacy_customers l)
SELECT account_type, CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE hit) AS BIGINT) AS matched,
       count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM f GROUP BY account_type
"""

NEAR_MISS_SQL = r"""
SELECT l.id AS legacy_id, m.uuid AS modern_uuid, l.contact_email AS legacy_email, m.email_address AS modern_email
FROM legacy_customers l JOIN modern_users m
  ON lower(regexp_replace(l.contact_email, '^\s+|\s+$', '', 'g'))
   = lower(regexp_replace(m.email_address, '^\s+|\s+$', '', 'g'))
WHERE l.contact_email <> m.email_address
"""

CODE_COLLISIONS_SQL = """
SELECT p.code, p.description AS legacy_description, c.title AS modern_title
FROM legacy_products p JOIN modern_catalog c ON p.code = c.sku
"""

LEGACY_ORDER_AMOUNTS_SQL = rf"""
SELECT id, total_amount AS raw, {_sql_lenient('total_amount')} AS amount,
       CASE WHEN total_amount IS NULL THEN NULL
            ELSE regexp_matches(trim(replace(replace(total_amount, '$', ''), ',', '')),
                                '^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$') END AS clean
FROM legacy_orders
"""

ORDER_STATUS_SPELLINGS_SQL = """
WITH r AS (SELECT order_status AS spelling, count(*) AS n FROM legacy_orders GROUP BY 1)
SELECT lower(trim(spelling)) AS status, spelling, CAST(n AS BIGINT) AS rows,
       CAST(sum(n) OVER (PARTITION BY lower(trim(spelling))) AS BIGINT) AS status_rows
FROM r
"""

ISSUE_DAYS_SQL = """
WITH i AS (
  SELECT substr(join_date, 1, 10) AS issue_day, 'null_email' AS issue_type FROM legacy_customers
  WHERE contact_email IS NULL
  UNION ALL
  SELECT substr(created_at, 1, 10), 'orphaned_record' FROM modern_transactions t
  WHERE t.user_uuid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM modern_users u WHERE u.uuid = t.user_uuid))
SELECT issue_day, issue_type, CAST(count(*) AS BIGINT) AS issues FROM i GROUP BY 1, 2
"""
