"""Tightening the legacy customer -> order chain.

Customers without a name are rejected; orders whose customer is missing, NULL or
rejected are removed.  Every removal is audited with a compact JSON snapshot of the
identifying fields.  Parents are pruned before children, so an order of a rejected
customer is removed as a cascaded orphan rather than silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec as S
from ..functions import row_json
from ..operators.ids import assign_ids
from ..operators.joins import cascade_prune, find_orphans, keep_referenced
from ..operators.quality import violation_counts
from ..session import output_root
from ..sources import load_tables, publish_and_read

KEPT_CUSTOMERS = S.table(
    "customers", "id bigint, full_name string, contact_email string, phone string, account_type string, "
    "join_date string", not_null=("full_name",), primary_key=("id",), required=("id",))
KEPT_ORDERS = S.table(
    "orders", "id bigint, customer_id bigint, product_code string, total_amount string, order_status string, "
    "order_date string", not_null=("customer_id",), primary_key=("id",), required=("id",),
    foreign_keys=(("customer_id", "customers", "id"),))
AUDIT_LOG = S.table("audit_log", "id bigint, source_table string, original_row_json string, reason string",
                    all_required=True, primary_key=("id",))


def cleanup(customers: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    rejected = customers.filter(F.col("full_name").isNull())
    kept = cascade_prune({"customers": customers, "orders": orders}, [("orders", "customer_id", "customers", "id")],
                         {"customers": F.col("full_name").isNull()})
    on = [("customer_id", "id")]
    orphans = find_orphans(orders, customers, on)
    cascaded = keep_referenced(orders, rejected, on)
    null_key = orders.filter(F.col("customer_id").isNull())

    def audit(df: DataFrame, branch: int, table: str, reason: str, *cols: str) -> DataFrame:
        return df.select(F.lit(branch).alias("branch"), F.col("id").alias("source_id"),
                         F.lit(table).alias("source_table"), row_json(*cols).alias("original_row_json"),
                         F.lit(reason).alias("reason"))

    log = (audit(orphans, 0, "legacy_orders", "orphaned_record", "id", "customer_id")
           .unionByName(audit(rejected, 1, "legacy_customers", "null_name", "id", "full_name"))
           .unionByName(audit(cascaded, 2, "legacy_orders", "cascaded_orphan", "id", "customer_id"))
           .unionByName(audit(null_key, 3, "legacy_orders", "null_key", "id", "customer_id")))
    audit_log = assign_ids(log, ["branch", "source_id"]).select("id", "source_table", "original_row_json", "reason")
    return kept | {"audit_log": audit_log}


def _load(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return load_tables(spark, source_dir, ["legacy_customers", "legacy_orders"])


def legacy_chain_cleanup(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write kept customers, kept orders (customer_id required) and the audit log; publish
    them together once keys, not-null and the order -> customer reference check out.
    Returns the published audit log."""
    t = _load(spark, source_dir)
    tables = cleanup(t["legacy_customers"], t["legacy_orders"])
    specs = {"customers": KEPT_CUSTOMERS, "orders": KEPT_ORDERS, "audit_log": AUDIT_LOG}
    root = output_root(spark, "legacy_chain", out_dir)
    return publish_and_read(spark, tables, root, lambda st: violation_counts(st, specs), "audit_log")


LEGACY_CHAIN_SQL = """
WITH a AS (
  SELECT 0 AS branch, o.id AS k, 'legacy_orders' AS source_table,
         '{"id":' || o.id || ',"customer_id":' || o.customer_id || '}' AS original_row_json, 'orphaned_record' AS reason
  FROM legacy_orders o
  WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM legacy_customers c WHERE c.id = o.customer_id)
  UNION ALL
  SELECT 1, c.id, 'legacy_customers', '{"id":' || c.id || ',"full_name":null}', 'null_name'
  FROM legacy_customers c WHERE c.full_name IS NULL
  UNION ALL
  SELECT 2, o.id, 'legacy_orders', '{"id":' || o.id || ',"customer_id":' || o.customer_id || '}', 'cascaded_orphan'
  FROM legacy_orders o WHERE o.customer_id IN (SELECT id FROM legacy_customers WHERE full_name IS NULL)
  UNION ALL
  SELECT 3, o.id, 'legacy_orders', '{"id":' || o.id || ',"customer_id":null}', 'null_key'
  FROM legacy_orders o WHERE o.customer_id IS NULL)
SELECT CAST(row_number() OVER (ORDER BY branch, k) AS BIGINT) AS id, source_table, original_row_json, reason FROM a
"""
