"""Describing, counting, previewing and querying the source table set, and applying a
user's conditional UPDATE or DELETE to a table as a staged, validated rewrite."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec as S
from ..operators.reshape import delete_rows, update_rows
from ..session import output_root
from ..sources import PublishRefused, catalog, load_table, load_tables, preview, read_published, rewrite_table, row_counts, \
    run_sql
from ..sources.publish import new_run_tag
from ..sources.tables import stored_table

MIGRATION_TABLES = ("sales_records", "legacy_customers", "legacy_orders", "legacy_products", "modern_users",
                    "modern_transactions", "modern_catalog", "staging_data", "products_v1", "products_v2", "runs",
                    "steps")


def table_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns as the files hold them, so that drift from the declared schema shows."""
    return catalog(spark, {n: stored_table(spark, source_dir, n) for n in MIGRATION_TABLES})


def table_row_counts(spark: SparkSession, source_dir: str,
                     names: Sequence[str] = MIGRATION_TABLES + ("inventory",)) -> DataFrame:
    found = {n.lower(): stored_table(spark, source_dir, n.lower()) for n in names}
    return row_counts(spark, {n: df for n, df in found.items() if df is not None}, names)


def table_preview(spark: SparkSession, source_dir: str, table: str = "legacy_orders", n: int = 50) -> DataFrame:
    return preview(load_table(spark, source_dir, table), n)


# A user's query over the step log: how long each run's steps go on from the first
# without a gap.  A step without a next one ends a stretch; the first such step ends the
# first stretch.  The join is by run and step, so a long run spreads over many tasks.
GAPLESS_STEPS_SQL = """
WITH s AS (SELECT DISTINCT run_id, step FROM steps WHERE step IS NOT NULL),
  stretches AS (
    SELECT s.run_id, s.step, CASE WHEN n.step IS NULL THEN s.step END AS last_step
    FROM s LEFT JOIN s n ON n.run_id IS NOT DISTINCT FROM s.run_id AND n.step = s.step + 1)
SELECT run_id, CAST(min(last_step) - min(step) + 1 AS BIGINT) AS gapless_steps, min(last_step) AS last_gapless_step
FROM stretches GROUP BY run_id
"""


def ad_hoc_sql(spark: SparkSession, source_dir: str, query: str = GAPLESS_STEPS_SQL) -> DataFrame:
    return run_sql(spark, load_tables(spark, source_dir, MIGRATION_TABLES), query)


def _check(report: DataFrame) -> None:
    rows = report.collect()  # one row per rewritten table
    if not all(r["published"] for r in rows):
        raise PublishRefused([(r["table_name"], r["row_count"], r["violations"]) for r in rows])


def _current(spark: SparkSession, source_dir: str, table: str, out_dir: str | None) -> tuple[str, DataFrame]:
    """Where changes of ``table`` go, and its rows: as last published there, else as in the source.
    Without ``out_dir`` the change stands alone, in a folder of its own."""
    root = out_dir.rstrip("/") if out_dir else f"{output_root(spark, 'rewrites')}/{new_run_tag()}"
    try:
        return root, read_published(spark, root, table)
    except FileNotFoundError:
        return root, load_table(spark, source_dir, table)


def apply_update(spark: SparkSession, source_dir: str, table: str, where: str, assignments: Mapping[str, str],
                 out_dir: str | None = None) -> DataFrame:
    """UPDATE ``table`` SET assignments WHERE where (Spark SQL expressions), then publish
    the rewritten table if its primary key is still unique and required columns filled.
    Changes published under the same ``out_dir`` build on each other."""
    root, df = _current(spark, source_dir, table, out_dir)
    rewritten = update_rows(df, F.expr(where), {k: F.expr(v) for k, v in assignments.items()})
    _check(rewrite_table(spark, table, rewritten, S.SOURCE_TABLES.get(table), root))
    return read_published(spark, root, table)


def apply_delete(spark: SparkSession, source_dir: str, table: str, where: str,
                 out_dir: str | None = None) -> DataFrame:
    """DELETE FROM ``table`` WHERE where; a NULL condition keeps the row.  Publishes the
    remaining rows after the table's key checks.  Builds on earlier changes as updates do."""
    root, df = _current(spark, source_dir, table, out_dir)
    _check(rewrite_table(spark, table, delete_rows(df, F.expr(where)), S.SOURCE_TABLES.get(table), root))
    return read_published(spark, root, table)


# Example change requests over the legacy system: normalise order status spelling, and
# drop modern transactions with a negative amount.
STATUS_UPDATE_WHERE = "order_status <> lower(trim(order_status))"
STATUS_UPDATE_SET = {"order_status": "lower(trim(order_status))"}
NEGATIVE_DELETE_WHERE = "amount < 0"


def conditional_update(spark: SparkSession, source_dir: str) -> DataFrame:
    return apply_update(spark, source_dir, "legacy_orders", STATUS_UPDATE_WHERE, STATUS_UPDATE_SET)


def conditional_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    return apply_delete(spark, source_dir, "modern_transactions", NEGATIVE_DELETE_WHERE)


CONDITIONAL_UPDATE_SQL = """
SELECT id, customer_id, product_code, total_amount,
       CASE WHEN order_status <> lower(trim(order_status)) THEN lower(trim(order_status)) ELSE order_status END
         AS order_status,
       order_date
FROM legacy_orders
"""

CONDITIONAL_DELETE_SQL = "SELECT * FROM modern_transactions WHERE NOT coalesce(amount < 0, false)"

TABLE_PREVIEW_SQL = """
SELECT *, (SELECT CAST(count(*) AS BIGINT) FROM legacy_orders) AS total_rows
FROM legacy_orders ORDER BY id NULLS FIRST LIMIT 50
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS exists FROM {n}" for n in MIGRATION_TABLES]
    + ["SELECT 'inventory', CAST(0 AS BIGINT), false"])
