"""Order references that miss their user or product only by case or white space, repaired.

The consolidation links orders by exact values, so such an order loses its product or is
dropped.  A reference is repaired only if one parent alone can be meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec as S
from ..functions import py_strip
from ..session import output_root
from ..sources import PublishRefused, load_tables, publish_tables

REFERENCES = (("legacy_orders", "product_code"), ("modern_transactions", "user_uuid"), ("modern_transactions", "item_sku"))


def _plain(value: str) -> Column:
    return F.lower(py_strip(F.col(value)))


def broken_references(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """(value, child_rows, candidates, repaired_value) for each distinct value that no parent has exactly.

    Candidates are the parent values alike in lower case without outer white space; with
    exactly one, the value is repaired to it.  Equal values combine before any shuffle.
    """
    values = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("child_rows"))
    parents = parent.select(F.col(parent_column).alias("parent")).filter("parent IS NOT NULL").distinct()
    alike = parents.groupBy(_plain("parent").alias("plain")).agg(F.count(F.lit(1)).alias("candidates"), F.min("parent").alias("only"))
    return (values.join(parents, F.col("value") == F.col("parent"), "left_anti").withColumn("plain", _plain("value")).join(alike, "plain", "left")
            .select("value", "child_rows", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
                    F.when(F.col("candidates") == 1, F.col("only")).alias("repaired_value")))


def repair(child: DataFrame, column: str, broken: DataFrame) -> DataFrame:
    """``child`` with ``column`` repaired, and the value it had in ``<column>_original``, else NULL."""
    changes = broken.filter("repaired_value IS NOT NULL").select(F.col("value").alias("__value"), "repaired_value")
    kept = [F.coalesce("repaired_value", column).alias(column) if c == column else F.col(c) for c in child.columns]
    return child.join(changes, F.col(column) == F.col("__value"), "left").select(*kept, F.col("__value").alias(f"{column}_original"))


def order_reference_repair(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish both order tables with repaired references; return what was broken.

    Raises ``PublishRefused`` if a table would lose or gain rows.
    """
    sources = load_tables(spark, source_dir, ("legacy_orders", "legacy_products", "modern_transactions", "modern_users", "modern_catalog"))
    tables = {name: sources[name] for name in ("legacy_orders", "modern_transactions")}
    report = None
    for name, column in REFERENCES:
        key = next(k for k in S.SOURCE_TABLES[name].foreign_keys if k.column == column)
        broken = broken_references(sources[name], column, sources[key.parent], key.parent_column)
        tables[name] = repair(tables[name], column, broken)
        rows = broken.select(F.lit(name).alias("child_table"), F.lit(column).alias("fk_column"), "*")
        report = rows if report is None else report.unionByName(rows)

    def same_rows(staged: dict[str, DataFrame]) -> DataFrame:
        counts = [(name, df.count(), sources[name].count()) for name, df in staged.items()]
        return spark.createDataFrame([(name, n, abs(n - before)) for name, n, before in counts], "table_name string, row_count bigint, violations bigint")

    done = publish_tables(spark, tables, output_root(spark, "reference_repair", out_dir), same_rows).collect()  # two rows
    if not done[0]["published"]:
        raise PublishRefused([(r["table_name"], r["row_count"], r["violations"]) for r in done])
    return report


def _repair_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    def plain(value: str) -> str:
        return rf"lower(regexp_replace({value}, '^\s+|\s+$', '', 'g'))"
    return f"""
SELECT '{child}' AS child_table, '{column}' AS fk_column, c.{column} AS value, count(*) AS child_rows, any_value(p.n) AS candidates,
       CASE WHEN any_value(p.n) = 1 THEN any_value(p.only) END AS repaired_value
FROM {child} c, LATERAL (SELECT count(DISTINCT {parent_column}) AS n, min({parent_column}) AS only FROM {parent}
                         WHERE {plain(parent_column)} = {plain(f'c.{column}')}) p
WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL)
GROUP BY c.{column}"""


ORDER_REFERENCE_REPAIR_SQL = " UNION ALL ".join(
    _repair_sql(name, key.column, key.parent, key.parent_column)
    for name, column in REFERENCES for key in S.SOURCE_TABLES[name].foreign_keys if key.column == column)
