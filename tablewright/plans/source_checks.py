"""Declared constraints of the source tables, checked as Spark jobs.

Not-null, primary-key and foreign-key declarations come from ``spec.SOURCE_TABLES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import spec as S
from ..operators.quality import check_foreign_keys, check_not_null, check_unique, integrity_report
from ..operators.references import key_references
from ..sources import load_tables

KEYED_TABLES = ("sales_records", "products_v1", "products_v2", "legacy_customers", "legacy_orders",
                "legacy_products", "modern_users", "modern_transactions", "modern_catalog")
REFERENCING = ("legacy_orders", "legacy_customers", "legacy_products", "modern_transactions", "modern_users",
               "modern_catalog", "steps", "runs")
INTEGRITY_TABLES = KEYED_TABLES + ("steps", "runs")


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_not_null_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir, KEYED_TABLES)
    return _union([check_not_null(t[n], S.SOURCE_TABLES[n]) for n in KEYED_TABLES])


def source_unique_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir, KEYED_TABLES)
    return _union([check_unique(t[n], S.SOURCE_TABLES[n].primary_key, n) for n in KEYED_TABLES])


def source_foreign_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir, REFERENCING)
    return check_foreign_keys(t, {n: S.SOURCE_TABLES[n] for n in REFERENCING})


def source_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = load_tables(spark, source_dir, INTEGRITY_TABLES)
    return integrity_report(spark, t, {n: S.SOURCE_TABLES[n] for n in INTEGRITY_TABLES})


def source_key_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the source tables whose values lie within a key, declared as a foreign key or not."""
    t = load_tables(spark, source_dir, INTEGRITY_TABLES)
    return key_references(spark, t, {n: S.SOURCE_TABLES[n] for n in INTEGRITY_TABLES})


# --- reference SQL (DuckDB dialect) ---

_COMPARABLE = [(n, c.name, c.type) for n in INTEGRITY_TABLES for c in S.SOURCE_TABLES[n].columns if c.type in ("bigint", "string")]
_DECLARED = [(n, f.column, f.parent, f.parent_column) for n in INTEGRITY_TABLES for f in S.SOURCE_TABLES[n].foreign_keys]
_REFERRED = sorted({(n, k) for n in INTEGRITY_TABLES for k in S.SOURCE_TABLES[n].primary_key} | {d[2:] for d in _DECLARED})

KEY_REFERENCES_SQL = f"""
WITH cells AS ({" UNION ".join(f"SELECT '{n}' AS tbl, '{c}' AS col, '{kind}' AS kind, CAST({c} AS VARCHAR) AS value FROM {n} WHERE {c} IS NOT NULL"
                               for n, c, kind in _COMPARABLE)}),
columns(tbl, col, kind) AS (VALUES {", ".join(map(str, _COMPARABLE))}),
referred(tbl, col) AS (VALUES {", ".join(map(str, _REFERRED))}),
declared(tbl, col, parent, parent_col) AS (VALUES {", ".join(map(str, _DECLARED))}),
sizes AS (SELECT tbl, col, count(*) AS n FROM cells GROUP BY ALL),
found AS (SELECT c.tbl, c.col, p.tbl AS parent, p.col AS parent_col, count(*) AS n
          FROM cells c JOIN (SELECT * FROM cells SEMI JOIN referred USING (tbl, col)) p USING (kind, value) GROUP BY ALL)
SELECT c.tbl AS child_table, c.col AS child_column, r.tbl AS parent_table, r.col AS parent_column,
       coalesce(s.n, 0) AS n_values, coalesce(f.n, 0) AS n_found, coalesce(f.n, 0) / s.n AS coverage, coalesce(f.n, 0) / k.n AS key_share,
       d.tbl IS NOT NULL AS declared
FROM columns c JOIN (SELECT * FROM columns SEMI JOIN referred USING (tbl, col)) r ON r.kind = c.kind AND (r.tbl, r.col) <> (c.tbl, c.col)
LEFT JOIN sizes s ON (s.tbl, s.col) = (c.tbl, c.col) LEFT JOIN sizes k ON (k.tbl, k.col) = (r.tbl, r.col)
LEFT JOIN found f ON (f.tbl, f.col, f.parent, f.parent_col) = (c.tbl, c.col, r.tbl, r.col)
LEFT JOIN declared d ON (d.tbl, d.col, d.parent, d.parent_col) = (c.tbl, c.col, r.tbl, r.col)
WHERE d.tbl IS NOT NULL OR coalesce(f.n, 0) / s.n >= 0.95
"""

NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls "
    f"FROM {n}"
    for n in KEYED_TABLES for c in S.SOURCE_TABLES[n].required_columns())

UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST({S.SOURCE_TABLES[n].primary_key[0]} AS VARCHAR) AS key_value, "
    f"CAST(count(*) AS BIGINT) AS copies FROM {n} WHERE {S.SOURCE_TABLES[n].primary_key[0]} IS NOT NULL "
    f"GROUP BY {S.SOURCE_TABLES[n].primary_key[0]} HAVING count(*) > 1"
    for n in KEYED_TABLES)

FOREIGN_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS child_table, '{fk.column}' AS fk_column, CAST(c.{S.SOURCE_TABLES[n].columns[0].name} AS VARCHAR) "
    f"AS child_id, CAST(c.{fk.column} AS VARCHAR) AS value FROM {n} c WHERE c.{fk.column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column})"
    for n in REFERENCING for fk in S.SOURCE_TABLES[n].foreign_keys)
