"""Data quality: routing rows, issue logs and constraint checks.

Each check is a Spark job that returns violations as a DataFrame; publishing code
publishes a table set only when the checks report none.  Repeated-key detection is an
aggregate (partial on the map side) followed by a join of the repeated keys back to
the rows, so a key held by a third of all rows is combined before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..session import checkpoint_dir
from ..spec import TableSpec

#: Up to so many broken values are sent to the rows; with more, both are shuffled.
_FEW = 1_000_000


def split_required(df: DataFrame, cols: Sequence[str], empty_is_missing: bool = False,
                   reason_col: str = "reject_reason") -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, rejected) on NULL -- or NULL or '' -- in ``cols``.

    White-space-only text is not empty.  Rejected rows carry the first failing column's
    reason, e.g. 'null_email' or 'empty_email'.
    """
    reason = None
    for c in cols:
        missing = F.col(c).isNull()
        r = F.when(missing, F.lit(f"null_{c}"))
        if empty_is_missing:
            r = r.when(F.col(c) == "", F.lit(f"empty_{c}"))
        reason = r if reason is None else F.coalesce(reason, r)
    tagged = df.withColumn(reason_col, reason)
    return tagged.filter(F.col(reason_col).isNull()).drop(reason_col), tagged.filter(F.col(reason_col).isNotNull())


def quarantine(df: DataFrame, raw_col: str, parsed: Column, value_col: str,
               reason: str = "invalid_numeric_format", reason_col: str = "error_reason") -> tuple[DataFrame, DataFrame]:
    """Route rows whose ``parsed`` value is non-NULL on with it; the rest aside with a reason.

    Both outputs come from one parse, and together they hold every input row.
    """
    tagged = df.withColumn(value_col, parsed)
    good = tagged.filter(F.col(value_col).isNotNull())
    bad = tagged.filter(F.col(value_col).isNull()).drop(value_col).withColumn(reason_col, F.lit(reason))
    return good, bad


def flag_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], flag_col: str = "issue_type") -> DataFrame:
    """One row per (input row, broken rule); rows break rules while still being migrated."""
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select("*", F.explode(flags).alias(flag_col))


def check_not_null(df: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL count per required column, in one aggregate over the table."""
    cols = list(columns) if columns is not None else spec.required_columns()
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, nulls)").select(
        F.lit(spec.name).alias("table_name"), "column_name", F.col("nulls").cast("bigint"))


def _matched(df: DataFrame, found: DataFrame, condition: Column, how: str) -> DataFrame | None:
    """``df`` joined with the usually few rows ``found``; None if there are none.

    These are counted first: planned by guess, the join would shuffle a table of any size for them.
    """
    checkpoint_dir(df.sparkSession)
    found = found.checkpoint()
    n = found.count()
    return df.join(F.broadcast(found) if n <= _FEW else found, condition, how) if n else None


def _may_repeat(df: DataFrame, column: str) -> DataFrame:
    """The rows of ``df`` whose whole number in ``column`` may stand on another row.

    64 neighbouring numbers share one row of bits.  Ids that follow one another, as most do,
    are combined before the shuffle; only where there are more rows than bits can one repeat.
    """
    run, bit = F.shiftright(column, 6), F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")
    crowded = (df.groupBy(run.alias("__run")).agg(F.count(F.lit(1)).alias("n"), F.bit_or(bit).alias("bits"))
               .where(F.col("n") > F.bit_count("bits")).select("__run"))
    rows = _matched(df, crowded, run == F.col("__run"), "left_semi")
    return df.limit(0) if rows is None else rows


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The ``key`` columns of non-NULL keys held by two or more rows, with their number of ``copies``."""
    k = list(key)
    nonnull = df
    for c in k:
        nonnull = nonnull.filter(F.col(c).isNotNull())
    if len(k) == 1 and df.schema[k[0]].dataType == LongType():
        nonnull = _may_repeat(nonnull, k[0])
    return nonnull.groupBy(*k).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def check_unique(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """Non-NULL key values held by two or more rows, as text, with their number of copies."""
    k = list(key)
    dup = repeated_keys(df, k)
    key_text = F.col(k[0]).cast("string") if len(k) == 1 else F.to_json(F.struct(*k))
    return dup.select(F.lit(table_name).alias("table_name"), key_text.alias("key_value"),
                      F.col("copies").cast("bigint"))


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL values of ``child.column`` that no ``parent.parent_column`` holds,
    as ``__orphan``, with their number of rows, ``n``.

    The child's values are made distinct before the anti join, combining on the map side,
    so a value held by a third of the child rows costs one row per task in the shuffle;
    the (usually small) result is then matched back to rows by a join that adaptive
    execution can broadcast.
    """
    values = child.select(F.col(column).alias("__orphan")).filter(F.col("__orphan").isNotNull()).groupBy("__orphan").agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_column).alias("__pk")).distinct()
    return values.join(keys, F.col("__orphan") == F.col("__pk"), "left_anti")


def check_foreign_keys(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Rows breaking a declared foreign key: non-NULL values with no parent row.

    Returns child_table, fk_column, child_id (first column as text) and value as text;
    repeated child rows give repeated rows.
    """
    parts = []
    for name, spec in specs.items():
        if name not in tables:
            continue
        child = tables[name]
        first = child.columns[0]
        for fk in spec.foreign_keys:
            if fk.parent not in tables:
                continue
            bad = orphan_values(child, fk.column, tables[fk.parent], fk.parent_column)
            orphans = child.join(bad, F.col(fk.column) == F.col("__orphan"), "left_semi")
            parts.append(orphans.select(F.lit(name).alias("child_table"), F.lit(fk.column).alias("fk_column"),
                                        F.col(first).cast("string").alias("child_id"),
                                        F.col(fk.column).cast("string").alias("value")))
    return _union(parts)


def constraint_violations(spark: SparkSession, tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec],
                          not_null: Mapping[str, Sequence[str]] | None = None,
                          primary_keys: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Violations per declared constraint: kind, constraint_name, violations.

    not_null counts NULL rows; primary_key and unique count rows whose key or value occurs
    more than once (every such row); foreign_key counts child rows failing the reference.
    """
    parts = []
    for name, spec in specs.items():
        if name not in tables:
            continue
        df = tables[name]
        nn = list(not_null[name]) if not_null is not None else spec.required_columns()
        if nn:
            nulls = check_not_null(df, spec, nn)
            parts.append(nulls.select(F.lit("not_null").alias("kind"),
                                      F.concat_ws(".", "table_name", "column_name").alias("constraint_name"),
                                      F.col("nulls").alias("violations")))
        pk = list(primary_keys[name]) if primary_keys is not None and name in primary_keys else (
            list(spec.primary_key) if primary_keys is None else [])
        for kind, key in [("primary_key", pk), *[("unique", [c]) for c in spec.unique]]:
            if key:
                parts.append(check_unique(df, key, name).agg(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("violations"))
                             .select(F.lit(kind).alias("kind"), F.lit(f"{name}.{'.'.join(key)}").alias("constraint_name"), "violations"))
    for name, spec in specs.items():
        for fk in spec.foreign_keys if name in tables else ():
            if fk.parent in tables:
                parts.append(orphan_values(tables[name], fk.column, tables[fk.parent], fk.parent_column)
                             .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
                             .select(F.lit("foreign_key").alias("kind"), F.lit(f"{name}.{fk.column}").alias("constraint_name"), "violations"))
    if not parts:
        return spark.createDataFrame([], "kind string, constraint_name string, violations bigint")
    return _union(parts)


def integrity_report(spark: SparkSession, tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec],
                     **kwargs) -> DataFrame:
    """Violations per constraint plus one verdict, all_ok, equal on every row."""
    v = constraint_violations(spark, tables, specs, **kwargs)
    # The verdict is a window over the whole per-constraint report: one row per declared
    # constraint, so the single partition it needs is small, and the report's plan runs
    # once instead of again inside a scalar subquery.
    everything = Window.partitionBy()
    return v.withColumn("all_ok", F.coalesce(F.bool_and(F.col("violations") == 0).over(everything), F.lit(True)))


def violation_counts(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Per table: row_count and violations, the rows breaking any target constraint.

    A row counts once when it has a NULL in a required column, a primary-key or unique
    value that appears on another row, or a non-NULL foreign key with no parent.
    """
    parts = []
    for name, spec in specs.items():
        df = tables[name]
        flags = []
        req = spec.required_columns()
        bad = F.lit(False)
        for c in req:
            bad = bad | F.col(c).isNull()
        checked = df
        for i, key in enumerate([spec.primary_key] + [(u,) for u in spec.unique]):
            if not key:
                continue
            k = list(key)
            dups = repeated_keys(df, k).select(*[F.col(c).alias(f"__d{i}_{c}") for c in k], F.lit(True).alias(f"__dup{i}"))
            cond = reduce(and_, [F.col(c) == F.col(f"__d{i}_{c}") for c in k])
            found = _matched(checked, dups, cond, "left")
            if found is not None:
                checked = found
                flags.append(F.coalesce(F.col(f"__dup{i}"), F.lit(False)))
        for j, fk in enumerate(spec.foreign_keys):
            orphans = (orphan_values(df, fk.column, tables[fk.parent], fk.parent_column)
                       .select(F.col("__orphan").alias(f"__fk{j}"), F.lit(True).alias(f"__orphan{j}")))
            found = _matched(checked, orphans, F.col(fk.column) == F.col(f"__fk{j}"), "left")
            if found is not None:
                checked = found
                flags.append(F.coalesce(F.col(f"__orphan{j}"), F.lit(False)))
        for f in flags:
            bad = bad | f
        parts.append(checked.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                                 F.count_if(bad).cast("bigint").alias("violations"))
                     .select(F.lit(name).alias("table_name"), "row_count", "violations"))
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
