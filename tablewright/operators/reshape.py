"""Reshaping: conform to a target schema, conditional update and delete, dimension
extraction, stacking differently shaped sources and restoring soft deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..spec import TableSpec
from .ids import NullsLast, assign_ids


def conform(df: DataFrame, spec: TableSpec, mapping: Mapping[str, Column | str] | None = None) -> DataFrame:
    """Select the spec's columns in order, cast to their declared types.

    ``mapping`` gives the expression for a target column; otherwise a same-named source
    column is used, and a missing column becomes its default or NULL.
    """
    mapping = dict(mapping or {})
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for c in spec.columns:
        if c.name in mapping:
            e = mapping[c.name]
            e = F.col(e) if isinstance(e, str) else e
        elif c.name.lower() in lower:
            e = F.col(lower[c.name.lower()])
        elif c.default is not None:
            e = F.lit(c.default)
        else:
            e = F.lit(None)
        cols.append(e.cast(c.type).alias(c.name))
    return df.select(*cols)


def update_rows(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """UPDATE semantics: rows where ``where`` is true get the assignments, which all see
    the old row; a NULL condition leaves the row unchanged."""
    cond = F.coalesce(where, F.lit(False))
    new = {name: F.when(cond, value).otherwise(F.col(name)) for name, value in assignments.items()}
    return df.withColumns(new).select(*df.columns)


def delete_rows(df: DataFrame, where: Column) -> DataFrame:
    """DELETE semantics: remove rows where ``where`` is true; a NULL condition keeps the row."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def extract_dimension(df: DataFrame, cols: Sequence[str], first_seen: str, id_col: str = "id",
                      rename: Mapping[str, str] | None = None, known: DataFrame | None = None,
                      start: int = 1) -> DataFrame:
    """Distinct tuples of ``cols`` numbered from ``start`` by the smallest ``first_seen`` value.

    Tuples that ``known`` (with the renamed columns) holds are left out; NULLs are equal there.
    The aggregate is partial on the map side, so a hot tuple is combined before the
    shuffle.  ``first_seen`` is returned as ``first_seen``.
    """
    rename = dict(rename or {})
    dim = df.groupBy(*cols).agg(F.min(first_seen).alias("first_seen"))
    if known is not None:
        old = known.select(*[F.col(rename.get(c, c)).alias(f"__known_{c}") for c in cols])
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__known_{c}")) for c in cols])
        dim = dim.join(old, same, "left_anti")
    dim = assign_ids(dim, ["first_seen", *cols], id_col=id_col, start=start)
    return dim.select(id_col, *[F.col(c).alias(rename.get(c, c)) for c in cols], "first_seen")


def union_sources(parts: Sequence[tuple[DataFrame, Mapping[str, Column | str]]], spec: TableSpec,
                  tag_col: str | None = None, tags: Sequence[str] | None = None) -> DataFrame:
    """Conform each source to ``spec`` and stack them, keeping duplicates."""
    out = None
    for i, (df, mapping) in enumerate(parts):
        part = conform(df, spec, mapping)
        if tag_col:
            part = part.withColumn(tag_col, F.lit(tags[i] if tags else str(i)))
        out = part if out is None else out.unionByName(part)
    return out


def restore_deleted(live: DataFrame, log: DataFrame, key: str, log_key: str,
                    mapping: Mapping[str, str], deleted_at: str,
                    flag_col: str = "is_deleted", date_col: str = "deleted_at") -> DataFrame:
    """Add logged deletions back as rows with ``flag_col`` 1 and their date.

    Live rows get 0 and NULL.  Logged rows are keyed by ``log_key`` (the deleted row's
    own key), not by the log's id.  ``mapping`` maps live column -> log column.
    """
    live_cols = [c for c in live.columns]
    live_part = live.select(*live_cols, F.lit(0).cast("bigint").alias(flag_col),
                            F.lit(None).cast("string").alias(date_col))
    log_part = log.select(F.col(log_key).alias(key),
                          *[F.col(mapping[c]).alias(c) for c in live_cols if c != key],
                          F.lit(1).cast("bigint").alias(flag_col),
                          F.col(deleted_at).cast("string").alias(date_col))
    return live_part.unionByName(log_part.select(*live_part.columns))


__all__ = ["NullsLast", "assign_ids", "conform", "delete_rows", "extract_dimension", "restore_deleted",
           "union_sources", "update_rows"]
