"""Which columns refer to which keys, told from the values alone.

Tables from an export often come without foreign keys.  A column can only refer to a key if
nearly all its values occur there, so the overlap of values shows which keys to declare, and
which declared ones the data no longer keep.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import TableSpec

_KINDS = {"bigint": "number", "int": "number", "string": "text"}
_WORD = 64
#: Longer texts are compared by their SHA-256, so that they take no more room than short ones.
_LONGEST = 64


def _keys(specs: Mapping[str, TableSpec]) -> set[tuple[str, str]]:
    """Columns that others may refer to: single primary keys, unique columns, targets of foreign keys."""
    keys = {(name, s.primary_key[0]) for name, s in specs.items() if len(s.primary_key) == 1}
    keys |= {(name, c) for name, s in specs.items() for c in s.unique}
    return keys | {(f.parent, f.parent_column) for s in specs.values() for f in s.foreign_keys if f.parent in specs}


def key_references(spark: SparkSession, tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec],
                   least_coverage: float = 0.95) -> DataFrame:
    """Columns with at least ``least_coverage`` of their distinct values in a key, and every declared foreign key.

    Columns: child_table, child_column, parent_table, parent_column, n_values (distinct values
    of the child), n_found (those that the key has), coverage (n_found / n_values; NULL if the
    child has no values), key_share (share of the key's values that the child uses; NULL if the
    key has none) and declared.  Whole numbers compare with whole numbers and texts with texts;
    other types refer to nothing.  NULLs and repeated values do not count.  A column does not
    refer to itself.  High coverage allows a reference but does not prove it: small numbers lie
    within any run of ids, which a low key_share gives away.

    Each distinct value is shuffled once, with one bit for each column that has it, whatever the
    number of columns; pairs of columns are then counted from the few combinations of bits.
    """
    columns = [(name, c.name, _KINDS[c.type]) for name in tables for c in specs[name].columns if c.type in _KINDS]
    place = {(table, column): i for i, (table, column, _) in enumerate(columns)}
    words = [f"columns_{w}" for w in range(len(columns) // _WORD + 1)]
    values = None
    for name, rows in tables.items():
        cells = []
        for i, (table, column, kind) in enumerate(columns):
            if table == name:
                value = F.col(f"`{column}`").cast("string")
                value = F.when(F.length(value) > _LONGEST, F.sha2(value, 256)).otherwise(value)
                cells.append(F.struct(F.lit(kind).alias("kind"), value.alias("value"), F.lit(i).alias("column")))
        if cells:
            part = rows.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").where("value IS NOT NULL")
            values = part if values is None else values.unionByName(part)
    schema = ("child int, parent int, child_table string, child_column string, parent_table string, parent_column string, declared boolean")
    keys = _keys(specs)
    declared = {(place.get((name, f.column)), place.get((f.parent, f.parent_column))) for name, s in specs.items() for f in s.foreign_keys}
    pairs = [(i, place[key], table, column, *key, (i, place[key]) in declared)
             for i, (table, column, kind) in enumerate(columns) for key in sorted(keys & set(place))
             if i != place[key] and kind == columns[place[key]][2]]
    candidates = spark.createDataFrame(pairs, schema)
    if values is None:
        values = spark.createDataFrame([], "kind string, value string, column int")

    bit = F.expr(f"shiftleft(1L, column % {_WORD})")
    holders = values.groupBy("kind", "value").agg(
        *[F.bit_or(F.when(F.floor(F.col("column") / _WORD) == w, bit).otherwise(F.lit(0).cast("long"))).alias(word)
          for w, word in enumerate(words)])
    held = F.expr(f"filter(sequence(0, {max(len(columns) - 1, 0)}), i -> "
                  f"getbit(element_at(array({', '.join(words)}), CAST(i DIV {_WORD} AS INT) + 1), i % {_WORD}) = 1)")
    together = holders.groupBy(*words).agg(F.count(F.lit(1)).alias("n")).select(held.alias("columns"), "n")
    shared = (together.select(F.explode("columns").alias("child"), "columns", "n")
              .select("child", F.explode("columns").alias("parent"), "n")
              .groupBy("child", "parent").agg(F.sum("n").alias("n_found")))
    size = shared.where("child = parent")
    found = (candidates.join(shared, ["child", "parent"], "left")
             .join(size.select("child", F.col("n_found").alias("n_values")), "child", "left")
             .join(size.select("parent", F.col("n_found").alias("n_keys")), "parent", "left")
             .fillna(0, ["n_found", "n_values"]))
    share = F.col("n_found") / F.nullif(F.col("n_values"), F.lit(0))
    return (found.select("child_table", "child_column", "parent_table", "parent_column", "n_values", "n_found",
                         share.alias("coverage"), (F.col("n_found") / F.col("n_keys")).alias("key_share"), "declared")
            .where(F.col("declared") | (F.col("coverage") >= least_coverage)))
