"""Gap-free, repeatable surrogate keys (ids 1..n in a given total order).

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id()`` alone leaves gaps that depend on partitioning.
``assign_ids`` range-partitions the rows on the sort key (then a row position, so copies
tying on the whole key can still be split), sorts within each partition and numbers the
rows there.  The numbered rows are checkpointed to the shared checkpoint folder, so the
per-partition counts and the final rows come from one materialisation even if executors
are lost.  A running sum over the (few) partition counts gives each partition's offset,
which is broadcast back; the size of that broadcast is the number of partitions, not the
data.

Rows that tie on the whole order are assumed interchangeable (identical apart from the
id); callers pass an order that is total up to such copies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import checkpoint_dir

SORT_KEY = "__sort_key"
_LOCAL = "__local_pos"
_PART = "__part"
_OFFSET = "__offset"
_TIE = "__tie"
_INDEX_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


class NullsLast:
    """Marks an order column whose NULLs sort after every value."""

    def __init__(self, col: Column | str):
        self.col = F.col(col) if isinstance(col, str) else col


def nulls_last(col: Column | str) -> NullsLast:
    return NullsLast(col)


def _sort_fields(order_by: Sequence[Column | str | NullsLast]) -> list[Column]:
    fields = []
    for i, key in enumerate(order_by):
        if isinstance(key, NullsLast):
            fields.append(key.col.isNull().alias(f"k{i}_null"))
            fields.append(key.col.alias(f"k{i}"))
        else:
            c = F.col(key) if isinstance(key, str) else key
            fields.append(c.alias(f"k{i}"))
    return fields


def assign_ids(df: DataFrame, order_by: Sequence[Column | str | NullsLast], id_col: str = "id",
               start: int = 1, partitions: int | None = None) -> DataFrame:
    """Return ``df`` with ``id_col`` = start, start+1, ... following ``order_by`` ascending.

    NULLs sort first unless the key is wrapped in ``nulls_last``.  The id column is put
    first.  ``partitions`` defaults to the session's shuffle partitions.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_cols = [F.col(id_col)] + [F.col(c) for c in df.columns if c != id_col]
    key, tie = F.col(SORT_KEY).asc(), F.col(_TIE).asc()
    ranked = (df.withColumn(SORT_KEY, F.struct(*_sort_fields(order_by)))
              .withColumn(_TIE, F.monotonically_increasing_id())
              .repartitionByRange(parts, key, tie).sortWithinPartitions(key, tie).drop(_TIE)
              .withColumn(_LOCAL, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col(_LOCAL), _INDEX_BITS)
    counts = ranked.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("n"))
    # One row per range partition: bounded by ``parts``, so a single-task window and a
    # broadcast are safe here.
    offsets = counts.select(
        _PART,
        (F.sum("n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias(_OFFSET))
    offsets = offsets.fillna(0, subset=[_OFFSET])
    local = F.col(_LOCAL).bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    numbered = (ranked.withColumn(_PART, part)
                .join(F.broadcast(offsets), _PART)
                .withColumn(id_col, (F.col(_OFFSET) + local + F.lit(start)).cast("bigint")))
    return numbered.select(*out_cols)


def running_totals(df: DataFrame, order_by: Sequence[Column | str | NullsLast], weight: str, name: str) -> DataFrame:
    """Return ``df`` with ``name``, the sum of the bigint ``weight`` over all rows before each in ``order_by``.

    Works as ``assign_ids`` does: each range partition adds up its own sorted rows, and the few
    partition sums give the offsets.  Rows that tie come in any order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at, names = df.columns.index(weight), [*df.columns, name]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            after = total + np.cumsum(batch.column(at).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(after - batch.column(at).to_numpy())], names)
            total = int(after[-1]) if len(after) else total

    key, tie = F.col(SORT_KEY).asc(), F.col(_TIE).asc()
    summed = (df.withColumn(SORT_KEY, F.struct(*_sort_fields(order_by))).withColumn(_TIE, F.monotonically_increasing_id())
              .repartitionByRange(parts, key, tie).sortWithinPartitions(key, tie).drop(SORT_KEY, _TIE)
              .mapInArrow(add_up, StructType([*df.schema.fields, StructField(name, LongType())]))
              .withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    offsets = summed.groupBy(_PART).agg(F.sum(weight).alias("n")).select(_PART, F.coalesce(F.sum("n").over(before), F.lit(0)).alias(_OFFSET))
    return summed.join(F.broadcast(offsets), _PART).withColumn(name, F.col(name) + F.col(_OFFSET)).select(*names)


def leave_unnumbered(df: DataFrame, order_by: Sequence[Column | str | NullsLast], id_col: str = "id", start: int = 1) -> DataFrame:
    """Stands in for ``assign_ids`` where only the number of rows matters: the ids are NULL,
    so nothing is sorted, stored or counted for them."""
    return df.select(F.lit(None).cast("bigint").alias(id_col), *[c for c in df.columns if c != id_col])
