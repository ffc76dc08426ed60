"""Row positions within groups of any size, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

_LOW = (1 << 33) - 1


def rank_within(df: DataFrame, groups: list[str], order: list[str], name: str = "rank") -> DataFrame:
    """Add ``name``: each row's position from 0 within its group, following ``order``.

    Rows are range-partitioned on groups and order together, so a hot group spans many
    tasks; each partition numbers its own rows, and a small table of rows per partition
    and group gives the offsets.  Rows that tie on everything are interchangeable.
    NULL is a group like any other and sorts last.
    """
    keys = [F.col(c).asc_nulls_last() for c in [*groups, *order]]
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = stored(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                      .withColumn("_row", F.monotonically_increasing_id()), "ranked")
    numbered = numbered.withColumn("_part", F.shiftright("_row", 33)).withColumn("_row", F.col("_row").bitwiseAND(_LOW))
    names = [f"_group{i}" for i in range(len(groups))]
    before = Window.partitionBy(*names).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    parts = (numbered.groupBy(F.col("_part").alias("_at"), *[F.col(c).alias(x) for c, x in zip(groups, names)])
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
             .withColumn("_shift", F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")))
    same = F.col("_part") == F.col("_at")
    for c, x in zip(groups, names):
        same = same & F.col(c).eqNullSafe(F.col(x))
    return numbered.join(parts, same).select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name))
