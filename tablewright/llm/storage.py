"""Intermediate tables in the cluster's shared checkpoint folder, and filters over them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir


#: Frees a query's shuffle files as it ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows that Python workers get at a time.  Rows with texts are large, and each worker keeps the memory that it once took.
_BATCH_ROWS, _MOST_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def _setting(spark: SparkSession, name: str, value: str, default: str) -> Iterator[None]:
    before = spark.conf.get(name, default)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def freed_shuffles(spark: SparkSession):
    """Queries run within it, whose results are written or collected, leave no shuffle files behind."""
    return _setting(spark, _FREE_SHUFFLES, "true", "false")


def small_batches(spark: SparkSession):
    """Queries run within it hand rows to Python in batches of at most ``_MOST_ROWS``."""
    rows = int(spark.conf.get(_BATCH_ROWS))
    return _setting(spark, _BATCH_ROWS, str(min(rows, _MOST_ROWS) if rows > 0 else _MOST_ROWS), str(rows))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Cuts the lineage in a way that survives lost executors and gives later joins true
    table sizes.  ``release`` deletes the table; the folder's owner clears what is left.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    with freed_shuffles(spark), small_batches(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` made, once all that reads them is itself stored."""
    for table in tables:
        spark, folder = table.sparkSession, _folders.pop(table)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def membership_bits(df: DataFrame, column: str, log2_bits: int = 26) -> np.ndarray:
    """A bit array of ``2**log2_bits`` bits with the bit of every 64-bit hash in ``column`` set.

    Its size is fixed (8 MB by default), so it may be broadcast at any input size.  It
    only spares rows a shuffle: hashes that are not in the column may pass, none that is
    in it fails, and an exact join follows.
    """
    position = F.col(column).bitwiseAND(F.lit((1 << log2_bits) - 1))
    rows = (df.select(F.shiftright(position, 5).cast("int").alias("word"),
                      F.expr(f"shiftleft(1L, cast({column} & 31 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(1 << (log2_bits - 5), np.uint32)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
    return bits


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the column that ``membership_bits`` read."""
    position = hashes & np.uint64(len(bits) * 32 - 1)
    return (bits[position >> np.uint64(5)] >> (position & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, text) of the wanted documents and a few others, by a filter of fixed size; an exact join follows."""
    spark = docs.sparkSession
    bits = spark.sparkContext.broadcast(membership_bits(wanted.select(F.xxhash64("doc_id").alias("h")), "h", 23))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = may_contain(bits.value, batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(hit)) for c in batch.columns[1:]], ["doc_id", "text"])

    hashed = docs.select(F.xxhash64("doc_id").alias("h"), "doc_id", "text")
    return hashed.mapInArrow(run, "doc_id long, text string")
