"""Text exports of the legacy orders, loaded while others load too; broken lines go aside.

Each export is a load of its own that appends good orders to one table and broken lines to
another, together or not at all.  Loads don't wait for each other, and one that is run again
adds nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec as S
from ..sources.lines import BAD_LINE, read_json_lines
from ..sources.publish import Version, add_load, published


def load_export(spark: SparkSession, path: str, root: str, load: str) -> Version:
    """Append the export at ``path`` to the tables ``legacy_orders`` and ``broken_lines`` under ``root``.

    Raises ``PublishRefused`` if the written rows don't add up to the lines of the export.
    """
    rows = read_json_lines(spark, path, S.LEGACY_ORDERS)
    lines = spark.read.text(path, lineSep="\n").count()

    def add_up(staged: dict[str, DataFrame]) -> DataFrame:
        counts = {name: df.count() for name, df in staged.items()}
        return spark.createDataFrame([(name, n, abs(lines - sum(counts.values()))) for name, n in counts.items()],
                                     "table_name string, row_count bigint, violations bigint")

    tables = {"legacy_orders": rows.filter(F.col(BAD_LINE).isNull()).drop(BAD_LINE),
              "broken_lines": rows.filter(F.col(BAD_LINE).isNotNull()).select(BAD_LINE, F.lit(load).alias("load"))}
    return add_load(spark, root, load, lambda _: tables, add_up, {"legacy_orders": S.LEGACY_ORDERS})


def load_exports(spark: SparkSession, exports: Mapping[str, str], root: str) -> DataFrame:
    """Load all ``exports`` (load name: path) at the same time; return every line of ``root``'s tables.

    Good lines have their values and no bad_line, broken ones the reverse.
    """
    with ThreadPoolExecutor(len(exports)) as pool:
        for done in [pool.submit(load_export, spark, path, root, load) for load, path in exports.items()]:
            done.result()
    version = published(spark, root)
    return version.read(spark, "legacy_orders").unionByName(version.read(spark, "broken_lines").select(BAD_LINE), allowMissingColumns=True)
