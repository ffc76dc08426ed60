"""Text exports, read under a declared schema; what does not fit is kept as it stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import TableSpec

BAD_LINE = "bad_line"


def _kept(df: DataFrame, spec: TableSpec, bad, line) -> DataFrame:
    """The spec's columns where the line is good, else only the line."""
    return df.select(*[F.when(~bad, F.col(f"row.{c}")).alias(c) for c in spec.column_names], F.when(bad, line).alias(BAD_LINE))


def read_json_lines(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The columns of ``spec`` and ``bad_line`` for each line of the text files at ``path``.

    A line is good if it is a JSON object that has every column with a value of its type or
    null; a number in a text column counts as its text.  Any other line, an empty one too,
    stands in ``bad_line`` unchanged, and its columns are NULL.
    """
    lines = spark.read.text(path, lineSep="\n")
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__broken"}
    parsed = lines.select("value", F.from_json("value", f"{spec.ddl()}, `__broken` string", options).alias("row"),
                          F.json_object_keys("value").alias("keys"))
    complete = F.size(F.array_except(F.array(*[F.lit(c) for c in spec.column_names]), "keys")) == 0
    bad = F.col("row.__broken").isNotNull() | ~F.coalesce(complete, F.lit(False))
    return _kept(parsed, spec, bad, F.col("value"))


def read_csv(spark: SparkSession, path: str, spec: TableSpec, header: bool = True, multi_line: bool = False) -> DataFrame:
    """The columns of ``spec`` and ``bad_line`` for each record of the CSV files at ``path``.

    A record is good if it has as many fields as ``spec`` and each is of its type; an empty
    field is NULL, a quoted one is empty text.  Records with quoted line breaks need
    ``multi_line``, with which a file is read by one task.
    """
    rows = (spark.read.schema(f"{spec.ddl()}, `__broken` string")
            .csv(path, header=header, mode="PERMISSIVE", columnNameOfCorruptRecord="__broken", escape='"', nullValue="\0",
                 multiLine=multi_line, enforceSchema=not header))
    return _kept(rows.select(F.struct("*").alias("row")), spec, F.col("row.__broken").isNotNull(), F.col("row.__broken"))
