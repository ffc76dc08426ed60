"""Scans and table-set descriptions.

Tables are read under their declared schema (no inference), so a column that
drifted in the files fails the read instead of silently changing type.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..spec import SOURCE_TABLES, ColumnSpec, TableSpec


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, source_dir: str, name: str, spec: TableSpec | None = None) -> DataFrame:
    """Read one Parquet table; under ``spec``'s declared schema when one is known."""
    spec = spec or SOURCE_TABLES.get(name)
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.struct_type())
    return reader.parquet(source_path(source_dir, name))


def stored_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """A table with the schema its files have, or None if storage holds no such table."""
    try:
        return spark.read.parquet(source_path(source_dir, name))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def stored_spec(spark: SparkSession, source_dir: str, declared: TableSpec) -> TableSpec:
    """``declared`` with the columns and types that the table's files have.

    Files hold no constraints, so those stay as declared.
    """
    known = {c.name.lower(): c for c in declared.columns}
    columns = []
    for f in spark.read.parquet(source_path(source_dir, declared.name)).schema.fields:
        c = known.get(f.name.lower(), ColumnSpec(f.name, ""))
        columns.append(replace(c, name=f.name, type=f.dataType.simpleString()))
    return replace(declared, columns=tuple(columns))


def load_tables(spark: SparkSession, source_dir: str, names: Iterable[str],
                specs: Mapping[str, TableSpec] | None = None) -> dict[str, DataFrame]:
    """Read a set of tables; keys are lower-cased names, as table names compare."""
    specs = specs or SOURCE_TABLES
    return {n.lower(): load_table(spark, source_dir, n, specs.get(n)) for n in names}


def catalog(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per column: table_name, column_name (lower case), 1-based position, Spark type name.

    Built from the schemas only; no table data is read.
    Timestamps are named alike whether or not the file marks them as UTC, as ``load_table`` reads both the same way.
    """
    rows = [
        (name.lower(), field.name.lower(), pos, field.dataType.simpleString().removesuffix("_ntz"))
        for name, df in tables.items()
        for pos, field in enumerate(df.schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string")


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame], names: Iterable[str]) -> DataFrame:
    """Row count per requested name; a name with no table counts 0 and exists false.

    All counts are one Spark job: each table contributes a one-row aggregate and the
    aggregates are unioned, so nothing but the counts reaches the driver.
    """
    parts = []
    present = {k.lower(): v for k, v in tables.items()}
    for name in names:
        key = name.lower()
        if key in present:
            parts.append(present[key].agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(key).alias("table_name"), F.col("rows").cast("bigint"),
                                 F.lit(True).alias("exists")))
        else:
            parts.append(spark.range(1).select(F.lit(key).alias("table_name"),
                                               F.lit(0).cast("bigint").alias("rows"),
                                               F.lit(False).alias("exists")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 50, order_by: Column | str | None = None,
            total_col: str = "total_rows") -> DataFrame:
    """First ``n`` rows ordered by ``order_by`` (default: the first column), plus the total count.

    ``orderBy(...).limit(n)`` plans as a top-k (TakeOrderedAndProject): each task keeps n
    rows, so no full sort happens.  The total is a scalar subquery (one aggregate).
    """
    key = order_by if order_by is not None else df.columns[0]
    key = F.col(key) if isinstance(key, str) else key
    total = df.select(F.count(F.lit(1)).cast("bigint")).scalar()
    return df.orderBy(key.asc_nulls_first()).limit(n).withColumn(total_col, total)


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Run a SELECT or WITH query (recursive CTEs included) over the table set.

    Tables are exposed as temporary views named after their keys.  Only queries are
    accepted here: the text runs as a subquery, where Spark's grammar has no place for
    statements that write.  Changes go through ``rewrite_table``.  The query runs in
    Spark's SQL dialect.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    try:
        return spark.sql(f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)")
    except ParseException as error:
        raise ValueError("run_sql accepts only SELECT or WITH queries") from error
