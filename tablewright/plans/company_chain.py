"""Tightening a chain of four tables: companies, departments, employees and their assets.

References, department names and salaries become required.  A row that lacks one goes, with
everything beneath it, and the audit log names for each removed row the one it began with.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import spec as S
from ..functions import row_json
from ..operators.joins import trace_removals
from ..operators.quality import violation_counts
from ..session import output_root
from ..sources import publish_and_read

COMPANIES = S.table("companies", "id bigint", primary_key=("id",), required=("id",))
DEPARTMENTS = S.table("departments", "id bigint, company_id bigint, name string", not_null=("company_id", "name"),
                      primary_key=("id",), required=("id",), foreign_keys=(("company_id", "companies", "id"),))
EMPLOYEES = S.table("employees", "id bigint, department_id bigint, salary double", not_null=("department_id", "salary"),
                    primary_key=("id",), required=("id",), foreign_keys=(("department_id", "departments", "id"),))
ASSETS = S.table("assets", "id bigint, employee_id bigint", not_null=("employee_id",), primary_key=("id",),
                 required=("id",), foreign_keys=(("employee_id", "employees", "id"),))
REMOVALS = S.table("removals", "source_table string, source_id bigint, original_row_json string, reason string, "
                               "root_table string, root_id bigint", all_required=True)


def tighten(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The kept rows of the four tables, and ``removals`` with one row per removed row."""
    above, kept, removals = None, {}, None
    for spec, value in ((COMPANIES, None), (DEPARTMENTS, "name"), (EMPLOYEES, "salary"), (ASSETS, None)):
        reference = spec.foreign_keys[0].column if spec.foreign_keys else None
        above = trace_removals(tables[spec.name], spec.name, reference, above, value)
        kept[spec.name] = above.filter(F.col("reason").isNull()).select(spec.column_names)
        gone = above.filter(F.col("reason").isNotNull()).select(
            F.lit(spec.name).alias("source_table"), F.col("id").alias("source_id"),
            row_json(*spec.column_names).alias("original_row_json"), "reason", "root_table", "root_id")
        removals = gone if removals is None else removals.unionByName(gone)
    return kept | {"removals": removals}


def tighten_and_publish(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Write the kept tables and the removals, check required columns and references on the
    written files, and publish all five or none.  Returns the published removals."""
    specs = {s.name: s for s in (COMPANIES, DEPARTMENTS, EMPLOYEES, ASSETS, REMOVALS)}
    root = output_root(spark, "company_chain", out_dir)
    return publish_and_read(spark, tighten(tables), root, lambda staged: violation_counts(staged, specs), "removals")
