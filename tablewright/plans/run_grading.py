"""Grading the final tables of many runs at once, each against its own expected table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.matching import as_cells, compare_rows, similarity
from ..operators.reconcile import weigh


def grade_runs(candidate: DataFrame, expected: DataFrame, run: str, key: str) -> DataFrame:
    """One row for each ``run``, a column of both tables that names whose row it is.

    Rows are compared on all other columns as in ``compare_rows``, never across runs, and
    all runs go through the same jobs.  Every run has the expected schema.  Integrity
    loses half its points if a ``key`` stands twice in the run's candidate table, hygiene
    all if that table is empty.  Rows without a run are left out.
    """
    columns = [c for c in expected.columns if c != run]
    found = compare_rows(*[as_cells(t.filter(F.col(run).isNotNull()), F.col(run), columns) for t in (candidate, expected)])
    repeated = (candidate.filter(F.col(key).isNotNull()).groupBy(run, key).agg(F.count(F.lit(1)).alias("copies"))
                .filter("copies > 1").select(F.col(run).alias("pair"), F.lit(0.10).alias("lost")).distinct())
    counts = [F.col(c) for c in ("candidate_rows", "expected_rows", "matched", "same")]
    return (found.withColumn("similarity", similarity(*counts)).join(repeated, "pair", "left")
            .select(F.col("pair").alias("run_id"), "candidate_rows", "expected_rows", "matched", "similarity",
                    weigh(0.30, 0.40 * F.col("similarity"), 0.20 - F.coalesce("lost", F.lit(0.0)),
                          F.when(F.col("candidate_rows") > 0, 0.10).otherwise(0.0)).alias("score")))
