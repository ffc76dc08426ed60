"""tablewright: Spark jobs that migrate, cleanse, validate and reconcile sets of related tables.

Every operator is a lazy function over DataFrames.  Table data never passes through
the driver: only counts, a bounded sample of sort keys and small reports do.

Packages:

* ``sources``   -- loading tables under declared schemas, catalogs, counts, previews,
                   ad hoc SQL and staged, validated publishing of table sets.
* ``functions`` -- column expressions: lenient and strict number parsing, comparison
                   form of cells, code mapping, row snapshots, response parsing.
* ``operators`` -- table operators: id assignment, reshaping, joins, data quality and
                   constraint checks, reconciliation scoring, run-log analytics.
* ``plans``     -- whole migrations and reports built from the operators; each public
                   query function takes ``(spark, source_dir)``.
* ``streaming`` -- incremental, exactly-once ingest and status of the step log.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "spec"]
