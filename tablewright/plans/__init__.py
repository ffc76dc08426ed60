"""Whole migrations and reports.  Each public query function takes
``(spark, source_dir)`` -- the folder holding the source Parquet tables -- and returns a
DataFrame; whole jobs also write and publish their tables before returning a report."""
