"""Exactly-once, resumable ingest of the step log with running per-run status and
hourly activity.

The step log arrives as Parquet files, in any order, with repeated deliveries and late
rows.  A Structured Streaming query reads new files and removes repeated (run_id, step)
keys with streaming deduplication: the keys seen so far live in the query's state
store, checkpointed with it, so each micro-batch is checked against all history at a
cost proportional to the batch, not to the history.  ``foreachBatch`` then writes the
batch's rows -- and its partial aggregates for run status and hourly activity -- into
partition ``batch_id=N`` with dynamic partition overwrite.

A replayed batch after a failure restores the state of the batch before it and
recomputes exactly the same partition, so nothing is lost or repeated, and the
checkpoint lets a stopped query resume where it left off.  No watermark is set: late
rows are never dropped, so the key state grows with the number of distinct steps.  It is
kept by RocksDB, on the executors' disks rather than in their memory, unless the session
names another state store.
The published views merge the partials: maxima, minima and sums, which do not depend
on how the stream was split into batches.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.runlog import THRESHOLD
from ..session import output_root
from ..sources import load_table
from ..spec import STEPS

KEY = ["run_id", "step"]
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StepLogStream:
    """A stream of step-log files under ``source_dir`` maintained into ``root``."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str, runs: DataFrame | None = None,
                 file_glob: str = "steps.parquet", max_files_per_trigger: int | None = None,
                 threshold: float = THRESHOLD):
        self.spark = spark
        self.source_dir = source_dir
        self.root = root.rstrip("/")
        self.runs = runs
        self.file_glob = file_glob
        self.max_files = max_files_per_trigger
        self.threshold = threshold

    @property
    def clean_path(self) -> str:
        return f"{self.root}/steps"

    @property
    def status_path(self) -> str:
        return f"{self.root}/run_status_parts"

    @property
    def activity_path(self) -> str:
        return f"{self.root}/activity_parts"

    def _write(self, df: DataFrame, path: str, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch, self.clean_path, batch_id)
        new_rows = self.spark.read.parquet(self.clean_path).filter(F.col("batch_id") == batch_id).drop("batch_id")
        self._write(self._status_parts(new_rows), self.status_path, batch_id)
        self._write(self._activity_parts(new_rows), self.activity_path, batch_id)

    def _status_parts(self, rows: DataFrame) -> DataFrame:
        if self.runs is not None:
            rows = rows.join(self.runs.select("run_id", "max_steps"), "run_id", "left")
        else:
            rows = rows.withColumn("max_steps", F.lit(None).cast("bigint"))
        ends = F.col("max_steps").isNotNull() & (
            F.col("submit_final") | (F.col("step") >= F.col("max_steps")) | (F.col("score") >= F.lit(self.threshold)))
        return rows.groupBy("run_id").agg(
            F.max("step").alias("last_step"), F.max_by("score", "step").alias("last_score"),
            F.count(F.lit(1)).alias("steps_seen"), F.min(F.when(ends, F.col("step"))).alias("end_step"))

    @staticmethod
    def _activity_parts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.window("logged_at", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("steps"), F.count("error").alias("errors"),
            F.sum("execution_ms").alias("sum_ms"), F.count("execution_ms").alias("n_ms")
        ).select(F.col("w.start").alias("window_start"), "steps", "errors", "sum_ms", "n_ms")

    def run(self) -> None:
        """Process every file available now, then stop; rerunning resumes from the checkpoint."""
        reader = self.spark.readStream.schema(STEPS.struct_type())
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        # The braces make it a pattern, which may match single files as well as folders.
        path = f"{self.source_dir.rstrip('/')}/{{{self.file_glob}}}"
        chosen = _STATE_STORE in self.spark.conf.getAll
        if not chosen:  # a query takes its settings as it starts; a resumed one keeps its first store
            self.spark.conf.set(_STATE_STORE, _ROCKSDB)
        try:
            query = (reader.parquet(path).dropDuplicates(KEY).writeStream
                     .foreachBatch(self._process)
                     .option("checkpointLocation", f"{self.root}/_checkpoint")
                     .trigger(availableNow=True)
                     .start())
        finally:
            if not chosen:
                self.spark.conf.unset(_STATE_STORE)
        query.awaitTermination()

    # --- published views ---

    def steps(self) -> DataFrame:
        return self.spark.read.parquet(self.clean_path).drop("batch_id").select(*STEPS.column_names)

    def run_status(self) -> DataFrame:
        parts = self.spark.read.parquet(self.status_path)
        return parts.groupBy("run_id").agg(
            F.max("last_step").alias("last_step"), F.max_by("last_score", "last_step").alias("last_score"),
            F.sum("steps_seen").cast("bigint").alias("steps_seen"), F.min("end_step").alias("end_step")
        ).select("run_id", "last_step", "last_score", "steps_seen", F.col("end_step").isNotNull().alias("ended"),
                 "end_step")

    def activity(self) -> DataFrame:
        parts = self.spark.read.parquet(self.activity_path)
        return parts.groupBy("window_start").agg(
            F.sum("steps").cast("bigint").alias("steps"), F.sum("errors").cast("bigint").alias("errors"),
            (F.sum("sum_ms") / F.sum("n_ms")).alias("mean_ms"))


def _stream(spark: SparkSession, source_dir: str) -> StepLogStream:
    key = re.sub(r"[^A-Za-z0-9]+", "_", source_dir.strip("/"))
    s = StepLogStream(spark, source_dir, f"{output_root(spark, 'step_stream')}/{key}",
                      runs=load_table(spark, source_dir, "runs"))
    s.run()
    return s


def steps_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream(spark, source_dir).steps()


def live_run_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream(spark, source_dir).run_status()


def step_activity_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stream(spark, source_dir).activity()


ACTIVITY_SQL = """
WITH s AS (SELECT DISTINCT * FROM steps)
SELECT CAST(time_bucket(INTERVAL 1 HOUR, logged_at) AS TIMESTAMP) AS window_start, CAST(count(*) AS BIGINT) AS steps,
       CAST(count(error) AS BIGINT) AS errors, avg(execution_ms) AS mean_ms
FROM s GROUP BY 1
"""

LIVE_STATUS_SQL = """
WITH s AS (SELECT DISTINCT * FROM steps),
e AS (
  SELECT s.*, r.max_steps IS NOT NULL AND (s.submit_final OR s.step >= r.max_steps OR s.score >= 0.99) AS ends
  FROM s LEFT JOIN runs r ON r.run_id = s.run_id)
SELECT run_id, max(step) AS last_step, arg_max(score, step) AS last_score, CAST(count(*) AS BIGINT) AS steps_seen,
       min(step) FILTER (WHERE ends) IS NOT NULL AS ended, min(step) FILTER (WHERE ends) AS end_step
FROM e GROUP BY run_id
"""
