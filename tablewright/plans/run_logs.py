"""Reports over logs of migration runs (``runs`` and ``steps`` tables)."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import spec as S
from ..functions.statements import error_class
from ..operators import runlog as L
from ..operators.quality import violation_counts
from ..session import output_root
from ..sources import load_table, publish_and_read


def _steps(spark: SparkSession, source_dir: str, *cols: str) -> DataFrame:
    """Clean steps; with ``cols``, only run_id, step and those columns.

    Rows sharing (run_id, step) are copies, so removing repeats after the projection
    leaves the same rows as removing them before it -- and the scan then reads only the
    named columns, not the long response text, which most reports never look at.
    """
    steps = load_table(spark, source_dir, "steps")
    if cols:
        steps = steps.select("run_id", "step", *cols)
    return L.steps_clean(steps)


def _runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(spark, source_dir, "runs")


def steps_clean(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean step table and publish it.  Readers see the old version or the whole
    new one; the content depends only on the input, so a rerun after a stop gives the same."""
    root = output_root(spark, "steps_clean", out_dir)
    specs = {"steps": replace(S.STEPS, foreign_keys=())}
    return publish_and_read(spark, {"steps": _steps(spark, source_dir)}, root, lambda st: violation_counts(st, specs), "steps")


def step_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.step_deltas(_steps(spark, source_dir, "score"), _runs(spark, source_dir))


def run_end(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.run_end(_steps(spark, source_dir, "score", "submit_final"), _runs(spark, source_dir))


def run_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.run_summaries(_steps(spark, source_dir, "score", "submit_final"), _runs(spark, source_dir))


def model_task_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.model_task_scores(run_summaries(spark, source_dir))


def score_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast models progress: mean score over all runs after each step, per model and task."""
    return L.score_curves(_steps(spark, source_dir, "score", "submit_final"), _runs(spark, source_dir))


def model_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.model_means(model_task_scores(spark, source_dir))


def action_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.actions(_steps(spark, source_dir, "raw_response"))


def statement_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.statement_audit(action_extraction(spark, source_dir))


def error_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.error_classes(_steps(spark, source_dir, "error"))


def parse_failure_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.failure_streaks(action_extraction(spark, source_dir), _runs(spark, source_dir))


def history_trim(spark: SparkSession, source_dir: str, pairs: int = 1) -> DataFrame:
    return L.trim_history(load_table(spark, source_dir, "conversations"), pairs)


def run_trajectories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run's ordered path of (step, statement label, score change) up to its end."""
    return L.trajectories(_steps(spark, source_dir, "score", "submit_final"), load_table(spark, source_dir, "steps"),
                          _runs(spark, source_dir))


def model_step_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many steps successful runs need and how much score a step gains, per model and task."""
    return L.step_efficiency(run_summaries(spark, source_dir), _runs(spark, source_dir))


def run_end_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model and task: how many runs end by submitting, by using up the step budget,
    by reaching the score threshold, stay open or have no steps, with each reason's
    share of the (model, task) runs.  Shows whether a model stops on its own or is cut
    off.  The run ends are one row per run; the shares are a window over the small
    (model, task, reason) counts."""
    ends = run_end(spark, source_dir).join(_runs(spark, source_dir).select("run_id", "model", "task"), "run_id")
    counts = ends.groupBy("model", "task", "end_reason").agg(F.count(F.lit(1)).alias("runs"))
    total = F.sum("runs").over(Window.partitionBy("model", "task"))
    return counts.select("model", "task", "end_reason", F.col("runs").cast("bigint"),
                         (F.col("runs") / total).alias("share"))


def statement_mix_by_task(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statements per task and label, with each label's share of the task's statements.

    The per-task total is a window over the small (task, label) counts, so the step
    log is parsed once.
    """
    labels = statement_audit(spark, source_dir).join(_runs(spark, source_dir).select("run_id", "task"), "run_id")
    counts = labels.groupBy("task", "label").agg(F.count(F.lit(1)).alias("statements"))
    total = F.sum("statements").over(Window.partitionBy("task"))
    return counts.select("task", "label", F.col("statements").cast("bigint"), (F.col("statements") / total).alias("share"))


def error_mix_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors per model and class, with the class's share of all the model's steps.

    One pass over the steps: steps without an error count towards the total under a
    NULL class, and the total is a window over the small (model, class) counts.
    """
    runs = _runs(spark, source_dir).select("run_id", "model")
    steps = _steps(spark, source_dir, "error").join(runs, "run_id")
    cls = F.when(F.col("error").isNotNull(), error_class(F.col("error")))
    counts = steps.groupBy("model", cls.alias("error_class")).agg(F.count(F.lit(1)).alias("errors"))
    total = F.sum("errors").over(Window.partitionBy("model"))
    return (counts.select("model", "error_class", F.col("errors").cast("bigint"), (F.col("errors") / total).alias("share"))
            .filter(F.col("error_class").isNotNull()))


def destructive_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steps that lowered their run's score, with the label of their statement.

    Only the responses of those steps are parsed: the step keys with a negative delta
    select the responses by a semi join before the parser runs, instead of parsing
    every response and joining afterwards.
    """
    deltas = step_deltas(spark, source_dir).filter(F.col("delta") < 0)
    responses = _steps(spark, source_dir, "raw_response").join(deltas.select("run_id", "step"),
                                                               ["run_id", "step"], "left_semi")
    labels = L.statement_audit(L.actions(responses))
    return deltas.join(labels, ["run_id", "step"]).select("run_id", "step", "delta", "label")


def step_latency_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exact step counts and approximate p50/p90/p99 of execution_ms per model.

    ``percentile_approx`` keeps a mergeable sketch per model (partial aggregation), with
    rank error at most 1/accuracy of the count, and returns actual values.
    """
    steps = _steps(spark, source_dir, "execution_ms").join(_runs(spark, source_dir).select("run_id", "model"), "run_id")
    q = F.percentile_approx("execution_ms", [0.5, 0.9, 0.99], accuracy)
    return (steps.groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("steps"), q.alias("q"))
            .select("model", "steps", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


# --- reference SQL (DuckDB dialect) ---

STEPS_CLEAN_SQL = "SELECT DISTINCT * FROM steps"

STEP_DELTAS_SQL = """
WITH s AS (SELECT DISTINCT * FROM steps)
SELECT s.run_id, s.step, s.score,
       CASE WHEN row_number() OVER w = 1 THEN s.score - r.initial_score ELSE s.score - lag(s.score) OVER w END AS delta
FROM s LEFT JOIN runs r ON r.run_id = s.run_id
WINDOW w AS (PARTITION BY s.run_id ORDER BY s.step)
"""

RUN_END_SQL = """
WITH s AS (SELECT DISTINCT * FROM steps),
e AS (
  SELECT s.run_id, s.step,
         CASE WHEN s.submit_final THEN 'submit' WHEN s.step >= r.max_steps THEN 'budget'
              WHEN s.score >= 0.99 THEN 'threshold' END AS reason
  FROM s JOIN runs r ON r.run_id = s.run_id),
f AS (SELECT run_id, min(step) FILTER (WHERE reason IS NOT NULL) AS end_step, count(*) AS n FROM e GROUP BY run_id)
SELECT r.run_id, f.end_step,
       CASE WHEN f.end_step IS NOT NULL THEN (SELECT reason FROM e WHERE e.run_id = r.run_id AND e.step = f.end_step)
            WHEN f.n IS NOT NULL THEN 'open' ELSE 'no_steps' END AS end_reason,
       CAST(coalesce((SELECT count(*) FROM e WHERE e.run_id = r.run_id AND e.step > f.end_step), 0) AS BIGINT)
         AS steps_after
FROM runs r LEFT JOIN f ON f.run_id = r.run_id
"""

RUN_SUMMARIES_SQL = f"""
WITH d AS ({STEP_DELTAS_SQL}), en AS ({RUN_END_SQL}),
k AS (
  SELECT d.* FROM d JOIN en ON en.run_id = d.run_id
  WHERE en.end_step IS NULL OR d.step <= en.end_step),
g AS (
  SELECT run_id, count(*) AS steps_taken, arg_max(score, step) AS final_score, list(delta ORDER BY step) AS deltas
  FROM k GROUP BY run_id)
SELECT r.run_id, r.model, r.task, CAST(coalesce(g.steps_taken, 0) AS BIGINT) AS steps_taken, g.final_score,
       coalesce(g.deltas, []::DOUBLE[]) AS deltas, coalesce(g.final_score >= 0.8, false) AS success
FROM runs r LEFT JOIN g ON g.run_id = r.run_id
"""

MODEL_TASK_SCORES_SQL = f"""
WITH rs AS ({RUN_SUMMARIES_SQL})
SELECT model, task, CAST(count(*) AS BIGINT) AS runs, avg(coalesce(final_score, 0)) AS mean_score,
       avg(CAST(success AS DOUBLE)) AS success_rate
FROM rs GROUP BY model, task
"""

SCORE_CURVES_SQL = f"""
WITH en AS ({RUN_END_SQL}),
k AS (
  SELECT s.run_id, s.step, s.score, lead(s.step) OVER (PARTITION BY s.run_id ORDER BY s.step) AS next_step
  FROM (SELECT DISTINCT run_id, step, score FROM steps) s JOIN en ON en.run_id = s.run_id
  WHERE en.end_step IS NULL OR s.step <= en.end_step),
l AS (SELECT run_id, max(step) AS last_step FROM k GROUP BY run_id),
g AS (SELECT DISTINCT r.model, r.task, k.step FROM k JOIN runs r ON r.run_id = k.run_id)
SELECT g.model, g.task, g.step, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE l.last_step >= g.step) AS BIGINT) AS active_runs,
       avg(CASE WHEN l.run_id IS NULL THEN 0 WHEN k.run_id IS NULL THEN r.initial_score ELSE k.score END) AS mean_score
FROM g JOIN runs r ON r.model = g.model AND r.task = g.task
LEFT JOIN l ON l.run_id = r.run_id
LEFT JOIN k ON k.run_id = r.run_id AND k.step <= g.step AND (k.next_step IS NULL OR k.next_step > g.step)
GROUP BY g.model, g.task, g.step
"""

MODEL_MEANS_SQL = f"""
WITH mt AS ({MODEL_TASK_SCORES_SQL})
SELECT model, CAST(count(*) AS BIGINT) AS tasks, avg(mean_score) AS mean_score FROM mt GROUP BY model
"""

MODEL_STEP_EFFICIENCY_SQL = f"""
WITH rs AS ({RUN_SUMMARIES_SQL})
SELECT rs.model, rs.task, CAST(count(*) AS BIGINT) AS runs, CAST(count(*) FILTER (WHERE rs.success) AS BIGINT)
         AS successful_runs,
       avg(rs.steps_taken) FILTER (WHERE rs.success) AS mean_steps_to_success,
       avg((rs.final_score - r.initial_score) / rs.steps_taken)
         FILTER (WHERE rs.steps_taken > 0 AND rs.final_score IS NOT NULL) AS mean_gain_per_step
FROM rs JOIN runs r ON r.run_id = rs.run_id
GROUP BY rs.model, rs.task
"""

ERROR_CLASSES_SQL = """
WITH s AS (SELECT DISTINCT run_id, step, lower(error) AS e FROM steps WHERE error IS NOT NULL)
SELECT run_id, step,
       CASE WHEN e LIKE '%interrupted%' OR e LIKE '%time limit%' OR e LIKE '%timed out%' THEN 'timeout'
            WHEN e LIKE '%table%' AND e LIKE '%already exists%' THEN 'table_exists'
            WHEN e LIKE '%has no column%' OR e LIKE '%no such column%' THEN 'no_such_column'
            WHEN (e LIKE '%values for%' AND e LIKE '%columns%')
              OR (e LIKE '%columns but%' AND e LIKE '%values were supplied%') THEN 'wrong_value_count'
            WHEN e LIKE '%could not parse%' THEN 'parse_error'
            ELSE 'other' END AS error_class
FROM s
"""

ERROR_MIX_SQL = f"""
WITH ec AS ({ERROR_CLASSES_SQL}),
s AS (SELECT DISTINCT run_id, step FROM steps),
tot AS (SELECT r.model, count(*) AS total FROM s JOIN runs r ON r.run_id = s.run_id GROUP BY r.model)
SELECT r.model, ec.error_class, CAST(count(*) AS BIGINT) AS errors, count(*) / any_value(tot.total) AS share
FROM ec JOIN runs r ON r.run_id = ec.run_id JOIN tot ON tot.model = r.model
GROUP BY r.model, ec.error_class
"""

HISTORY_TRIM_SQL = """
WITH rows AS (SELECT * FROM conversations WHERE turn IS NOT NULL),
cur AS (SELECT conv_id, max(turn) AS current FROM rows GROUP BY conv_id),
earlier AS (
  SELECT DISTINCT r.conv_id, r.turn FROM rows r JOIN cur c ON c.conv_id = r.conv_id
  WHERE (r.role IS NULL OR r.role <> 'system') AND r.turn < c.current),
top AS (
  SELECT conv_id, turn FROM (
    SELECT conv_id, turn, row_number() OVER (PARTITION BY conv_id ORDER BY turn DESC) AS k FROM earlier) WHERE k <= 2),
kept AS (SELECT conv_id, turn FROM top UNION SELECT conv_id, current FROM cur)
SELECT r.conv_id, r.turn, r.role, r.text FROM rows r
WHERE r.role = 'system' OR EXISTS (SELECT 1 FROM kept k WHERE k.conv_id = r.conv_id AND k.turn = r.turn)
"""

RUN_END_MIX_SQL = f"""
WITH en AS ({RUN_END_SQL}),
c AS (SELECT r.model, r.task, en.end_reason, count(*) AS runs FROM en JOIN runs r ON r.run_id = en.run_id
      GROUP BY r.model, r.task, en.end_reason)
SELECT model, task, end_reason, CAST(runs AS BIGINT) AS runs,
       runs / sum(runs) OVER (PARTITION BY model, task) AS share
FROM c
"""
