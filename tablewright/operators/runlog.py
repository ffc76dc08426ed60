"""Analytics over logs of migration runs: one ``runs`` row per run, one ``steps`` row per
logged step (possibly repeated, possibly late).

Per-run sequences (deltas, ends, kept prefixes) are computed over blocks of consecutive
step numbers, so no task has to hold a whole run, however long it is; see the block
helpers below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.actions import with_action
from ..functions.statements import error_class, statement_label

THRESHOLD = 0.99
SUCCESS = 0.8
STREAK_LIMIT = 5


def steps_clean(steps: DataFrame) -> DataFrame:
    """One row per (run_id, step): rows sharing the key are whole-row copies, so removing
    repeated rows leaves one.  Two rows that share a key but differ elsewhere would both
    stay rather than one being picked silently.

    Whole-row ``distinct`` plans as a hash aggregate that combines copies on the map
    side, so even a row repeated across a third of the log costs one partial row per
    task before the shuffle.  Per-run windows downstream then shuffle the deduplicated
    rows by run_id; a run's rows are bounded by its step budget.
    """
    return steps.distinct()


# --- per-run sequences in step blocks ------------------------------------------
#
# A window partitioned by run_id alone sorts a whole run in one task, so a run holding a
# third of the log would stall its stage.  The sequences below are computed over blocks
# of 2**block_bits consecutive step numbers instead:
#
# * rows are shuffled once, on (run_id, block), so a long run spreads over many tasks;
# * what a block needs from the rest of its run (the score before it, the run's first
#   ending step) comes from a per-block summary -- a partial aggregate, one row per
#   block -- through small windows over the summaries of each run;
# * the run's own columns (initial score, budget) are joined to the block summaries,
#   not to the rows, so no join is keyed by run_id alone on the step side; a run
#   holding a third of the log brings one summary row per 2**block_bits of its steps.
#
# Runs shorter than a block are a single block, and the plan is then the plain
# per-run window plus small aggregates over rows already partitioned by block.

_BLK = "__block"
BLOCK_BITS = 12


def _blocks(steps: DataFrame, runs: DataFrame, block_bits: int) -> tuple[DataFrame, DataFrame]:
    """(rows, blocks): step rows tagged with their block, and one row per (run_id, block)
    with the score of its last step and the run's initial_score and max_steps (NULL, and
    known = false, for runs that are not in ``runs``)."""
    # The explicit repartition fixes the layout every later step relies on: without it a
    # window on (run_id, block) may accept rows partitioned by run_id alone.
    rows = steps.withColumn(_BLK, F.shiftright(F.col("step"), block_bits)).repartition("run_id", _BLK)
    blocks = (rows.groupBy("run_id", _BLK).agg(F.max_by("score", "step").alias("last_score"))
              .join(runs.select("run_id", "initial_score", "max_steps", F.lit(True).alias("known")), "run_id", "left")
              .withColumn("known", F.coalesce(F.col("known"), F.lit(False))))
    return rows, blocks


def _end_reason(threshold: float) -> Column:
    return (F.when(F.col("submit_final"), "submit").when(F.col("step") >= F.col("max_steps"), "budget")
            .when(F.col("score") >= F.lit(threshold), "threshold"))


def _with_deltas(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows`` joined to their block, with ``delta``: score minus the previous step's score
    in the run, or minus initial_score for the run's first step.

    The previous step of a block's first row is the last step of the nearest earlier
    block of the run, carried over by a lag over the block summaries.
    """
    carried = F.lag(F.struct("last_score")).over(Window.partitionBy("run_id").orderBy(_BLK))
    before = blocks.withColumn("before", F.when(carried.isNull(), F.col("initial_score"))
                               .otherwise(carried["last_score"]))
    w = Window.partitionBy("run_id", _BLK).orderBy("step")
    delta = F.col("score") - F.when(F.row_number().over(w) == 1, F.col("before")).otherwise(F.lag("score").over(w))
    return rows.join(before.drop("last_score"), ["run_id", _BLK]).withColumn("delta", delta)


def _with_end(rows: DataFrame, threshold: float) -> DataFrame:
    """Rows (already joined to their block) with ``end_reason`` of the row and
    ``end_step``, the run's first ending step (NULL when the run has none)."""
    tagged = rows.withColumn("end_reason", _end_reason(threshold))
    per_block = tagged.groupBy("run_id", _BLK).agg(
        F.min(F.when(F.col("end_reason").isNotNull(), F.col("step"))).alias("block_end"))
    run_end_step = F.min("block_end").over(Window.partitionBy("run_id"))
    ends = per_block.select("run_id", _BLK, run_end_step.alias("end_step"))
    return tagged.join(ends, ["run_id", _BLK])


def step_deltas(steps: DataFrame, runs: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Score change against the previous step; the first step against the run's initial score."""
    rows, blocks = _blocks(steps.select("run_id", "step", "score"), runs, block_bits)
    return _with_deltas(rows, blocks).select("run_id", "step", "score", "delta")


def run_end(steps: DataFrame, runs: DataFrame, threshold: float = THRESHOLD,
            block_bits: int = BLOCK_BITS) -> DataFrame:
    """Per run: first ending step and why, or 'open' / 'no_steps', and steps logged after it."""
    rows, blocks = _blocks(steps.select("run_id", "step", "score", "submit_final"), runs, block_bits)
    known = rows.join(blocks.filter("known"), ["run_id", _BLK])
    ended = _with_end(known, threshold)
    per_run = ended.groupBy("run_id").agg(
        F.min("end_step").alias("end_step"),
        F.min(F.when(F.col("step") == F.col("end_step"), F.col("end_reason"))).alias("reason"),
        F.count_if(F.col("step") > F.col("end_step")).alias("steps_after"))
    return (runs.select("run_id").join(per_run, "run_id", "left")
            .select("run_id", F.col("end_step").cast("bigint").alias("end_step"),
                    F.when(F.col("end_step").isNotNull(), F.col("reason"))
                    .when(F.col("steps_after").isNotNull(), "open").otherwise("no_steps").alias("end_reason"),
                    F.coalesce(F.col("steps_after"), F.lit(0)).cast("bigint").alias("steps_after")))


def _kept(rows: DataFrame, blocks: DataFrame, threshold: float) -> DataFrame:
    """Rows of known runs up to and including the run's end (all rows of an open run),
    with their delta and end_reason."""
    known = blocks.filter("known")
    ended = _with_end(_with_deltas(rows, known), threshold)
    return ended.filter(F.col("end_step").isNull() | (F.col("step") <= F.col("end_step")))


def run_summaries(steps: DataFrame, runs: DataFrame, threshold: float = THRESHOLD,
                  success: float = SUCCESS, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Per run: steps taken up to the end, final score, ordered deltas and success.

    The list of deltas holds one entry per kept step, and kept steps stop at the first
    step reaching the run's budget, so its length is bounded by max_steps.
    """
    rows, blocks = _blocks(steps.select("run_id", "step", "score", "submit_final"), runs, block_bits)
    kept = _kept(rows, blocks, threshold)
    per_run = kept.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("steps_taken"),
        F.max_by("score", "step").alias("final_score"),
        F.sort_array(F.collect_list(F.struct("step", "delta"))).alias("sd"))
    return (runs.select("run_id", "model", "task").join(per_run, "run_id", "left")
            .select("run_id", "model", "task",
                    F.coalesce(F.col("steps_taken"), F.lit(0)).cast("bigint").alias("steps_taken"),
                    "final_score",
                    F.coalesce(F.transform("sd", lambda x: x["delta"]),
                               F.array().cast("array<double>")).alias("deltas"),
                    F.coalesce(F.col("final_score") >= F.lit(success), F.lit(False)).alias("success")))


def score_curves(steps: DataFrame, runs: DataFrame, threshold: float = THRESHOLD,
                 block_bits: int = BLOCK_BITS) -> DataFrame:
    """Mean score after each step per model and task; a run that is over keeps its last score.

    A run's score at a step is its initial score plus its changes so far, so summing the
    changes per step number and running over those sums gives every mean without filling in
    the steps a run lacks.  A missing score counts 0, and so does a run without steps.
    """
    rows, blocks = _blocks(steps.select("run_id", "step", F.coalesce("score", F.lit(0.0)).alias("score"), "submit_final"),
                           runs.withColumn("initial_score", F.coalesce("initial_score", F.lit(0.0))), block_bits)
    kept = _kept(rows, blocks, threshold).select("run_id", "step", "delta")
    last = kept.groupBy("run_id").agg(F.max("step").alias("last_step"))
    placed = (runs.select("run_id", "model", "task", F.coalesce("initial_score", F.lit(0.0)).alias("initial_score"))
              .join(last, "run_id", "left"))
    groups = placed.groupBy("model", "task").agg(
        F.count(F.lit(1)).alias("runs"), F.count("last_step").alias("with_steps"),
        F.sum(F.when(F.col("last_step").isNotNull(), F.col("initial_score"))).alias("initial"))
    # Every run's last step is a kept step, so both sides have their rows at the same step numbers.
    changes = (kept.join(placed, "run_id").groupBy("model", "task", "step")
               .agg(F.sum("delta").alias("change"), F.count_if(F.col("step") == F.col("last_step")).alias("ending")))
    so_far = Window.partitionBy("model", "task").orderBy("step")
    before = F.sum("ending").over(so_far) - F.col("ending")
    curve = changes.withColumns({"gained": F.sum("change").over(so_far), "over": before})
    same_group = curve["model"].eqNullSafe(groups["model"]) & curve["task"].eqNullSafe(groups["task"])
    return curve.join(groups, same_group).select(
        curve["model"], curve["task"], "step", "runs", (F.col("with_steps") - F.col("over")).alias("active_runs"),
        ((F.col("initial") + F.col("gained")) / F.col("runs")).alias("mean_score"))


def model_task_scores(summaries: DataFrame) -> DataFrame:
    """Mean final score (missing counts 0) and success rate per model and task."""
    return summaries.groupBy("model", "task").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.avg(F.coalesce(F.col("final_score"), F.lit(0.0))).alias("mean_score"),
        F.avg(F.col("success").cast("double")).alias("success_rate"))


def model_means(task_scores: DataFrame) -> DataFrame:
    """Mean over tasks of per-task means, so every task weighs equally."""
    return task_scores.groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("tasks"),
                                            F.avg("mean_score").alias("mean_score"))


def actions(steps: DataFrame) -> DataFrame:
    parsed = with_action(steps.select("run_id", "step", "raw_response"))
    return parsed.select("run_id", "step", "method", "status", "sql_command", "reasoning",
                         F.col("submit_final_parsed").alias("submit_final"))


def statement_audit(acts: DataFrame) -> DataFrame:
    label = F.when(F.col("status") == "ok", statement_label(F.col("sql_command"))).otherwise("unparsed")
    return acts.select("run_id", "step", label.alias("label"))


def error_classes(steps: DataFrame) -> DataFrame:
    return steps.filter(F.col("error").isNotNull()).select("run_id", "step", error_class(F.col("error")).alias("error_class"))


def failure_streaks(acts: DataFrame, runs: DataFrame, limit: int = STREAK_LIMIT,
                    block_bits: int = BLOCK_BITS) -> DataFrame:
    """Longest run of consecutive 'unparsed' steps, and the step where a streak reaches ``limit``.

    Gaps and islands over step blocks.  Within a block, the failures so far minus that
    number at the latest success is the current streak; before the block's first
    success, the streak carried in from earlier blocks is added.  The carried streak
    comes from per-block summaries: the failures after each block's last success (all
    of its failures when it has none), summed from the latest earlier block with a
    success.
    """
    rows = (acts.select("run_id", "step", (F.col("status") == "unparsed").cast("int").alias("f"))
            .withColumn(_BLK, F.shiftright(F.col("step"), block_bits)).repartition("run_id", _BLK))
    in_block = Window.partitionBy("run_id", _BLK).orderBy("step")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("fc", F.sum("f").over(so_far))
    rows = rows.withColumn("at_success", F.max(F.when(F.col("f") == 0, F.col("fc"))).over(so_far))
    summary = rows.groupBy("run_id", _BLK).agg(
        (F.sum("f") - F.coalesce(F.max(F.when(F.col("f") == 0, F.col("fc"))), F.lit(0))).alias("trailing"),
        F.bool_or(F.col("f") == 0).alias("has_success"))
    earlier = Window.partitionBy("run_id").orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    cum_before = F.coalesce(F.sum("trailing").over(earlier), F.lit(0))
    summary = summary.withColumn("cum_before", cum_before)
    carry = F.col("cum_before") - F.coalesce(
        F.max(F.when(F.col("has_success"), F.col("cum_before"))).over(earlier), F.lit(0))
    carried = summary.select("run_id", _BLK, carry.alias("carry"))
    streak = F.when(F.col("f") == 1, F.when(F.col("at_success").isNull(), F.col("carry") + F.col("fc"))
                    .otherwise(F.col("fc") - F.col("at_success"))).otherwise(0)
    s = rows.join(carried, ["run_id", _BLK]).withColumn("streak", streak)
    per_run = s.groupBy("run_id").agg(F.max("streak").alias("longest"),
                                      F.min(F.when(F.col("streak") == limit, F.col("step"))).alias("limit_step"))
    return (runs.select("run_id").join(per_run, "run_id", "left")
            .select("run_id", F.coalesce(F.col("longest"), F.lit(0)).cast("bigint").alias("longest_streak"),
                    "limit_step", F.col("limit_step").isNotNull().alias("hit_limit")))


def trajectories(steps: DataFrame, responses: DataFrame, runs: DataFrame, threshold: float = THRESHOLD,
                 block_bits: int = BLOCK_BITS) -> DataFrame:
    """Per run: its end reason and the ordered path of (step, label, delta) up to its end.

    The path of a run holds one entry per kept step, so it is bounded by the run's
    budget.  Runs without steps get an empty path and end reason 'no_steps'.  ``steps`` are
    clean and need no text.  ``responses`` (run_id, step, raw_response) may hold repeats; these
    long texts are read once, and only those of kept steps are compared and parsed: a semi
    join on the kept keys leaves out steps logged after a run's end.
    """
    rows, blocks = _blocks(steps.select("run_id", "step", "score", "submit_final"), runs, block_bits)
    kept = _kept(rows, blocks, threshold).select("run_id", "step", "delta", "end_reason", "end_step")
    said = responses.select("run_id", "step", "raw_response").join(kept.select("run_id", "step"), ["run_id", "step"], "left_semi")
    label = F.when(F.col("status") == "ok", statement_label(F.col("sql_command"))).otherwise("unparsed")
    labels = with_action(steps_clean(said)).select("run_id", "step", label.alias("label"))
    kept = kept.join(labels, ["run_id", "step"])
    per_run = kept.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("step", "label", "delta"))).alias("path"),
        F.max(F.when(F.col("step") == F.col("end_step"), F.col("end_reason"))).alias("reason"))
    empty = F.array().cast("array<struct<step:bigint,label:string,delta:double>>")
    return (runs.select("run_id", "model", "task").join(per_run, "run_id", "left")
            .select("run_id", "model", "task",
                    F.when(F.col("path").isNull(), "no_steps").otherwise(F.coalesce("reason", F.lit("open")))
                    .alias("end_reason"),
                    F.coalesce(F.size("path"), F.lit(0)).cast("bigint").alias("steps_taken"),
                    F.coalesce("path", empty).alias("path")))


def step_efficiency(summaries: DataFrame, runs: DataFrame) -> DataFrame:
    """Per model and task: runs, successful runs, mean steps a success took, and the mean
    score gained per step over runs with at least one step and a final score."""
    s = summaries.join(runs.select("run_id", "initial_score"), "run_id")
    gain = F.when((F.col("steps_taken") > 0) & F.col("final_score").isNotNull(),
                  (F.col("final_score") - F.col("initial_score")) / F.col("steps_taken"))
    return s.groupBy("model", "task").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(F.col("success")).cast("bigint").alias("successful_runs"),
        F.avg(F.when(F.col("success"), F.col("steps_taken"))).alias("mean_steps_to_success"),
        F.avg(gain).alias("mean_gain_per_step"))


def trim_history(turns: DataFrame, pairs: int = 4) -> DataFrame:
    """Keep system turns, the current (largest) turn and the 2*pairs largest earlier turns.

    Works on distinct (conv_id, turn) numbers -- not on the text -- to choose the kept
    turn numbers, then joins them back to the rows.  The 2*pairs+1 largest non-system
    turn numbers per conversation (the current turn may be one of them) are picked with
    a ranking window capped at that size, which Spark also applies on the map side of
    the shuffle by conv_id: a conversation holding a third of all turns sends at most
    2*pairs+1 numbers per task, not all of them.
    """
    rows = turns.filter(F.col("turn").isNotNull())
    current = rows.groupBy("conv_id").agg(F.max("turn").alias("current"))
    newest_first = Window.partitionBy("conv_id").orderBy(F.col("turn").desc())
    candidates = (rows.filter(F.col("role").isNull() | (F.col("role") != "system"))
                  .select("conv_id", "turn").distinct()
                  .withColumn("r", F.row_number().over(newest_first))
                  .filter(F.col("r") <= 2 * pairs + 1))
    earlier = (candidates.join(current, "conv_id")
               .filter(F.col("turn") < F.col("current"))
               .withColumn("r", F.row_number().over(newest_first))
               .filter(F.col("r") <= 2 * pairs))
    kept_turns = (earlier.select("conv_id", "turn")
                  .unionByName(current.select("conv_id", F.col("current").alias("turn")))
                  .withColumn("keep", F.lit(True)))
    joined = rows.join(kept_turns, ["conv_id", "turn"], "left")
    return joined.filter(F.col("keep").isNotNull() | (F.col("role") == "system")).select(*turns.columns)
