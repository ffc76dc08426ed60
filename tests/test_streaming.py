import os
import random
import tempfile

import pyarrow.parquet as pq

from tablewright.operators.runlog import steps_clean
from tablewright.streaming import StepLogStream

from .oracle import duck_rows, same_rows
from tablewright.streaming import step_stream


def _split_feed(source_dir: str, parts: int) -> str:
    """Split the step log into shuffled files with repeated deliveries, to stream from."""
    feed = tempfile.mkdtemp(prefix="feed-")
    table = pq.read_table(os.path.join(source_dir, "steps.parquet"))
    idx = list(range(table.num_rows))
    rng = random.Random(7)
    idx += rng.sample(idx, len(idx) // 10)  # repeated deliveries
    rng.shuffle(idx)
    for i in range(parts):
        chunk = table.take(idx[i::parts])
        pq.write_table(chunk, os.path.join(feed, f"steps-{i:03d}.parquet"))
    return feed


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_clean_table_in_any_batching(spark, sf0001):
    feed = _split_feed(sf0001, 6)
    runs = spark.read.parquet(os.path.join(sf0001, "runs.parquet"))
    batch_all = _rows(steps_clean(spark.read.parquet(os.path.join(sf0001, "steps.parquet"))))
    one = StepLogStream(spark, feed, tempfile.mkdtemp(prefix="st-"), runs=runs, file_glob="steps-*.parquet")
    one.run()
    many = StepLogStream(spark, feed, tempfile.mkdtemp(prefix="st-"), runs=runs, file_glob="steps-*.parquet",
                         max_files_per_trigger=1)
    many.run()
    assert _rows(one.steps()) == batch_all == _rows(many.steps())
    assert _rows(one.run_status()) == _rows(many.run_status())
    assert _rows(one.activity()) == _rows(many.activity())


def test_stream_resumes_after_stop(spark, sf0001):
    feed = _split_feed(sf0001, 4)
    later = tempfile.mkdtemp(prefix="later-")
    names = sorted(os.listdir(feed))
    for n in names[2:]:
        os.rename(os.path.join(feed, n), os.path.join(later, n))
    root = tempfile.mkdtemp(prefix="st-")
    StepLogStream(spark, feed, root, file_glob="steps-*.parquet").run()
    for n in names[2:]:
        os.rename(os.path.join(later, n), os.path.join(feed, n))
    s = StepLogStream(spark, feed, root, file_glob="steps-*.parquet")
    s.run()
    assert _rows(s.steps()) == _rows(steps_clean(spark.read.parquet(os.path.join(sf0001, "steps.parquet"))))


def test_status_and_activity_match_reference_sql(spark, sf0001):
    same_rows(step_stream.live_run_status(spark, sf0001), sf0001, step_stream.LIVE_STATUS_SQL)
    same_rows(step_stream.step_activity_windows(spark, sf0001), sf0001, step_stream.ACTIVITY_SQL)


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, scratch_dir):
    steps = spark.read.parquet(os.path.join(sf0001, "steps.parquet"))
    steps.repartition(3).write.parquet(f"{scratch_dir}/steps.parquet")
    stream = StepLogStream(spark, scratch_dir, tempfile.mkdtemp(prefix="st-"))
    stream.run()
    assert _rows(stream.steps()) == _rows(steps_clean(steps))
