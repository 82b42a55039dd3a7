"""Stream semantics: counts restart per batch, restarts resume, late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pandas as pd
import pytest

from tally.operators.changelog import latest_per_key
from tally.plans.text import word_count_stream
from tally.sources.text import stream_text_folder
from tally.streaming.batches import read_batches, run_until_done
from tally.streaming.lines import start_batch_counts, start_closed_window_counts
from tally.streaming.text import start_word_count_stream


def _write(folder: str, name: str, content: str, stamp: float) -> None:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(content)
    os.utime(path, (stamp, stamp))


def test_counts_restart_every_batch(spark, scratch):
    run = tempfile.mkdtemp(prefix="batches-", dir=scratch)
    folder = os.path.join(run, "in")
    os.makedirs(folder)
    now = time.time() - 100
    for i, content in enumerate(["A\nB\nA\n", "", "A\nC\n"]):
        _write(folder, f"f{i}.txt", content, now + i)
    lines = stream_text_folder(spark, folder, files_per_trigger=1)
    run_until_done(start_batch_counts(lines, f"{run}/out", f"{run}/cp"))
    got = read_batches(spark, f"{run}/out", _schema()).collect()
    by_batch: dict = {}
    for r in got:
        by_batch.setdefault(r["batch_id"], {})[r["key"]] = r["n"]
    assert sorted(by_batch.values(), key=lambda counts: sorted(counts.items())) == [
        {"A": 1, "C": 1},
        {"A": 2, "B": 1},
    ]


def _schema():
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    return StructType([StructField("key", StringType()), StructField("n", LongType())])


def test_restart_reads_only_new_files(spark, scratch):
    run = tempfile.mkdtemp(prefix="restart-", dir=scratch)
    folder = os.path.join(run, "in")
    os.makedirs(folder)
    now = time.time() - 100
    _write(folder, "a.txt", "x y x\n", now)
    first = {r["word"]: r["n"] for r in word_count_stream(spark, folder, f"{run}/job").collect()}
    assert first == {"x": 2, "y": 1}
    _write(folder, "b.txt", "y z", now + 1)
    second = {r["word"]: r["n"] for r in word_count_stream(spark, folder, f"{run}/job").collect()}
    assert second == {"x": 2, "y": 2, "z": 1}


def test_running_totals_in_state(spark, scratch):
    run = tempfile.mkdtemp(prefix="totals-", dir=scratch)
    folder = os.path.join(run, "in")
    os.makedirs(folder)
    now = time.time() - 100
    for i, content in enumerate(["A B A", "A", "C"]):
        _write(folder, f"f{i}.txt", content, now + i)
    query = start_word_count_stream(stream_text_folder(spark, folder, files_per_trigger=1), f"{run}/c", f"{run}/cp")
    run_until_done(query)
    changes = read_batches(spark, f"{run}/c", _word_schema())
    assert changes.select("batch_id").distinct().count() == 3
    assert {r["word"]: r["n"] for r in latest_per_key(changes, ["word"], ["n"]).collect()} == {"A": 3, "B": 1, "C": 1}


def _word_schema():
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    return StructType([StructField("word", StringType()), StructField("n", LongType())])


def test_closed_windows_drop_late_rows(spark, scratch):
    run = tempfile.mkdtemp(prefix="late-", dir=scratch)
    folder = os.path.join(run, "in")
    os.makedirs(folder)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "A"), (60, "B"), (120, "B"), (2, "A")]
    now = time.time() - 100
    for i, (sec, key) in enumerate(rows):
        path = os.path.join(folder, f"b{i}.parquet")
        pd.DataFrame({"ts": [pd.Timestamp(base + dt.timedelta(seconds=sec))], "key": [key]}).to_parquet(path, coerce_timestamps="us")
        os.utime(path, (now + i, now + i))
    stream = spark.readStream.schema("ts timestamp, key string").option("maxFilesPerTrigger", 1).parquet(folder)
    query = start_closed_window_counts(stream, f"{run}/out", f"{run}/cp", ts="ts", key="key", allowed_delay="0 seconds")
    run_until_done(query)
    got = {(r["window_start"], r["key"]): r["n"] for r in spark.read.parquet(f"{run}/out").collect()}
    start = dt.datetime(2024, 1, 1)
    assert got == {(start, "A"): 1, (start + dt.timedelta(minutes=1), "B"): 1}


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 2, 0]])
def test_running_totals_carry_across_batches_and_restarts(spark, scratch, order):
    from tally.streaming.lines import read_running_counts, start_running_counts

    run = tempfile.mkdtemp(prefix="running-", dir=scratch)
    folder = os.path.join(run, "in")
    os.makedirs(folder)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    now = time.time() - 100
    batches = [[(1, "A"), (2, "A"), (12, "B")], [(15, "A"), (21, "A")], [(25, "A"), (41, "B")]]

    def land(i: int) -> None:
        path = os.path.join(folder, f"b{i}.parquet")
        rows = batches[order[i]]
        frame = pd.DataFrame({"ts": [pd.Timestamp(base + dt.timedelta(seconds=s)) for s, _ in rows], "key": [k for _, k in rows]})
        frame.to_parquet(path, coerce_timestamps="us")
        os.utime(path, (now + i, now + i))

    def run_once() -> None:
        stream = spark.readStream.schema("ts timestamp, key string").option("maxFilesPerTrigger", 1).parquet(folder)
        run_until_done(start_running_counts(stream, f"{run}/out", f"{run}/totals", f"{run}/cp", ts="ts", key="key"))

    land(0)
    land(1)
    run_once()
    land(2)
    run_once()
    got = {(r["window_start"].second, r["key"]): (r["n"], r["total"])
           for r in read_running_counts(spark, f"{run}/out", f"{run}/totals").collect()}
    assert got == {(0, "A"): (2, 2), (10, "B"): (1, 1), (10, "A"): (1, 3), (20, "A"): (2, 5), (40, "B"): (1, 2)}


def test_stateful_interval_counts_take_late_rows(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

    from tally.operators.counts import interval_counts
    from tally.streaming.batches import start_changes

    run = tempfile.mkdtemp(prefix="late-state-", dir=scratch)
    folder = os.path.join(run, "in")
    os.makedirs(folder)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    now = time.time() - 100
    for i, (sec, key) in enumerate([(1, "A"), (60, "B"), (120, "B"), (2, "A")]):
        path = os.path.join(folder, f"b{i}.parquet")
        pd.DataFrame({"ts": [pd.Timestamp(base + dt.timedelta(seconds=sec))], "key": [key]}).to_parquet(path, coerce_timestamps="us")
        os.utime(path, (now + i, now + i))
    stream = spark.readStream.schema("ts timestamp, key string").option("maxFilesPerTrigger", 1).parquet(folder)
    run_until_done(start_changes(interval_counts(stream, "ts", "key", "1 minute"), f"{run}/c", f"{run}/cp"))
    schema = StructType([StructField("window_start", TimestampType()), StructField("key", StringType()), StructField("n", LongType())])
    got = {(r["window_start"], r["key"]): r["n"] for r in latest_per_key(read_batches(spark, f"{run}/c", schema), ["window_start", "key"], ["n"]).collect()}
    start = dt.datetime(2024, 1, 1)
    assert got == {(start, "A"): 2, (start + dt.timedelta(minutes=1), "B"): 1, (start + dt.timedelta(minutes=2), "B"): 1}


def test_read_batches_of_an_untouched_sink_is_empty(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("key", StringType()), StructField("n", LongType())])
    empty = read_batches(spark, os.path.join(tempfile.mkdtemp(prefix="sink-", dir=scratch), "never"), schema)
    assert empty.columns == ["key", "n", "batch_id"] and empty.count() == 0


def test_stream_over_an_empty_folder_writes_nothing(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    run = tempfile.mkdtemp(prefix="empty-", dir=scratch)
    os.makedirs(f"{run}/in")
    run_until_done(start_batch_counts(stream_text_folder(spark, f"{run}/in"), f"{run}/out", f"{run}/cp"))
    schema = StructType([StructField("key", StringType()), StructField("n", LongType())])
    assert read_batches(spark, f"{run}/out", schema).count() == 0


def test_parquet_line_stream(spark, scratch, tables):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from tally.sources.lines import read_lines

    run = tempfile.mkdtemp(prefix="pq-lines-", dir=scratch)
    spark.createDataFrame([("A",), ("A",), ("b",)], "value string").coalesce(1).write.parquet(f"{run}/in")
    run_until_done(start_batch_counts(read_lines(spark, "parquet", f"{run}/in"), f"{run}/out", f"{run}/cp"))
    schema = StructType([StructField("key", StringType()), StructField("n", LongType())])
    assert {r["key"]: r["n"] for r in read_batches(spark, f"{run}/out", schema).collect()} == {"A": 2, "b": 1}


def test_dedup_counts_across_a_restart(spark, scratch, tables):
    from pyspark.sql import functions as F
    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

    from tally.operators.changelog import sum_per_key
    from tally.plans import lines as line_jobs
    from tally.sources.tables import read_table
    from tally.streaming.lines import start_dedup_interval_counts
    from tests.oracle import assert_matches

    run = tempfile.mkdtemp(prefix="dedup-restart-", dir=scratch)
    arrivals = read_table(spark, tables, "line_arrivals")
    # Two landings that share some lines, as a re-delivering receiver would.
    halves = [arrivals.filter(F.col("line_id") % 3 != 0), arrivals.filter((F.col("line_id") % 3 == 0) | (F.col("line_id") % 2 == 0))]
    os.makedirs(f"{run}/in")
    for i, half in enumerate(halves):
        half.coalesce(1).write.parquet(f"{run}/stage{i}")
        [name] = [n for n in os.listdir(f"{run}/stage{i}") if n.endswith(".parquet")]
        os.link(f"{run}/stage{i}/{name}", f"{run}/in/part-{i}.parquet")
        stamp = time.time() - 100 + i
        os.utime(f"{run}/in/part-{i}.parquet", (stamp, stamp))
        stream = spark.readStream.schema(arrivals.schema).parquet(f"{run}/in")
        run_until_done(start_dedup_interval_counts(stream, f"{run}/out", f"{run}/cp"))
    schema = StructType([StructField("window_start", TimestampType()), StructField("key", StringType()), StructField("n", LongType())])
    got = sum_per_key(read_batches(spark, f"{run}/out", schema), ["window_start", "key"], ["n"])
    assert_matches(got, line_jobs.dedup_line_counts_batch(spark, tables).toPandas())
