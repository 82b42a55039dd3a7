"""Stored counts are merged while the stream runs, and every line counts once at any time."""

from __future__ import annotations

import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tally.streaming import rollup
from tally.streaming.batches import run_until_done
from tally.streaming.rollup import complete_folders, read_rolled_up_counts, start_rolled_up_counts

SCHEMA = "arrived_at timestamp, value string"


def _expected(lines):
    latest = max(at.date() for at, _ in lines)
    counts = Counter()
    for at, value in lines:
        width = timedelta(hours=1) if at.date() < latest else timedelta(seconds=10)
        start = at - (at - datetime(2024, 1, 1)) % width
        counts[start, start + width, value] += 1
    return {(*key, n) for key, n in counts.items()}


def _run(spark, run):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{run}/in")
    run_until_done(start_rolled_up_counts(stream, f"{run}/store", f"{run}/checkpoint", fan=2))


def test_merges_keep_every_count(spark, monkeypatch):
    random.seed(3)
    run = tempfile.mkdtemp(prefix="rollup-", dir="/tmp")
    lines, real = [], rollup._hourly
    # Days come in any order, so lines of a merged day arrive later too.
    for step, files in enumerate([3, 2, 4]):
        for _ in range(files):
            some = [(datetime(2024, 3, random.randint(1, 4)) + timedelta(seconds=random.randint(0, 9000)), random.choice(["A", "", "b"])) for _ in range(50)]
            spark.createDataFrame(some, SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/in")
            lines += some
        if step == 1:
            # The second start fails in its first merge; readers still see what was stored before it.
            monkeypatch.setattr(rollup, "_hourly", lambda *_: 1 / 0)
            with pytest.raises(Exception, match="ZeroDivisionError"):
                _run(spark, run)
            monkeypatch.setattr(rollup, "_hourly", real)
            assert complete_folders(spark, f"{run}/store") == [(0, 2), (2, 1), (3, 1)]
        _run(spark, run)
        assert {tuple(row) for row in read_rolled_up_counts(spark, f"{run}/store").collect()} == _expected(lines)
    assert complete_folders(spark, f"{run}/store") == [(0, 8), (8, 1)]


def test_nothing_stored(spark):
    assert read_rolled_up_counts(spark, tempfile.mkdtemp(prefix="rollup-", dir="/tmp")).count() == 0
