"""Silent senders and the nearest events of each moment."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

import pytest

from tally.operators.bursts import bursts
from tally.operators.nearest import nearest_events
from tally.plans import bus, senders
from tally.sources.tables import read_table
from tally.streaming.batches import run_until_done
from tally.streaming.lines import read_sender_bursts, start_sender_bursts
from tests.oracle import assert_matches, duck

CASES = [
    (senders.sender_silences, senders.SENDER_SILENCES_SQL),
    (senders.sender_bursts, senders.SENDER_BURSTS_SQL),
    (bus.account_activity, bus.ACCOUNT_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), duck(folder, sql))


def test_accounts_without_events_and_events_without_account(spark, tables):
    found = bus.account_activity(spark, tables)
    counts = {(r.known, r.events > 0) for r in found.select("known", "events").distinct().collect()}
    assert counts == {(True, True), (True, False), (False, True)}
    assert found.where("NOT known AND events = 0").count() == 0


def test_nearest_events(spark):
    random.seed(2)
    start = datetime(1969, 12, 31, 23)

    def times(n, span):
        return [(random.choice(["a", "b", "c", None]), start + timedelta(seconds=random.randint(0, span))) for _ in range(n)]

    events, moments = times(60, 9000), times(80, 9500) + [("d", start)]
    schema = "who string, at timestamp"
    found = nearest_events(spark.createDataFrame(moments, schema), spark.createDataFrame(events, schema), "who").collect()
    expected = [
        (
            who,
            at,
            max((t for w, t in events if w == who is not None and t <= at), default=None),
            min((t for w, t in events if w == who is not None and t > at), default=None),
        )
        for who, at in moments
    ]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_late_lines_join_bursts_across_restarts(spark, tables):
    run = tempfile.mkdtemp(prefix="bursts-", dir="/tmp")
    lines = read_table(spark, tables, "line_arrivals")
    # Every third line first, and some lines again.
    for step in ("line_id % 3 = 0", "line_id % 3 = 1 OR line_id % 5 = 0", "line_id % 3 = 2"):
        lines.where(step).coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = spark.readStream.schema(lines.schema).parquet(f"{run}/in")
        run_until_done(start_sender_bursts(stream, f"{run}/bursts", f"{run}/checkpoint"))
    assert_matches(read_sender_bursts(spark, f"{run}/bursts"), duck(tables, senders.SENDER_BURSTS_SQL))


def test_bursts_over_pieces(spark):
    random.seed(8)
    start = datetime(1969, 12, 31, 23, 50)
    times = sorted(start + timedelta(seconds=random.choice([1, 30, 60, 61, 500])) * i for i in range(40))
    expected = []
    for at in times:
        if expected and at - expected[-1][1] <= timedelta(seconds=60):
            expected[-1] = (expected[-1][0], at, expected[-1][2] + 1)
        else:
            expected.append((at, at, 1))
    parts = spark.createDataFrame([("s", at, at, 1) for at in times], "who string, first timestamp, last timestamp, events long")
    halves = [bursts(parts.where(f"minute(first) % 2 = {i}"), "who", width_seconds=100) for i in (0, 1)]
    for found in (bursts(parts, "who", width_seconds=100), bursts(halves[0].union(halves[1]), "who", width_seconds=70)):
        assert sorted((r.first, r.last, r.events) for r in found.collect()) == expected
