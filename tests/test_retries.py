"""Delays of re-sent events against the batch join, and state that is dropped in time."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timedelta

import pytest

from tally.plans import bus
from tally.sources.bus import MAIN_TOPIC, RECORD_SCHEMA, RETRY_TOPIC
from tally.sources.tables import read_table
from tally.streaming.batches import run_until_done
from tally.streaming.retries import read_retry_delays, start_retry_delays
from tests.oracle import assert_matches, duck

START = datetime(2024, 3, 4)


def _step(spark, run, messages, **options):
    """Land ``messages`` and start both queries anew; returns what they did in their last micro-batch."""
    messages.coalesce(1).write.mode("append").parquet(f"{run}/in")
    queries = start_retry_delays(spark.readStream.schema(RECORD_SCHEMA).parquet(f"{run}/in"), f"{run}/job", **options)
    for query in queries:
        run_until_done(query)
    return [query.lastProgress for query in queries]


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_duckdb(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_matches(bus.bus_retry_delays(spark, folder), duck(folder, bus.BUS_RETRY_DELAYS_SQL))


def test_retries_before_their_originals_and_a_restart(spark, tables):
    run = tempfile.mkdtemp(prefix="retries-", dir="/tmp")
    messages = read_table(spark, tables, "bus_messages")
    _step(spark, run, messages.where(f"topic = '{RETRY_TOPIC}' OR offset % 2 = 0"))
    _step(spark, run, messages.where("offset % 2 = 1 OR offset % 3 = 0"))
    assert_matches(read_retry_delays(spark, f"{run}/job"), duck(tables, bus.BUS_RETRY_DELAYS_SQL))


def test_old_originals_are_forgotten(spark):
    def message(topic, hour, offset):
        # A message made up for the test.
        body = json.dumps({"event_id": f"e{offset}"}).encode()
        return topic, 0, offset, None, body, START + timedelta(hours=hour), 0

    run, kept = tempfile.mkdtemp(prefix="retries-", dir="/tmp"), []
    for hour in range(0, 40, 10):
        rows = [message(topic, hour, hour * 100 + i) for i in range(50) for topic in (MAIN_TOPIC, RETRY_TOPIC)]
        progress = _step(spark, run, spark.createDataFrame(rows, RECORD_SCHEMA), late="2 hours")
        kept.append(sum(state.numRowsTotal for state in progress[1].stateOperators))
    # Later starts hold no more than the first did, whatever came in between.
    assert kept[-1] <= 100
    delays = read_retry_delays(spark, f"{run}/job").collect()
    assert [row.delay_ms for row in delays] == [0] * 200
