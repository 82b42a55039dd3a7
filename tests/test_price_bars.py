"""Price bars from messages in any order, with unequal copies, and across a restart."""

from __future__ import annotations

import json
import os
import random
import tempfile
from datetime import datetime, timedelta

from tally.plans import bus
from tally.sources.bus import MAIN_TOPIC, RECORD_SCHEMA, RETRY_TOPIC, stream_records
from tally.sources.tables import read_table
from tally.streaming.batches import run_until_done
from tally.streaming.prices import read_price_bars, start_price_bars
from tests.oracle import assert_matches, duck

START = datetime(2024, 3, 4, 10)


def _bars_in_steps(spark, steps):
    """Land one file after another, and start the job anew for each."""
    run = tempfile.mkdtemp(prefix="bars-", dir="/tmp")
    for step in steps:
        step.coalesce(1).write.mode("append").parquet(f"{run}/in")
        records = stream_records(spark, (MAIN_TOPIC, RETRY_TOPIC), folder=f"{run}/in")
        run_until_done(start_price_bars(records, f"{run}/bars"))
    return run, read_price_bars(spark, f"{run}/bars")


def test_stored_messages_backwards_with_restarts(spark, tables):
    messages = read_table(spark, tables, "bus_messages")
    late, middle = "timestamp >= '2024-03-08'", "timestamp >= '2024-03-05' AND timestamp < '2024-03-08'"
    steps = [messages.where(late), messages.where(middle), messages.where(f"NOT ({late})")]
    assert_matches(_bars_in_steps(spark, steps)[1], duck(tables, bus.BUS_PRICE_BARS_SQL))


def test_copies_that_differ(spark):
    """The copy with the earliest message time counts, whenever it comes in."""
    # Messages made up for the test.
    random.seed(4)
    rows, offset = [], 0
    for event in range(60):
        for _ in range(random.choice([1, 1, 2, 3])):
            offset += 1
            time = START + timedelta(minutes=random.randint(0, 240))
            body = {"event_id": f"e{event}", "symbol": random.choice(["A", "B", None]), "price": random.choice([None, 1.5, 2.5, 9]), "qty": event}
            body["event_time"] = random.choice([None, time.strftime("%Y-%m-%dT%H:%M:%SZ")])
            topic = random.choice([MAIN_TOPIC, RETRY_TOPIC])
            rows.append((topic, 0, offset, None, json.dumps(body).encode(), START + timedelta(seconds=random.randint(0, 999)), 0))
    random.shuffle(rows)
    steps = [spark.createDataFrame(rows[i::3], RECORD_SCHEMA) for i in range(3)]
    run, bars = _bars_in_steps(spark, steps)
    os.makedirs(f"{run}/tables")
    stored = spark.createDataFrame(rows, RECORD_SCHEMA).toPandas()
    stored["timestamp"] = stored["timestamp"].dt.tz_localize("UTC")
    stored.to_parquet(f"{run}/tables/bus_messages.parquet")
    assert_matches(bars, duck(f"{run}/tables", bus.BUS_PRICE_BARS_SQL))


def test_no_messages(spark):
    _, bars = _bars_in_steps(spark, [spark.createDataFrame([], RECORD_SCHEMA)])
    assert bars.columns == ["window_start", "symbol", "open", "high", "low", "close", "events", "volume"]
    assert bars.count() == 0
