"""The table of symbol events as messages and accounts come in step by step."""

from __future__ import annotations

import json
from datetime import date, datetime

from tally.sources.bus import MAIN_TOPIC, RECORD_SCHEMA, RETRY_TOPIC, stream_records
from tally.streaming.batches import run_until_done
from tally.streaming.facts import refresh_event_table, start_first_events
from tally.workspace import new_run_dir, run_database


def _message(topic, offset, event, account, sent, event_time=None):
    # Messages made up for the test.
    body = {"event_id": event, "account_id": account, "symbol": "A", "qty": 1, "price": 2.5, "event_time": event_time}
    return (topic, 0, offset, None, json.dumps(body).encode(), sent, 0)


def test_late_accounts_and_earlier_copies(spark):
    run = new_run_dir(spark, "event-table-test")
    table = f"{run_database(spark, run)}.facts"

    def step(messages, accounts):
        spark.createDataFrame(messages, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/in")
        run_until_done(start_first_events(stream_records(spark, (MAIN_TOPIC, RETRY_TOPIC), folder=f"{run}/in"), run))
        accounts = spark.createDataFrame(accounts, "account_id long, sex string, age int, city string")
        changed = refresh_event_table(spark, run, table, accounts)
        rows = {r.event_id: (r.day, r.account_known, r.city) for r in spark.table(table).collect()}
        assert spark.table(table).count() == len(rows)
        return changed, rows

    second, third = date(2024, 3, 5), date(2024, 3, 6)
    first_messages = [
        _message(MAIN_TOPIC, 1, "a", 7, datetime(2024, 3, 5, 12), "2024-03-05T11:00:00Z"),
        _message(RETRY_TOPIC, 1, "b", 8, datetime(2024, 3, 6, 0, 5)),
    ]
    changed, rows = step(first_messages, [])
    assert changed == [second, third]
    assert rows == {"a": (second, False, None), "b": (third, False, None)}
    # The same messages again change nothing; a new account completes only its own events' days.
    assert step(first_messages, []) == ([], rows)
    changed, rows = step([], [(7, None, 30, "Oslo")])
    assert changed == [second]
    assert rows == {"a": (second, True, "Oslo"), "b": (third, False, None)}
    # An earlier copy of an event without a time of its own moves it to the day before.
    changed, rows = step([_message(MAIN_TOPIC, 2, "b", 8, datetime(2024, 3, 5, 23, 55))], [(7, None, 30, "Oslo")])
    assert changed == [second, third]
    assert rows == {"a": (second, True, "Oslo"), "b": (second, False, None)}
