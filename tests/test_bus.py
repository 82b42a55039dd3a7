"""Message-bus jobs against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tally.plans import bus
from tests.oracle import assert_matches, duck

CASES = [
    (bus.bus_message_decode, bus.BUS_MESSAGE_DECODE_SQL),
    (bus.bus_partition_progress, bus.BUS_PARTITION_PROGRESS_SQL),
    (bus.sender_heartbeat_gaps, bus.SENDER_HEARTBEAT_GAPS_SQL),
    (bus.bus_bad_messages, bus.BUS_BAD_MESSAGES_SQL),
    (bus.bus_dedup_events, bus.BUS_DEDUP_EVENTS_SQL),
    (bus.bus_interval_counts, bus.BUS_INTERVAL_COUNTS_SQL),
    (bus.bus_stream_sql, bus.BUS_STREAM_SQL_SQL),
    (bus.bus_event_table, bus.BUS_EVENT_TABLE_SQL),
    (bus.bus_landing_table, bus.BUS_LANDING_TABLE_SQL),
    (bus.bus_events_by_city, bus.BUS_EVENTS_BY_CITY_SQL),
    (bus.bus_counts_to_jdbc, bus.BUS_INTERVAL_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_duckdb(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches(job(spark, folder), duck(folder, sql))


def test_batch_sql_runs_the_callers_query(spark, tables):
    got = bus.bus_batch_sql(spark, tables, "SELECT count(*) AS n, count(DISTINCT symbol) AS symbols FROM symbol_events")
    assert got.columns == ["batch_id", "n", "symbols"]
    decoded = bus.bus_message_decode(spark, tables)
    assert sum(r["n"] for r in got.collect()) == decoded.count()


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_per_batch_sql_sums_to_stream_sql(spark, request, which):
    from pyspark.sql import functions as F

    folder = request.getfixturevalue(which)
    per_batch = bus.bus_batch_sql(spark, folder).groupBy("symbol").agg(
        F.sum("events").alias("events"), F.sum("total_qty").alias("total_qty")
    )
    assert_matches(per_batch, bus.bus_stream_sql(spark, folder).toPandas())
