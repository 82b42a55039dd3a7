"""Approximate jobs checked against exact counts and their stated bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tally.operators.sketches import frequent_items
from tally.plans import bus, lines
from tally.sources.tables import read_table


def _within(est: int, exact: int) -> bool:
    return abs(est - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_distinct_lines_per_hour(spark, request, which):
    folder = request.getfixturevalue(which)
    est = {r["window_start"]: (r["lines"], r["distinct_est"]) for r in lines.approx_distinct_lines_per_hour(spark, folder).collect()}
    exact = (
        read_table(spark, folder, "line_arrivals")
        .groupBy(F.window("arrived_at", "1 hour").start.alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("value").alias("d"))
        .collect()
    )
    assert len(est) == len(exact)
    for r in exact:
        got_lines, got_est = est[r["w"]]
        assert got_lines == r["lines"]
        assert _within(got_est, r["d"]), (r["w"], got_est, r["d"])


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_distinct_accounts_per_symbol(spark, request, which):
    folder = request.getfixturevalue(which)
    est = {r["symbol"]: (r["events"], r["accounts_est"]) for r in bus.approx_distinct_accounts_per_symbol(spark, folder).collect()}
    decoded = bus.bus_message_decode(spark, folder)
    exact = decoded.groupBy("symbol").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("account_id").alias("d")).collect()
    assert len(est) == len(exact)
    for r in exact:
        events, got = est[r["symbol"]]
        assert events == r["events"]
        assert _within(got, r["d"])


def _check_heavy(result, counts: dict, total: int, support: float, error: float) -> None:
    got = {r["key"]: r["n_est"] for r in result.collect()}
    for key, n in counts.items():
        if n >= support * total:
            assert key in got, key
        if n < (support - error) * total:
            assert key not in got, key
    for key, est in got.items():
        assert counts[key] - error * total <= est <= counts[key]


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_top_lines_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    arrivals = read_table(spark, folder, "line_arrivals")
    counts = {r["value"]: r["n"] for r in arrivals.groupBy("value").agg(F.count(F.lit(1)).alias("n")).collect()}
    _check_heavy(lines.approx_top_lines(spark, folder), counts, arrivals.count(), 0.01, 0.001)


def test_frequent_items_brute_force(spark):
    # Made-up keys: one key holds a third of the rows, a long tail of rare
    # keys, a null key, an empty string and look-alikes.
    rows = [("A",)] * 3000 + [("a",)] * 400 + [(" A",)] * 95 + [("",)] * 120 + [(None,)] * 150
    rows += [(f"k{i}",) for i in range(5000)] + [("B",)] * 880
    df = spark.createDataFrame(rows, "value string").repartition(7)
    counts: dict = {}
    for (v,) in rows:
        counts[v] = counts.get(v, 0) + 1
    _check_heavy(frequent_items(df, "value", 0.01, 0.001), counts, len(rows), 0.01, 0.001)
    _check_heavy(frequent_items(df, "value", 0.05, 0.01), counts, len(rows), 0.05, 0.01)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_arrival_lag_quantiles(spark, request, which):
    import bisect

    folder = request.getfixturevalue(which)
    got = {r["sender"]: r for r in lines.arrival_lag_quantiles(spark, folder).collect()}
    arrivals = read_table(spark, folder, "line_arrivals")
    lags: dict = {}
    totals: dict = {}
    for r in arrivals.select("sender", "arrived_at", "sent_at").collect():
        totals[r["sender"]] = totals.get(r["sender"], 0) + 1
        if r["sent_at"] is not None:
            delta = r["arrived_at"] - r["sent_at"]
            micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
            lags.setdefault(r["sender"], []).append(micros // 1000)
    assert set(got) == set(totals)
    for sender, row in got.items():
        values = sorted(lags.get(sender, []))
        assert row["lines"] == totals[sender] and row["timed_lines"] == len(values)
        assert row["late_lines"] == sum(v > 60_000 for v in values)
        assert row["early_lines"] == sum(v < 0 for v in values)
        if not values:
            assert row["lag_p50_ms"] is None
            continue
        assert row["max_lag_ms"] == values[-1]
        for rank, name in [(0.5, "lag_p50_ms"), (0.9, "lag_p90_ms"), (0.99, "lag_p99_ms")]:
            est = row[name]
            lo = bisect.bisect_left(values, est) / len(values)
            hi = bisect.bisect_right(values, est) / len(values)
            assert lo - 0.03 <= rank <= hi + 0.03, (sender, name, est, lo, hi)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_event_delay_quantiles(spark, request, which):
    import bisect

    folder = request.getfixturevalue(which)
    got = {r["partition"]: r for r in bus.event_delay_quantiles(spark, folder).collect()}
    delays: dict = {}
    events: dict = {}
    for r in bus.bus_message_decode(spark, folder).select("partition", "msg_time", "event_time").collect():
        events[r["partition"]] = events.get(r["partition"], 0) + 1
        if r["event_time"] is not None:
            d = r["msg_time"] - r["event_time"]
            delays.setdefault(r["partition"], []).append(((d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds) // 1000)
    assert set(got) == set(events)
    for part, row in got.items():
        values = sorted(delays.get(part, []))
        assert row["events"] == events[part] and row["timed_events"] == len(values)
        assert row["late_events"] == sum(v > 60_000 for v in values)
        if values:
            assert row["max_delay_ms"] == values[-1]
            for rank, name in [(0.5, "delay_p50_ms"), (0.9, "delay_p90_ms"), (0.99, "delay_p99_ms")]:
                lo = bisect.bisect_left(values, row[name]) / len(values)
                hi = bisect.bisect_right(values, row[name]) / len(values)
                assert lo - 0.03 <= rank <= hi + 0.03
