"""Hourly price bars per symbol, kept up to date from the message bus.

An event may come in several times, and the copy with the earliest message time
counts, whenever it is read. So the state holds one row for each event. A
micro-batch adds only events that are new to the bars. Copies are nearly always
equal; where they are not, the hours concerned are computed again when the bars
are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tally.operators.changelog import latest_per_key
from tally.operators.sql import sql_over
from tally.sources.bus import MAIN_TOPIC, RETRY_TOPIC
from tally.streaming.batches import read_batches, start_per_batch, write_batch
from tally.streaming.bus import symbol_events

#: Bars of one micro-batch, with all that is needed to join them with those of others.
BAR_PARTS_QUERY = """
SELECT window(event_time, '1 hour').start AS window_start, symbol,
       min(struct(event_time, event_id, price)) AS first, max(struct(event_time, event_id, price)) AS last,
       max(price) AS high, min(price) AS low, count(*) AS events, sum(qty) AS volume
FROM symbol_events
WHERE price IS NOT NULL AND event_time IS NOT NULL
GROUP BY window(event_time, '1 hour'), symbol
"""

_BARS_QUERY = """
SELECT window_start, symbol, min(first).price AS open, max(high) AS high, min(low) AS low, max(last).price AS close,
       sum(events) AS events, sum(volume) AS volume
FROM bar_parts
GROUP BY window_start, symbol
"""

_END = "STRUCT<event_time: TIMESTAMP, event_id: STRING, price: DOUBLE>"
_PARTS = f"window_start TIMESTAMP, symbol STRING, first {_END}, last {_END}, high DOUBLE, low DOUBLE, events BIGINT, volume BIGINT"
_VALUES = ["symbol", "qty", "price", "event_time"]
_EVENTS = "event_id STRING, symbol STRING, qty BIGINT, price DOUBLE, event_time TIMESTAMP, new BOOLEAN, disputed BOOLEAN"


def start_price_bars(
    messages: DataFrame,
    folder: str,
    topics: tuple[str, ...] = (MAIN_TOPIC, RETRY_TOPIC),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep price bars of the symbol events among ``messages`` in ``folder``.

    ``messages`` is any stream of bus records: a live subscription or stored
    ones. Started again on the same folder, the job goes on where it stopped;
    a repeated micro-batch replaces its own files. :func:`read_price_bars`
    gives the bars.
    """
    values = F.struct(*_VALUES)
    first = F.min(F.struct("msg_time", "topic", "partition", "offset", *_VALUES))
    # All rows of a micro-batch get the same current time, so an event is new if it has only one.
    events = symbol_events(messages, topics).withColumn("read_at", F.current_timestamp())
    events = events.where("event_id IS NOT NULL").groupBy("event_id").agg(
        first.alias("first"),
        (F.min("read_at") == F.max("read_at")).alias("new"),
        (~F.min(values).eqNullSafe(F.max(values))).alias("disputed"),
    )

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        changed = changed.where("new OR disputed")
        write_batch(changed.select("event_id", *[f"first.{v}" for v in _VALUES], "new", "disputed"), f"{folder}/events", batch_id)
        written = changed.sparkSession.read.schema(_EVENTS).parquet(f"{folder}/events/batch_id={batch_id}")
        write_batch(sql_over(written.where("new"), "symbol_events", BAR_PARTS_QUERY), f"{folder}/bars", batch_id)

    return start_per_batch(events, per_batch, f"{folder}/checkpoint", trigger, output_mode="update")


def read_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """``window_start, symbol, open, high, low, close, events, volume`` after all micro-batches so far.

    Hours begin on the hour in UTC, by event time. ``open`` and ``close`` are the
    prices of the first and last event by event time, then event_id. Events
    without price or event time are left out; a null symbol has bars of its own.
    """
    parts = read_batches(spark, f"{folder}/bars", StructType.fromDDL(_PARTS)).drop("batch_id")
    events = read_batches(spark, f"{folder}/events", StructType.fromDDL(_EVENTS))
    disputed = events.where("disputed").select("event_id").distinct()
    if not disputed.isEmpty():
        # Hours that such an event was or is part of, and all events of these hours as they stand now.
        hour = F.window("event_time", "1 hour").start.alias("window_start")
        hours = events.where("event_time IS NOT NULL").join(disputed, "event_id", "left_semi").select(hour).distinct()
        ids = events.where("event_time IS NOT NULL").select("event_id", hour).join(hours, "window_start", "left_semi")
        present = latest_per_key(events.join(ids, "event_id", "left_semi"), ["event_id"], _VALUES)
        again = sql_over(present, "symbol_events", BAR_PARTS_QUERY).join(hours, "window_start", "left_semi")
        parts = parts.join(hours, "window_start", "left_anti").unionByName(again)
    return sql_over(parts, "bar_parts", _BARS_QUERY)
