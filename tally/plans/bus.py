"""Jobs over ``bus_messages``: records captured from a message bus.

Captured copies repeat a (topic, partition, offset); every job counts each
once. Symbol events are decoded by :mod:`tally.sources.bus`. The jobs that
the bus feeds continuously read the table as a stream, so the same code runs
on a live subscription (:func:`tally.sources.bus.read_kafka`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tally.operators.changelog import latest_per_key, sum_per_key
from tally.operators.sketches import approx_distinct_per_group, quantile_sketch, sketch_quantiles
from tally.operators.sql import sql_over
from tally.sources.bus import (
    BAD_COLUMNS,
    DECODED_COLUMNS,
    HEARTBEAT_TOPIC,
    MAIN_TOPIC,
    RETRY_TOPIC,
    decodable,
    decode_symbol_events,
    land_decoded,
    read_kafka,
    unique_messages,
)
from tally.sources.catalog import load_table, save_bucketed
from tally.sources.jdbc import read_jdbc, run_statement, table_exists
from tally.sources.tables import read_table, stream_table
from tally.streaming.batches import read_batches, run_until_done, start_changes
from tally.streaming.bus import (
    first_occurrences,
    interval_symbol_counts,
    jdbc_upsert,
    probe_of,
    start_batch_sql,
    start_city_counts,
    start_jdbc_counts,
    start_landing,
    start_stream_sql,
    symbol_events,
)
from tally.streaming.facts import FACT_COLUMNS, refresh_event_table, start_first_events
from tally.streaming.prices import read_price_bars, start_price_bars
from tally.streaming.retries import read_retry_delays, start_retry_delays
from tally.workspace import local_path, new_run_dir, run_database

TABLE = "bus_messages"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def _main_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = _messages(spark, tables_dir).filter(F.col("topic") == F.lit(MAIN_TOPIC))
    return decode_symbol_events(unique_messages(messages))


def _events_stream(spark: SparkSession, tables_dir: str, topics: tuple[str, ...] = (MAIN_TOPIC,)) -> DataFrame:
    return symbol_events(stream_table(spark, tables_dir, TABLE), topics)


def bus_message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode symbol-events bodies into typed columns, one row per decodable
    message. Undecodable messages go to a quarantine folder written in the
    same pass; the decoded events are returned."""
    run = new_run_dir(spark, "bus-decode")
    decoded = _main_topic(spark, tables_dir)
    land_decoded(decoded, f"{run}/decoded")
    schema = decoded.select(*DECODED_COLUMNS, "value", "reason", F.lit("good").alias("outcome")).schema
    landed = spark.read.schema(schema).parquet(f"{run}/decoded")
    return landed.filter(F.col("outcome") == F.lit("good")).select(*DECODED_COLUMNS)


_DECODE_SQL_TEMPLATE = """
WITH msgs AS (
  SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM bus_messages WHERE topic IN ({topics})),
decoded AS (
  SELECT *, try(decode(value)) AS body FROM msgs
  WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL),
valid AS (
  SELECT *, CASE WHEN coalesce(json_valid(body) AND regexp_matches(body, '^\\s*\\{'), false) THEN body ELSE '{}' END AS j
  FROM decoded WHERE coalesce(json_valid(body) AND regexp_matches(body, '^\\s*\\{'), false))
SELECT topic, partition, "offset", timestamp AS msg_time, try(decode(key)) AS msg_key,
  CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN j ->> '$.event_id' END AS event_id,
  CASE WHEN json_type(j, '$.account_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.account_id' AS BIGINT) END AS account_id,
  CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN j ->> '$.symbol' END AS symbol,
  CASE WHEN json_type(j, '$.qty') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.qty' AS BIGINT) END AS qty,
  CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j ->> '$.price' AS DOUBLE) END AS price,
  CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN
    CASE WHEN regexp_full_match(j ->> '$.event_time', '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:\\d{2})')
           THEN TRY_CAST(j ->> '$.event_time' AS TIMESTAMPTZ)
         WHEN regexp_full_match(j ->> '$.event_time', '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
           THEN TRY_CAST((j ->> '$.event_time') || 'Z' AS TIMESTAMPTZ) END END AS event_time
FROM valid
"""


def _decoded_sql(*topics: str) -> str:
    """DuckDB statement of the decodable events of ``topics``."""
    return _DECODE_SQL_TEMPLATE.replace("{topics}", ", ".join(f"'{t}'" for t in topics))


BUS_MESSAGE_DECODE_SQL = f"""
SELECT partition, "offset", msg_time, msg_key, event_id, account_id, symbol, qty, price, event_time
FROM ({_decoded_sql(MAIN_TOPIC)})
"""


def bus_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symbol-events messages that cannot be decoded, with the reason."""
    decoded = _main_topic(spark, tables_dir)
    return decoded.filter(F.col("reason").isNotNull()).select(*BAD_COLUMNS)


BUS_BAD_MESSAGES_SQL = """
WITH msgs AS (SELECT DISTINCT partition, "offset", value FROM bus_messages WHERE topic = 'symbol-events'),
texts AS (SELECT *, try(decode(value)) AS body FROM msgs)
SELECT partition, "offset", value,
       CASE WHEN value IS NULL THEN 'null_value' WHEN body IS NULL THEN 'not_utf8' ELSE 'not_json_object' END AS reason
FROM texts
WHERE value IS NULL OR body IS NULL OR NOT coalesce(json_valid(body) AND regexp_matches(body, '^\\s*\\{'), false)
"""


def bus_partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: distinct offsets captured, offset range, latest time.

    Offsets are first made unique with an aggregate keyed by the full message
    id (balanced however few partitions there are); the per-partition
    aggregate then folds map-side."""
    unique = _messages(spark, tables_dir).groupBy("topic", "partition", "offset").agg(
        F.max("timestamp").alias("timestamp")
    )
    return unique.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("last_time"),
    )


BUS_PARTITION_PROGRESS_SQL = """
SELECT topic, partition, count(DISTINCT "offset") AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, max(timestamp) AS last_time
FROM bus_messages GROUP BY topic, partition
"""


def approx_distinct_accounts_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: decoded events and an estimate of distinct accounts."""
    events = decodable(_main_topic(spark, tables_dir))
    return approx_distinct_per_group(
        events, ["symbol"], "account_id", rows="events", estimate="accounts_est"
    )


DELAY_RANKS = [0.5, 0.9, 0.99]


def event_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol-events partition: decoded events, events with an event
    time, events produced more than a minute after their event time, the
    largest delay, and the median, 90th and 99th percentile delay in
    milliseconds (message time minus event time) from quantile sketches."""
    events = decodable(_main_topic(spark, tables_dir))
    delay_ms = F.floor((F.unix_micros("msg_time") - F.unix_micros("event_time")) / F.lit(1000)).cast("bigint")
    per_partition = events.select("partition", "event_time", delay_ms.alias("delay_ms")).groupBy("partition").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("event_time").alias("timed_events"),
        F.count(F.when(F.col("delay_ms") > 60_000, 1)).alias("late_events"),
        F.max("delay_ms").alias("max_delay_ms"),
        quantile_sketch("delay_ms").alias("_sketch"),
    )
    q = sketch_quantiles(F.col("_sketch"), DELAY_RANKS)
    return per_partition.select(
        "partition", "events", "timed_events", "late_events", "max_delay_ms",
        q[0].alias("delay_p50_ms"), q[1].alias("delay_p90_ms"), q[2].alias("delay_p99_ms"),
    )


def sender_heartbeat_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender on the heartbeat topic: heartbeats (each captured message
    once), first and last message time, and the longest silence between two
    consecutive heartbeats in seconds (null with a single heartbeat).

    Gaps are found inside (sender, hour) buckets first and then between
    consecutive non-empty buckets, so a sender with a large share of the
    heartbeats never has its whole history sorted in one task.
    """
    beats = _messages(spark, tables_dir).filter(F.col("topic") == F.lit(HEARTBEAT_TOPIC))
    beats = unique_messages(beats).select(
        F.coalesce(F.col("key").cast("string"), F.lit("")).alias("sender"),
        F.unix_micros("timestamp").alias("us"),
    )
    hour = F.floor(F.col("us") / F.lit(3_600_000_000)).alias("hour")
    in_hour = Window.partitionBy("sender", "hour").orderBy("us")
    bucketed = beats.select("sender", hour, "us").withColumn("gap", F.col("us") - F.lag("us").over(in_hour))
    buckets = bucketed.groupBy("sender", "hour").agg(
        F.count(F.lit(1)).alias("beats"),
        F.min("us").alias("first_us"),
        F.max("us").alias("last_us"),
        F.max("gap").alias("inner_gap"),
    )
    across = Window.partitionBy("sender").orderBy("hour")
    joined = buckets.withColumn("gap", F.col("first_us") - F.lag("last_us").over(across))
    per_sender = joined.groupBy("sender").agg(
        F.sum("beats").alias("heartbeats"),
        F.min("first_us").alias("first_us"),
        F.max("last_us").alias("last_us"),
        F.max(F.greatest("inner_gap", "gap")).alias("max_gap_us"),
    )
    return per_sender.select(
        "sender",
        "heartbeats",
        F.timestamp_micros("first_us").alias("first_time"),
        F.timestamp_micros("last_us").alias("last_time"),
        (F.col("max_gap_us") / F.lit(1_000_000)).alias("max_gap_seconds"),
    )


SENDER_HEARTBEAT_GAPS_SQL = """
WITH beats AS (
  SELECT DISTINCT topic, partition, "offset", key, timestamp FROM bus_messages WHERE topic = 'sender-heartbeats'),
gaps AS (
  SELECT coalesce(try(decode(key)), '') AS sender, timestamp,
         epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY coalesce(try(decode(key)), '') ORDER BY timestamp) AS gap
  FROM beats)
SELECT sender, count(*) AS heartbeats, min(timestamp) AS first_time, max(timestamp) AS last_time,
       max(gap) / 1000000.0 AS max_gap_seconds
FROM gaps GROUP BY sender
"""


_INTERVAL_COUNTS = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("symbol", StringType()),
        StructField("events", LongType()),
        StructField("total_qty", LongType()),
    ]
)


def bus_interval_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per one-minute interval of message time and symbol: decoded events
    and summed quantity, kept as streaming state across restarts."""
    run = new_run_dir(spark, "bus-interval-counts")
    totals = interval_symbol_counts(_events_stream(spark, tables_dir))
    run_until_done(start_changes(totals, f"{run}/changes", f"{run}/checkpoint"))
    changes = read_batches(spark, f"{run}/changes", _INTERVAL_COUNTS)
    return latest_per_key(changes, ["window_start", "symbol"], ["events", "total_qty"])


BUS_SYMBOL_EVENTS_SQL = f"SELECT * FROM ({BUS_MESSAGE_DECODE_SQL})"

BUS_INTERVAL_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL '1 minute', msg_time) AS window_start, symbol,
       count(*) AS events, CAST(sum(qty) AS BIGINT) AS total_qty
FROM ({BUS_MESSAGE_DECODE_SQL}) GROUP BY 1, 2
"""

# Events and quantity per symbol over the decoded event stream.
SYMBOL_TOTALS_QUERY = """
SELECT symbol, count(*) AS events, sum(qty) AS total_qty
FROM symbol_events GROUP BY symbol
"""

_SYMBOL_TOTALS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("events", LongType()),
        StructField("total_qty", LongType()),
    ]
)


def bus_stream_sql(spark: SparkSession, tables_dir: str, query: str = SYMBOL_TOTALS_QUERY) -> DataFrame:
    """SQL over a view of the decoded symbol-event stream: events and
    quantity per symbol, kept across restarts without double counting.

    ``query`` may be any aggregate over the view ``symbol_events`` that
    returns ``symbol``, ``events`` and ``total_qty``.
    """
    run = new_run_dir(spark, "bus-stream-sql")
    stream = start_stream_sql(
        _events_stream(spark, tables_dir), "symbol_events", query, f"{run}/changes", f"{run}/checkpoint"
    )
    run_until_done(stream)
    changes = read_batches(spark, f"{run}/changes", _SYMBOL_TOTALS)
    return latest_per_key(changes, ["symbol"], ["events", "total_qty"])


BUS_STREAM_SQL_SQL = f"""
SELECT symbol, count(*) AS events, CAST(sum(qty) AS BIGINT) AS total_qty
FROM ({BUS_MESSAGE_DECODE_SQL}) GROUP BY symbol
"""


def bus_batch_sql(spark: SparkSession, tables_dir: str, query: str = SYMBOL_TOTALS_QUERY) -> DataFrame:
    """A caller's SQL (by default events and quantity per symbol) run on each
    micro-batch of the decoded stream separately, over the view
    ``symbol_events``; every batch's result is kept with its ``batch_id``."""
    run = new_run_dir(spark, "bus-batch-sql")
    events = _events_stream(spark, tables_dir)
    stream = start_batch_sql(events, "symbol_events", query, f"{run}/results", f"{run}/checkpoint")
    run_until_done(stream)
    # The query planned over an empty batch gives its result schema.
    result_schema = sql_over(spark.createDataFrame([], events.schema), "symbol_events", query).schema
    results = read_batches(spark, f"{run}/results", result_schema)
    return results.select("batch_id", *result_schema.fieldNames())


_FIRST = StructType(
    [
        StructField("event_id", StringType()),
        StructField(
            "first",
            StructType(
                [
                    StructField("msg_time", TimestampType()),
                    StructField("topic", StringType()),
                    StructField("partition", IntegerType()),
                    StructField("offset", LongType()),
                    StructField("account_id", LongType()),
                    StructField("symbol", StringType()),
                    StructField("qty", LongType()),
                    StructField("event_time", TimestampType()),
                ]
            ),
        ),
    ]
)


def bus_dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event_id over the main and retry topics, from its earliest
    occurrence (by message time, then topic, partition, offset); repeated
    ids are dropped as the stream runs and the seen ids survive restarts."""
    run = new_run_dir(spark, "bus-dedup-events")
    firsts = first_occurrences(_events_stream(spark, tables_dir, (MAIN_TOPIC, RETRY_TOPIC)))
    run_until_done(start_changes(firsts, f"{run}/changes", f"{run}/checkpoint"))
    changes = read_batches(spark, f"{run}/changes", _FIRST)
    latest = latest_per_key(changes, ["event_id"], ["first"])
    return latest.select(
        "event_id",
        "first.topic",
        "first.partition",
        "first.offset",
        F.col("first.msg_time").alias("msg_time"),
        "first.account_id",
        "first.symbol",
        "first.qty",
        "first.event_time",
    )


BUS_DEDUP_EVENTS_SQL = f"""
SELECT event_id, topic, partition, "offset", msg_time, account_id, symbol, qty, event_time
FROM ({_decoded_sql(MAIN_TOPIC, RETRY_TOPIC)}) WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time, topic, partition, "offset") = 1
"""


def bus_price_bars(
    spark: SparkSession, tables_dir: str, servers: str | None = None, topics: tuple[str, ...] = (MAIN_TOPIC, RETRY_TOPIC)
) -> DataFrame:
    """Hourly opening, highest, lowest and closing price per symbol, with the
    number of events and their quantity; each event_id counts once, from its
    earliest occurrence. Reads what ``topics`` hold on the bus at ``servers``,
    or else the stored messages; ``python -m tally.bars`` keeps the bars up to
    date until stopped."""
    run = new_run_dir(spark, "bus-price-bars")
    messages = read_kafka(spark, servers, topics) if servers else stream_table(spark, tables_dir, TABLE)
    run_until_done(start_price_bars(messages, run, topics))
    return read_price_bars(spark, run)


BUS_PRICE_BARS_SQL = f"""
WITH events AS (
  SELECT * FROM ({_decoded_sql(MAIN_TOPIC, RETRY_TOPIC)}) WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time, topic, partition, "offset") = 1),
numbered AS (
  SELECT *, time_bucket(INTERVAL '1 hour', event_time) AS window_start,
         row_number() OVER (PARTITION BY time_bucket(INTERVAL '1 hour', event_time), symbol ORDER BY event_time, event_id) AS place,
         count(*) OVER (PARTITION BY time_bucket(INTERVAL '1 hour', event_time), symbol) AS places
  FROM events WHERE price IS NOT NULL AND event_time IS NOT NULL)
SELECT window_start, symbol, max(price) FILTER (place = 1) AS open, max(price) AS high, min(price) AS low,
       max(price) FILTER (place = places) AS close, count(*) AS events, CAST(sum(qty) AS BIGINT) AS volume
FROM numbered GROUP BY window_start, symbol
"""


def bus_event_table(spark: SparkSession, tables_dir: str, servers: str | None = None) -> DataFrame:
    """The analysts' table ``symbol_event_facts``: each symbol event once, from
    its earliest occurrence, with its account's data, partitioned by UTC day.
    Reads what both topics hold on the bus at ``servers``, or else the stored
    messages, as one stream."""
    run = new_run_dir(spark, "bus-event-table")
    table = f"{run_database(spark, run)}.symbol_event_facts"
    messages = read_kafka(spark, servers, (MAIN_TOPIC, RETRY_TOPIC)) if servers else stream_table(spark, tables_dir, TABLE)
    run_until_done(start_first_events(messages, run))
    refresh_event_table(spark, run, table, read_table(spark, tables_dir, "accounts"))
    return load_table(spark, table, FACT_COLUMNS)


BUS_EVENT_TABLE_SQL = f"""
WITH events AS (
  SELECT * FROM ({_decoded_sql(MAIN_TOPIC, RETRY_TOPIC)}) WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY msg_time, topic, partition, "offset") = 1)
SELECT event_id, msg_time, event_time, CAST(timezone('UTC', coalesce(event_time, msg_time)) AS DATE) AS day, symbol, qty, price,
       e.account_id, a.account_id IS NOT NULL AS account_known, sex, age, city
FROM events e LEFT JOIN accounts a ON a.account_id = e.account_id
"""


def bus_retry_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per re-sent symbol event, when its latest original of the hour before
    was sent and how long it waited; retries without one keep their row. Both
    topics are read as streams."""
    run = new_run_dir(spark, "bus-retry-delays")
    for query in start_retry_delays(stream_table(spark, tables_dir, TABLE), run):
        run_until_done(query)
    return read_retry_delays(spark, run)


BUS_RETRY_DELAYS_SQL = f"""
WITH retries AS (SELECT * FROM ({_decoded_sql(RETRY_TOPIC)}) WHERE event_id IS NOT NULL),
matched AS (
  SELECT r.partition, r."offset", r.event_id, r.msg_time AS retried_at, max(o.msg_time) AS original_at
  FROM retries r LEFT JOIN ({_decoded_sql(MAIN_TOPIC)}) o
    ON o.event_id = r.event_id AND o.msg_time <= r.msg_time AND o.msg_time >= r.msg_time - INTERVAL '1 hour'
  GROUP BY ALL)
SELECT *, (epoch_us(retried_at) - epoch_us(original_at)) // 1000 AS delay_ms FROM matched
"""


def account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account that the accounts table holds or an event names, with
    ``known`` (the table holds it), its events, their quantity and the latest
    event time. Dormant accounts have no events; unknown ones are not known.

    Events are folded per account before they meet the table, so the busiest
    account is one row there."""
    topics = _messages(spark, tables_dir).where(F.col("topic").isin(MAIN_TOPIC, RETRY_TOPIC))
    events = first_occurrences(decodable(decode_symbol_events(unique_messages(topics)))).select("first.*")
    per_account = events.where("account_id IS NOT NULL").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("qty").alias("total_qty"), F.max("event_time").alias("last_event_time")
    )
    accounts = read_table(spark, tables_dir, "accounts").select("account_id", F.lit(True).alias("known"))
    return accounts.join(per_account, "account_id", "full_outer").select(
        "account_id",
        F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("events", F.lit(0)).alias("events"),
        "total_qty",
        "last_event_time",
    )


ACCOUNT_ACTIVITY_SQL = f"""
WITH per_account AS (
  SELECT account_id, count(*) AS events, CAST(sum(qty) AS BIGINT) AS total_qty, max(event_time) AS last_event_time
  FROM ({BUS_DEDUP_EVENTS_SQL}) WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT coalesce(a.account_id, e.account_id) AS account_id, a.account_id IS NOT NULL AS known,
       coalesce(events, 0) AS events, total_qty, last_event_time
FROM accounts a FULL JOIN per_account e ON a.account_id = e.account_id
"""


def bus_landing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every captured record once into a catalog table partitioned by
    topic and UTC day, and return the landed table."""
    run = new_run_dir(spark, "bus-landing")
    name = f"{run_database(spark, run)}.bus_landing"
    path = f"{run}/bus_landing"
    run_until_done(start_landing(stream_table(spark, tables_dir, TABLE), name, path, f"{run}/checkpoint"))
    schema = (
        "partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP, timestamp_type INT, "
        "topic STRING, day DATE"
    )
    landed = spark.read.schema(schema).parquet(path)
    return landed.select("topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type", "day")


BUS_LANDING_TABLE_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, timestamp, timestamp_type,
       CAST(timezone('UTC', timestamp) AS DATE) AS day
FROM bus_messages
"""

_CITY_COUNTS = StructType(
    [
        StructField("city", StringType()),
        StructField("events", LongType()),
        StructField("total_qty", LongType()),
    ]
)


def bus_events_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events joined to the accounts table as it stands: events and
    quantity per account city (null city for unknown or null accounts)."""
    run = new_run_dir(spark, "bus-events-by-city")
    lookup = f"{run_database(spark, run)}.account_cities"
    cities = read_table(spark, tables_dir, "accounts").select("account_id", "city")
    # As many buckets as the cluster's joins have tasks.
    save_bucketed(cities, lookup, "account_id", int(spark.conf.get("spark.sql.shuffle.partitions")))
    query = start_city_counts(_events_stream(spark, tables_dir), spark.table(lookup), f"{run}/counts", f"{run}/checkpoint")
    run_until_done(query)
    return sum_per_key(read_batches(spark, f"{run}/counts", _CITY_COUNTS), ["city"], ["events", "total_qty"])


BUS_EVENTS_BY_CITY_SQL = f"""
SELECT a.city, count(*) AS events, CAST(sum(e.qty) AS BIGINT) AS total_qty
FROM ({BUS_MESSAGE_DECODE_SQL}) e LEFT JOIN accounts a ON a.account_id = e.account_id
GROUP BY a.city
"""

COUNTS_TABLE = "symbol_minute_counts"

_SYMBOL_TYPE = "VARCHAR(32672)"

_COUNTS_DDL = (
    f'CREATE TABLE {COUNTS_TABLE} ("row_key" VARCHAR(64) NOT NULL PRIMARY KEY, '
    f'"window_start" TIMESTAMP NOT NULL, "symbol" {_SYMBOL_TYPE}, '
    '"events" BIGINT, "total_qty" BIGINT)'
)


def bus_counts_to_jdbc(spark: SparkSession, tables_dir: str, url: str | None = None) -> DataFrame:
    """Keep per-minute symbol counts from the message stream up to date in
    database table ``symbol_minute_counts`` (upsert by window and symbol),
    and return the table read back. ``url`` names the database; by default it
    is a new embedded one, which serves local mode only."""
    run = new_run_dir(spark, "bus-counts-jdbc")
    url = url or f"jdbc:derby:{local_path(run)}/db;create=true"
    if not table_exists(spark, url, COUNTS_TABLE):
        run_statement(spark, url, _COUNTS_DDL, probe_of(url))
    upsert = jdbc_upsert(url, COUNTS_TABLE, ["window_start", "symbol"], ["events", "total_qty"], {"symbol": _SYMBOL_TYPE})
    totals = interval_symbol_counts(_events_stream(spark, tables_dir))
    run_until_done(start_jdbc_counts(totals, upsert, f"{run}/checkpoint"))
    return read_jdbc(spark, url, COUNTS_TABLE).select("window_start", "symbol", "events", "total_qty")
