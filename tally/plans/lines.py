"""Jobs over ``line_arrivals``: lines as a line receiver lands them.

Every job keys on the whole line exactly as stored (no split, trim, case
change or Unicode normalisation; the empty string is a key) and counts
every arrival, re-delivered copies included, unless it says otherwise.
Intervals are epoch-aligned in UTC, start inclusive, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tally.operators.changelog import sum_per_key
from tally.operators.counts import (
    count_by_key,
    dedup_interval_counts,
    interval_counts,
    interval_totals,
    running_counts,
    sliding_from_counts,
    word_counts,
)
from tally.operators.ranking import preview, top_k, top_k_per_group
from tally.operators.sketches import approx_distinct_per_group, frequent_items, quantile_sketch, sketch_quantiles
from tally.sources.tables import read_table, stream_table
from tally.streaming.batches import read_batches, run_until_done
from tally.streaming.lines import (
    read_running_counts,
    start_batch_counts,
    start_closed_window_counts,
    start_dedup_interval_counts,
    start_interval_counts,
    start_running_counts,
)
from tally.workspace import new_run_dir

TABLE = "line_arrivals"

_COUNTS_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("key", StringType()),
        StructField("n", LongType()),
    ]
)
_FILE_COUNTS_SCHEMA = StructType(
    [
        StructField("landed_file", StringType()),
        StructField("key", StringType()),
        StructField("n", LongType()),
    ]
)


def _by_count() -> list:
    """Most frequent first, ties in key (code point) order."""
    return [F.col("n").desc(), F.col("key").asc()]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE)


def line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each distinct whole line arrived, over all arrivals."""
    return count_by_key(_lines(spark, tables_dir), "value")


LINE_COUNTS_SQL = "SELECT value AS key, count(*) AS n FROM line_arrivals GROUP BY value"


def hourly_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of arrival, how often each distinct whole line arrived in it."""
    return interval_counts(_lines(spark, tables_dir), "arrived_at", "value", "1 hour")


HOURLY_LINE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL '1 hour', arrived_at) AS window_start, value AS key, count(*) AS n
FROM line_arrivals GROUP BY 1, 2
"""


def sent_interval_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second interval of the sender's clock, each whole line's count.

    Lines without a sender time are dropped; late and early-stamped lines
    count in the interval of their sender time."""
    return interval_counts(_lines(spark, tables_dir), "sent_at", "value", "10 seconds")


SENT_INTERVAL_COUNTS_SQL = """
SELECT time_bucket(INTERVAL '10 seconds', sent_at) AS window_start, value AS key, count(*) AS n
FROM line_arrivals WHERE sent_at IS NOT NULL GROUP BY 1, 2
"""


def batch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second arrival interval: lines arrived and distinct lines held."""
    counts = interval_counts(_lines(spark, tables_dir), "arrived_at", "value", "10 seconds")
    return interval_totals(counts)


BATCH_TOTALS_SQL = """
SELECT time_bucket(INTERVAL '10 seconds', arrived_at) AS window_start,
       count(*) AS lines, count(DISTINCT value) AS distinct_keys
FROM line_arrivals GROUP BY 1
"""


def sender_interval_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender and 10-second arrival interval: lines received and distinct
    lines among them, to spot a sender flooding or repeating itself."""
    arrivals = _lines(spark, tables_dir)
    window = F.window("arrived_at", "10 seconds")
    per_key = arrivals.groupBy("sender", window.alias("window"), "value").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("sender", F.col("window.start").alias("window_start")).agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_keys")
    )


SENDER_INTERVAL_TOTALS_SQL = """
SELECT sender, time_bucket(INTERVAL '10 seconds', arrived_at) AS window_start,
       count(*) AS lines, count(DISTINCT value) AS distinct_keys
FROM line_arrivals GROUP BY 1, 2
"""


LAG_RANKS = [0.5, 0.9, 0.99]


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender: lines, lines with a sender time, late lines (arrived more
    than a minute after they were sent), early lines (stamped after they
    arrived: clock skew), the largest lag, and the median, 90th and 99th
    percentile lag in milliseconds from mergeable quantile sketches."""
    arrivals = _lines(spark, tables_dir)
    lag_ms = F.floor((F.unix_micros("arrived_at") - F.unix_micros("sent_at")) / F.lit(1000)).cast("bigint")
    with_lag = arrivals.select("sender", "sent_at", lag_ms.alias("lag_ms"))
    per_sender = with_lag.groupBy("sender").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("sent_at").alias("timed_lines"),
        F.count(F.when(F.col("lag_ms") > 60_000, 1)).alias("late_lines"),
        F.count(F.when(F.col("lag_ms") < 0, 1)).alias("early_lines"),
        F.max("lag_ms").alias("max_lag_ms"),
        quantile_sketch("lag_ms").alias("_sketch"),
    )
    q = sketch_quantiles(F.col("_sketch"), LAG_RANKS)
    return per_sender.select(
        "sender", "lines", "timed_lines", "late_lines", "early_lines", "max_lag_ms",
        q[0].alias("lag_p50_ms"), q[1].alias("lag_p90_ms"), q[2].alias("lag_p99_ms"),
    )


def top_lines_per_hour(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per hour of arrival, the ten (``k``) most frequent lines (ties by key)."""
    hourly = hourly_line_counts(spark, tables_dir)
    return top_k_per_group(hourly, "window_start", _by_count(), k).select(
        "window_start", "rank", "key", "n"
    )


TOP_LINES_PER_HOUR_SQL = f"""
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, key) AS INTEGER) AS rank, key, n
FROM ({HOURLY_LINE_COUNTS_SQL})
QUALIFY rank <= 10
"""


def top_lines_overall(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The hundred (``k``) most frequent lines over all arrivals (ties by key)."""
    return top_k(line_counts(spark, tables_dir), _by_count(), k).select("rank", "key", "n")


TOP_LINES_OVERALL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, key) AS INTEGER) AS rank, key, n
FROM ({LINE_COUNTS_SQL})
QUALIFY rank <= 100
"""


def hourly_preview(spark: SparkSession, tables_dir: str, rows: int = 10) -> DataFrame:
    """Per hour, the first ten (``rows``) keys in key order with their counts,
    flagged ``truncated`` when the hour held more keys."""
    hourly = hourly_line_counts(spark, tables_dir)
    return preview(hourly, "window_start", [F.col("key").asc()], rows).select(
        "window_start", "key", "n", "truncated"
    )


HOURLY_PREVIEW_SQL = f"""
SELECT window_start, key, n, count(*) OVER (PARTITION BY window_start) > 10 AS truncated
FROM ({HOURLY_LINE_COUNTS_SQL})
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY key) <= 10
"""


def line_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every arrived line (runs of characters other than space, tab,
    CR and LF) and how often each occurs."""
    return word_counts(_lines(spark, tables_dir), "value")


LINE_WORD_COUNTS_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(value, '[ \\t\\r\\n]+')) AS word FROM line_arrivals)
WHERE word <> '' GROUP BY word
"""


def approx_distinct_lines_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of arrival: exact line count and an estimate of distinct lines."""
    est = approx_distinct_per_group(
        _lines(spark, tables_dir),
        [F.window("arrived_at", "1 hour").alias("window")],
        "value",
        rows="lines",
    )
    return est.select(F.col("window.start").alias("window_start"), "lines", "distinct_est")


def approx_top_lines(
    spark: SparkSession, tables_dir: str, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Lines making up at least 1 % (``support``) of all arrivals, with counts
    that are low by at most 0.1 % (``error``) of all arrivals."""
    return frequent_items(_lines(spark, tables_dir), "value", support=support, error=error)


def _running_counts(spark: SparkSession, tables_dir: str, ts: str, job: str) -> DataFrame:
    run = new_run_dir(spark, job)
    lines = stream_table(spark, tables_dir, TABLE)
    run_until_done(start_running_counts(lines, f"{run}/counts", f"{run}/totals", f"{run}/checkpoint", ts=ts))
    return read_running_counts(spark, f"{run}/counts", f"{run}/totals")


def running_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second arrival interval and key present: its count there and
    its running total since the first interval. The arrivals are read as a
    stream; totals carry from batch to batch and across restarts."""
    return _running_counts(spark, tables_dir, "arrived_at", "running-line-counts")


def running_line_counts_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals as in :func:`running_line_counts` by the sender's clock.
    However late a line arrives, it counts in the interval it was sent in and
    corrects every later total; lines without a sending time are left out."""
    return _running_counts(spark, tables_dir, "sent_at", "running-line-counts-late")


def running_line_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`running_line_counts` as one batch query over the whole table."""
    counts = interval_counts(_lines(spark, tables_dir), "arrived_at", "value", "10 seconds")
    return running_counts(counts).select("window_start", "key", "n", "total")


RUNNING_LINE_COUNTS_SQL = """
SELECT window_start, key, n,
       CAST(sum(n) OVER (PARTITION BY key ORDER BY window_start) AS BIGINT) AS total
FROM (SELECT time_bucket(INTERVAL '10 seconds', arrived_at) AS window_start, value AS key, count(*) AS n
      FROM line_arrivals GROUP BY 1, 2)
"""

RUNNING_LINE_COUNTS_LATE_SQL = """
SELECT window_start, key, n,
       CAST(sum(n) OVER (PARTITION BY key ORDER BY window_start) AS BIGINT) AS total
FROM (SELECT time_bucket(INTERVAL '10 seconds', sent_at) AS window_start, value AS key, count(*) AS n
      FROM line_arrivals WHERE sent_at IS NOT NULL GROUP BY 1, 2)
"""


def sliding_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line's count over 30-second arrival windows advancing by 10 seconds."""
    counts = interval_counts(_lines(spark, tables_dir), "arrived_at", "value", "10 seconds")
    return sliding_from_counts(counts, "30 seconds", "10 seconds")


SLIDING_LINE_COUNTS_SQL = """
SELECT window_start, window_start + INTERVAL '30 seconds' AS window_end, key, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT time_bucket(INTERVAL '10 seconds', arrived_at) - INTERVAL (s) SECOND AS window_start,
             value AS key, count(*) AS n
      FROM line_arrivals, (VALUES (0), (10), (20)) AS shifts(s)
      GROUP BY 1, 2)
GROUP BY 1, 2, 3
"""


def network_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay of the continuous line-count job over the stored arrivals.

    The arrivals are read as a stream; each micro-batch counts its lines per
    10-second arrival interval, writes them under its batch id and emits
    its preview (at most ten pairs per interval) to a preview folder. An
    interval split over two micro-batches is summed when read back.
    """
    return _replay_interval_counts(spark, tables_dir)[0]


NETWORK_BATCH_COUNTS_SQL = """
SELECT time_bucket(INTERVAL '10 seconds', arrived_at) AS window_start, value AS key, count(*) AS n
FROM line_arrivals GROUP BY 1, 2
"""


def network_batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's preview: at most ten pairs per 10-second interval (first in
    key order), flagged ``truncated`` when the interval held more keys."""
    counts = _replay_interval_counts(spark, tables_dir)[0]
    return preview(counts, "window_start", [F.col("key").asc()], 10).select(
        "window_start", "key", "n", "truncated"
    )


NETWORK_BATCH_PREVIEW_SQL = f"""
SELECT window_start, key, n, count(*) OVER (PARTITION BY window_start) > 10 AS truncated
FROM ({NETWORK_BATCH_COUNTS_SQL})
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY key) <= 10
"""


def _replay_interval_counts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    run = new_run_dir(spark, "interval-counts")
    query = start_interval_counts(
        stream_table(spark, tables_dir, TABLE),
        sink=f"{run}/counts",
        checkpoint=f"{run}/checkpoint",
        preview_sink=f"{run}/preview",
    )
    run_until_done(query)
    parts = read_batches(spark, f"{run}/counts", _COUNTS_SCHEMA)
    return sum_per_key(parts, ["window_start", "key"], ["n"]), run




def dedup_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second arrival interval, each line's count with re-delivered
    copies (same ``line_id``) counted once; copies are dropped as the stream
    runs and the seen ids are kept across a restart."""
    run = new_run_dir(spark, "dedup-line-counts")
    query = start_dedup_interval_counts(
        stream_table(spark, tables_dir, TABLE), sink=f"{run}/counts", checkpoint=f"{run}/checkpoint"
    )
    run_until_done(query)
    parts = read_batches(spark, f"{run}/counts", _COUNTS_SCHEMA)
    return sum_per_key(parts, ["window_start", "key"], ["n"])


def dedup_line_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`dedup_line_counts` as one batch query over the whole table."""
    return dedup_interval_counts(_lines(spark, tables_dir), "arrived_at", "value", "line_id")


DEDUP_LINE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL '10 seconds', arrived_at) AS window_start, value AS key,
       count(DISTINCT line_id) AS n
FROM line_arrivals GROUP BY 1, 2
"""


def file_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each whole line's count within each landed file, from a stream of the
    landed lines; counts never carry from one file to another."""
    run = new_run_dir(spark, "file-batch-counts")
    query = start_batch_counts(
        stream_table(spark, tables_dir, TABLE),
        sink=f"{run}/counts",
        checkpoint=f"{run}/checkpoint",
        batch_key="landed_file",
    )
    run_until_done(query)
    parts = read_batches(spark, f"{run}/counts", _FILE_COUNTS_SCHEMA)
    return sum_per_key(parts, ["landed_file", "key"], ["n"])


FILE_BATCH_COUNTS_SQL = """
SELECT landed_file, value AS key, count(*) AS n FROM line_arrivals GROUP BY 1, 2
"""


def sent_window_counts_watermark(
    spark: SparkSession, tables_dir: str, allowed_delay: str = "1 minute"
) -> DataFrame:
    """Per 10-second interval of sender time, each line's count, emitted only
    for intervals the watermark has closed; lines more than a minute
    (``allowed_delay``) behind the newest sender time seen are dropped."""
    run = new_run_dir(spark, "sent-window-counts")
    query = start_closed_window_counts(
        stream_table(spark, tables_dir, TABLE),
        table_dir=f"{run}/counts",
        checkpoint=f"{run}/checkpoint",
        allowed_delay=allowed_delay,
    )
    run_until_done(query)
    return spark.read.schema(_COUNTS_SCHEMA).parquet(f"{run}/counts")
