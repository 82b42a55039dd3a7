"""Jobs on how senders behave: when they deliver lines, and when they only say that they are alive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.json import json_string
from tally.operators.nearest import nearest_events
from tally.sources.bus import HEARTBEAT_TOPIC, decodable, decode_messages, unique_messages
from tally.sources.tables import read_table, stream_table
from tally.streaming.batches import run_until_done
from tally.streaming.lines import read_sender_bursts, start_sender_bursts
from tally.workspace import new_run_dir

HEARTBEAT_FIELDS = ("sender",)


def heartbeats(messages: DataFrame) -> DataFrame:
    """``sender, at`` of each heartbeat message that names its sender, each captured message once."""
    beats = unique_messages(messages.where(F.col("topic") == F.lit(HEARTBEAT_TOPIC)))
    beats = decodable(decode_messages(beats, HEARTBEAT_FIELDS))
    named = beats.select(json_string(F.col("record.sender")).alias("sender"), F.col("timestamp").alias("at"))
    return named.where("sender IS NOT NULL")


def sender_silences(spark: SparkSession, tables_dir: str, seconds: int = 60) -> DataFrame:
    """Times in which a sender's heartbeats went on but none of its lines
    arrived: heartbeats without a line in the 60 (``seconds``) seconds before
    them, joined into one silence when no line came between. Returns the
    sender, its last line before and next line after, the first and last silent heartbeat and
    their number."""
    lines = read_table(spark, tables_dir, "line_arrivals").select("sender", F.col("arrived_at").alias("at"))
    beats = nearest_events(heartbeats(read_table(spark, tables_dir, "bus_messages")), lines, "sender")
    quiet = F.col("before").isNull() | (F.unix_micros("at") - F.unix_micros("before") > seconds * 1_000_000)
    return beats.where(quiet).groupBy("sender", F.col("before").alias("last_line_at")).agg(
        F.min("after").alias("next_line_at"),
        F.min("at").alias("first_heartbeat_at"),
        F.max("at").alias("last_heartbeat_at"),
        F.count(F.lit(1)).alias("heartbeats"),
    )


SENDER_SILENCES_SQL = """
WITH beats AS (
  SELECT DISTINCT partition, "offset", timestamp AS sent, try(decode(value)) AS body
  FROM bus_messages WHERE topic = 'sender-heartbeats'),
named AS (
  SELECT sent, body ->> '$.sender' AS sender FROM beats
  WHERE CASE WHEN coalesce(json_valid(body) AND regexp_matches(body, '^\\s*\\{'), false) THEN json_type(body, '$.sender') = 'VARCHAR' ELSE false END),
lines AS (SELECT DISTINCT sender, arrived_at FROM line_arrivals),
before AS (SELECT b.sender, b.sent, l.arrived_at AS last_line_at FROM named b ASOF LEFT JOIN lines l ON b.sender = l.sender AND b.sent >= l.arrived_at),
both_sides AS (SELECT b.*, l.arrived_at AS next_line_at FROM before b ASOF LEFT JOIN lines l ON b.sender = l.sender AND b.sent < l.arrived_at)
SELECT sender, last_line_at, min(next_line_at) AS next_line_at, min(sent) AS first_heartbeat_at, max(sent) AS last_heartbeat_at,
       count(*) AS heartbeats
FROM both_sides WHERE last_line_at IS NULL OR sent - last_line_at > INTERVAL '60 seconds'
GROUP BY sender, last_line_at
"""


def sender_bursts(spark: SparkSession, tables_dir: str, gap_seconds: int = 60) -> DataFrame:
    """Bursts of each sender's lines by the sender's clock: lines sent at most
    60 (``gap_seconds``) seconds apart belong together. A late line that closes
    a gap joins the bursts on both sides. Re-delivered copies count once."""
    run = new_run_dir(spark, "sender-bursts")
    lines = stream_table(spark, tables_dir, "line_arrivals")
    run_until_done(start_sender_bursts(lines, f"{run}/bursts", f"{run}/checkpoint", gap_seconds))
    return read_sender_bursts(spark, f"{run}/bursts", gap_seconds)


SENDER_BURSTS_SQL = """
WITH sent AS (SELECT DISTINCT line_id, sender, sent_at FROM line_arrivals WHERE sent_at IS NOT NULL),
gaps AS (
  SELECT *, coalesce(sent_at - lag(sent_at) OVER (PARTITION BY sender ORDER BY sent_at) > INTERVAL '60 seconds', true) AS starts FROM sent),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sender ORDER BY sent_at RANGE UNBOUNDED PRECEDING) AS burst FROM gaps)
SELECT sender, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS lines
FROM numbered GROUP BY sender, burst
"""
