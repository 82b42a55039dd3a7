"""How long re-sent events waited for their retry, from two topics of the bus.

Originals and retries are matched as they stream, within a bound on the time
between them. So each side's state is dropped once no partner can come any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tally.sources.bus import MAIN_TOPIC, RETRY_TOPIC, decodable, decode_symbol_events
from tally.streaming.batches import read_batches, start_per_batch, write_batch

_RETRIES = "partition INT, offset BIGINT, event_id STRING, retried_at TIMESTAMP"
_MATCHES = "partition INT, offset BIGINT, original_at TIMESTAMP"


def _events(messages: DataFrame, topic: str) -> DataFrame:
    return decodable(decode_symbol_events(messages.where(F.col("topic") == F.lit(topic)))).where("event_id IS NOT NULL")


def start_retry_delays(
    messages: DataFrame, folder: str, within: str = "1 hour", late: str = "7 days", trigger: dict | None = None
) -> list[StreamingQuery]:
    """Start storing all retries, and their originals at most ``within`` before them, in ``folder``.

    ``messages`` is any stream of bus records. Messages may be read in any
    order as long as none comes more than ``late`` behind the newest one; the
    default is how long a bus usually keeps them. Started again on the same
    folder, both queries go on where they stopped. Copies of a message need no
    state of their own: :func:`read_retry_delays` drops them.
    """
    retries = _events(messages, RETRY_TOPIC).select("partition", "offset", "event_id", F.col("msg_time").alias("retried_at"))
    originals = _events(messages, MAIN_TOPIC).select(F.col("event_id").alias("original_id"), F.col("msg_time").alias("original_at"))
    in_time = F.expr(f"original_at <= retried_at AND original_at >= retried_at - INTERVAL {within}")
    matches = retries.withWatermark("retried_at", late).join(
        originals.withWatermark("original_at", late), (F.col("event_id") == F.col("original_id")) & in_time
    )

    def into(name: str):
        return lambda batch, batch_id: write_batch(batch, f"{folder}/{name}", batch_id)

    return [
        start_per_batch(retries, into("retries"), f"{folder}/checkpoint-retries", trigger),
        start_per_batch(matches.select("partition", "offset", "original_at"), into("matches"), f"{folder}/checkpoint-matches", trigger),
    ]


def read_retry_delays(spark: SparkSession, folder: str) -> DataFrame:
    """``partition, offset, event_id, retried_at, original_at, delay_ms`` of each retry so far.

    ``original_at`` is that of the latest original before it; both last
    columns are null without one.
    """
    retries = read_batches(spark, f"{folder}/retries", StructType.fromDDL(_RETRIES)).drop("batch_id").distinct()
    matches = read_batches(spark, f"{folder}/matches", StructType.fromDDL(_MATCHES))
    latest = matches.groupBy("partition", "offset").agg(F.max("original_at").alias("original_at"))
    delay = F.expr("(unix_micros(retried_at) - unix_micros(original_at)) div 1000")
    return retries.join(latest, ["partition", "offset"], "left").withColumn("delay_ms", delay)
