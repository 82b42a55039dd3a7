"""Message-bus records (Kafka's record layout) and their JSON bodies.

A record has ``topic``, ``partition``, ``offset``, ``key``, ``value``
(bytes), ``timestamp`` and ``timestamp_type``. Symbol events carry a UTF-8
JSON object in ``value``. Decoding uses a declared schema; a body is
decodable only when it is present, valid UTF-8 and, ignoring surrounding
white space, exactly one JSON object. Every other message gets a reason
and goes to quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tally.functions.json import (
    is_one_object,
    json_integer,
    json_number,
    json_string,
    mark_strings,
    parse_json_object,
    timestamp_text,
)

MAIN_TOPIC = "symbol-events"
RETRY_TOPIC = "symbol-events-retry"
HEARTBEAT_TOPIC = "sender-heartbeats"

# The declared fields of a symbol event's body.
SYMBOL_EVENT_FIELDS = ("event_id", "account_id", "symbol", "qty", "price", "event_time")

MESSAGE_ID = ["topic", "partition", "offset"]

EVENT_COLUMNS = [*SYMBOL_EVENT_FIELDS]


RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type"]

RECORD_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP, timestamp_type INT"
)


def read_kafka(
    spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "earliest", **options: str
) -> DataFrame:
    """Subscribe to ``topics`` as a stream with the record columns above.

    Needs Spark's Kafka connector (``spark-sql-kafka-0-10``) on the
    classpath. Spark tracks consumed offsets in the query's checkpoint, so a
    restart resumes where it stopped.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .options(**options)
    )
    try:
        records = reader.load()
    except Exception as error:
        if "kafka" in str(error).lower() and "data source" in str(error).lower():
            raise RuntimeError("Spark's Kafka connector (spark-sql-kafka-0-10) is not on the classpath") from error
        raise
    return records.withColumnRenamed("timestampType", "timestamp_type").select(*RECORD_COLUMNS)


def stream_records(
    spark: SparkSession, topics: Sequence[str], servers: str | None = None, folder: str | None = None, **options: str
) -> DataFrame:
    """Bus records as a stream: live from ``servers``, or else from Parquet files in ``folder``."""
    if servers:
        return read_kafka(spark, servers, topics, **options)
    return spark.readStream.schema(RECORD_SCHEMA).options(**options).parquet(folder).where(F.col("topic").isin(*topics))


def unique_messages(messages: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; captured copies are identical.

    On a table the copies are removed by a hash aggregate over whole rows
    (copies are equal in every column), folded inside each task before the
    shuffle; keeping the id with ``first()`` of the binary body would force
    a sort-based aggregate. On a stream the state store keeps the ids seen.
    """
    if messages.isStreaming:
        return messages.dropDuplicates(MESSAGE_ID)
    return messages.distinct()


def decode_messages(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``reason`` and ``record``: the declared ``fields`` of the body, to be
    read with ``json_string``, ``json_integer`` or ``json_number``.

    ``reason`` is null when the body is decodable, else ``null_value``,
    ``not_utf8`` or ``not_json_object``, the first that applies; ``record``
    is meaningful only when ``reason`` is null.
    """
    text = F.col("value").cast("string")
    staged = messages.withColumn("_text", F.when(F.is_valid_utf8(text), mark_strings(text)))
    schema = StructType([StructField(f, StringType()) for f in fields])
    parsed = staged.withColumn("record", parse_json_object(F.col("_text"), schema))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("_text").isNull(), F.lit("not_utf8"))
        .when(~is_one_object(F.col("_text"), F.col("record")), F.lit("not_json_object"))
    )
    return parsed.withColumn("reason", reason).drop("_text")


def decode_symbol_events(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (see :func:`decode_messages`) and the typed event
    fields: ``msg_time``, ``msg_key``, ``event_id``, ``account_id``,
    ``symbol``, ``qty``, ``price``, ``event_time``.

    Strings are taken only from JSON strings, ``account_id`` and ``qty`` only
    from JSON integers, ``price`` from any JSON number, ``event_time`` from
    ISO-8601 text with a zone (or zone-less text read as UTC); anything else
    is null.
    """
    rec = F.col("record")
    return decode_messages(messages, SYMBOL_EVENT_FIELDS).select(
        *messages.columns,
        "reason",
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        json_string(rec.event_id).alias("event_id"),
        json_integer(rec.account_id).alias("account_id"),
        json_string(rec.symbol).alias("symbol"),
        json_integer(rec.qty).alias("qty"),
        json_number(rec.price).alias("price"),
        timestamp_text(json_string(rec.event_time)).alias("event_time"),
    )


DECODED_COLUMNS = [
    "partition",
    "offset",
    "msg_time",
    "msg_key",
    "event_id",
    "account_id",
    "symbol",
    "qty",
    "price",
    "event_time",
]

BAD_COLUMNS = ["partition", "offset", "value", "reason"]


def decodable(decoded: DataFrame) -> DataFrame:
    """The decoded events, one row per decodable message."""
    return decoded.filter(F.col("reason").isNull())


def land_decoded(decoded: DataFrame, folder: str) -> None:
    """Write decoded events under ``outcome=good`` and undecodable messages
    (bytes unchanged, with the reason) under ``outcome=quarantine``, in one
    pass."""
    outcome = F.when(F.col("reason").isNull(), "good").otherwise("quarantine")
    columns = [*dict.fromkeys([*DECODED_COLUMNS, "value", "reason"])]
    decoded.select(*columns, outcome.alias("outcome")).write.partitionBy("outcome").mode("error").parquet(folder)
