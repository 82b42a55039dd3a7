"""Line-counting jobs: the continuous per-interval count and its variants.

The classic job reads lines (one string per line), cuts them into 10-second
batches, counts each whole line within its batch - counts restart every
batch - and prints at most ten pairs per batch. Here the batch is the
10-second arrival interval of each line, so a replay of stored arrivals and
a live feed give the same intervals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tally.operators.bursts import bursts
from tally.operators.changelog import sum_per_key
from tally.operators.counts import count_by_key, day_totals, interval_counts, running_counts
from tally.operators.ranking import preview
from tally.streaming.batches import read_batches, start_per_batch, write_batch

PreviewHandler = Callable[[DataFrame, int], None]


def print_preview(shown: DataFrame, batch_id: int) -> None:
    """Print a batch's preview pairs, as the console job does."""
    print(f"-------- batch {batch_id} --------")
    order = [c for c in ("window_start", "key") if c in shown.columns]
    shown.orderBy(*order).show(truncate=False)


def start_interval_counts(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    ts: str = "arrived_at",
    key: str = "value",
    width: str = "10 seconds",
    preview_rows: int = 10,
    preview_sink: str | None = None,
    on_preview: PreviewHandler | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count each whole line per ``width`` interval of ``ts``, per micro-batch.

    Each micro-batch writes its (window_start, key, n) rows under its batch
    id. A preview of at most ``preview_rows`` pairs per interval, in key
    order and flagged when keys were left out, goes to ``preview_sink``
    and/or ``on_preview`` once per batch.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(interval_counts(batch, ts, key, width), sink, batch_id)
        if preview_sink is None and on_preview is None:
            return
        written = batch.sparkSession.read.parquet(f"{sink}/batch_id={batch_id}")
        shown = preview(written, "window_start", [F.col("key")], preview_rows)
        if preview_sink is not None:
            write_batch(shown, preview_sink, batch_id)
        if on_preview is not None:
            on_preview(shown, batch_id)

    return start_per_batch(lines, per_batch, checkpoint, trigger)


def start_batch_counts(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    key: str | Column = "value",
    batch_key: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count each whole line within each micro-batch; counts restart every batch.

    With ``batch_key`` (for example the landed file of each line) the counts
    are also split by that column, so the output names the unit each count
    belongs to; a unit spread over two micro-batches is summed on read.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_key is None:
            counts = count_by_key(batch, key)
        else:
            counts = batch.groupBy(F.col(batch_key), F.col(key).alias("key")).agg(
                F.count(F.lit(1)).alias("n")
            )
        write_batch(counts, sink, batch_id)

    return start_per_batch(lines, per_batch, checkpoint, trigger)


def start_dedup_interval_counts(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    record_id: str = "line_id",
    ts: str = "arrived_at",
    key: str = "value",
    width: str = "10 seconds",
    dedup_delay: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-interval line counts with re-delivered copies counted once.

    The state store keeps every ``record_id`` seen, also across restarts, so
    lines may arrive in any order. An endless stream can pass ``dedup_delay``:
    then an id is forgotten once arrival times have moved on by that much,
    and lines that are older still are dropped.
    """
    if dedup_delay:
        unique = lines.withWatermark(ts, dedup_delay).dropDuplicates([record_id, ts])
    else:
        unique = lines.dropDuplicates([record_id])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(interval_counts(batch, ts, key, width), sink, batch_id)

    # The watermark only expires seen ids; that can wait for the next data.
    return start_per_batch(unique, per_batch, checkpoint, trigger, no_data_batches=False)


def start_closed_window_counts(
    lines: DataFrame,
    table_dir: str,
    checkpoint: str,
    ts: str = "sent_at",
    key: str = "value",
    width: str = "10 seconds",
    allowed_delay: str = "1 minute",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Counts per ``width`` interval of ``ts`` on a live stream, emitted once
    per interval after the watermark closes it; rows later than
    ``allowed_delay`` behind the newest time seen are dropped.

    Output goes to a Parquet folder through Spark's exactly-once file sink.
    """
    counts = interval_counts(lines.withWatermark(ts, allowed_delay), ts, key, width)
    return (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(table_dir)
    )


def start_socket_line_counts(
    spark: SparkSession,
    host: str,
    port: int,
    checkpoint: str,
    sink: str,
    interval: str = "10 seconds",
    on_preview: PreviewHandler | None = print_preview,
) -> StreamingQuery:
    """The live job: read lines from a TCP socket, and every ``interval`` count
    each whole line that arrived in it and show at most ten pairs.

    Spark's socket source reads on the driver and cannot replay after a
    failure; it suits demonstrations. For durable input, land lines in files
    and use :func:`start_interval_counts` on a file stream.
    """
    lines = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", port)
        .option("includeTimestamp", True)
        .load()
    )
    return start_interval_counts(
        lines,
        sink,
        checkpoint,
        ts="timestamp",
        key="value",
        width=interval,
        on_preview=on_preview,
        trigger={"processingTime": interval},
    )


def start_running_counts(
    lines: DataFrame,
    sink: str,
    totals_dir: str,
    checkpoint: str,
    ts: str = "arrived_at",
    key: str = "value",
    width: str = "10 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep what :func:`read_running_counts` needs for each key's running total.

    Each micro-batch writes its counts per interval and key to ``sink`` and per
    day and key to ``totals_dir``. Both only ever add up, so lines may land in
    any order: a late one raises its interval and all totals after it. A
    replayed batch replaces its own files, and a restart adds to what is there.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(interval_counts(batch, ts, key, width), sink, batch_id)
        written = batch.sparkSession.read.parquet(f"{sink}/batch_id={batch_id}")
        write_batch(day_totals(written), totals_dir, batch_id)

    return start_per_batch(lines, per_batch, checkpoint, trigger)


def read_running_counts(spark: SparkSession, sink: str, totals_dir: str) -> DataFrame:
    """``window_start, key, n, total`` as they stand after all micro-batches of
    :func:`start_running_counts` so far."""
    counts = read_batches(spark, sink, StructType.fromDDL("window_start TIMESTAMP, key STRING, n BIGINT"))
    days = read_batches(spark, totals_dir, StructType.fromDDL("key STRING, day TIMESTAMP, n BIGINT"))
    return running_counts(
        sum_per_key(counts, ["window_start", "key"], ["n"]), days=sum_per_key(days, ["key", "day"], ["n"])
    )


def start_sender_bursts(
    lines: DataFrame, sink: str, checkpoint: str, gap_seconds: int = 60, trigger: dict | None = None
) -> StreamingQuery:
    """Keep what :func:`read_sender_bursts` needs to group each sender's lines by the sender's clock.

    Each micro-batch writes the bursts among its own lines. Copies of a line
    are dropped by ``line_id``, and the ids seen are kept across a restart.
    """
    sent = lines.where("sent_at IS NOT NULL").dropDuplicates(["line_id"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        single = batch.select("sender", F.col("sent_at").alias("first"), F.col("sent_at").alias("last"), F.lit(1).cast("long").alias("events"))
        write_batch(bursts(single, "sender", gap_seconds), sink, batch_id)

    return start_per_batch(sent, per_batch, checkpoint, trigger, no_data_batches=False)


def read_sender_bursts(spark: SparkSession, sink: str, gap_seconds: int = 60) -> DataFrame:
    """``sender, first_sent_at, last_sent_at, lines`` of each burst after all micro-batches so far.

    A late line extends a burst, joins two, or is one of its own, however late it is.
    """
    parts = read_batches(spark, sink, StructType.fromDDL("sender STRING, first TIMESTAMP, last TIMESTAMP, events BIGINT"))
    names = {"first": "first_sent_at", "last": "last_sent_at", "events": "lines"}
    return bursts(parts, "sender", gap_seconds).withColumnsRenamed(names)


def start_live_line_counts(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    interval: str = "10 seconds",
    rows: int = 10,
    key: str = "value",
    on_preview: PreviewHandler | None = print_preview,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The continuous job on any line stream: every ``interval`` of processing
    time, count each whole line that arrived since the last batch (counts
    restart every batch), write the counts under the batch id and show at
    most ``rows`` pairs, first in key order, flagged when more were left out.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(count_by_key(batch, key), sink, batch_id)
        if on_preview is None:
            return
        written = batch.sparkSession.read.parquet(f"{sink}/batch_id={batch_id}")
        shown = preview(written.withColumn("batch_id", F.lit(batch_id)), "batch_id", [F.col("key")], rows)
        on_preview(shown.select("key", "n", "truncated"), batch_id)

    return start_per_batch(lines, per_batch, checkpoint, trigger or {"processingTime": interval})
