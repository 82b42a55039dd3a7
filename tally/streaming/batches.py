"""Idempotent per-batch outputs for ``foreachBatch`` jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType


def write_batch(result: DataFrame, sink: str, batch_id: int) -> None:
    """Write one batch's result to ``sink/batch_id=<id>``, replacing a replay."""
    result.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def start_per_batch(
    stream: DataFrame,
    per_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
    name: str | None = None,
    no_data_batches: bool = True,
) -> StreamingQuery:
    """Start ``stream`` with ``per_batch(batch_df, batch_id)`` as its sink.

    ``trigger`` takes ``DataStreamWriter.trigger`` keywords, for example
    ``{"processingTime": "10 seconds"}`` for a live job or
    ``{"availableNow": True}`` to consume what is there and stop.
    ``no_data_batches=False`` skips the batches Spark runs without input
    only to advance the watermark; state then expires with the next data.
    """
    writer = (
        stream.writeStream.foreachBatch(per_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    if no_data_batches:
        return writer.start()
    spark = stream.sparkSession
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        return writer.start()
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def start_changes(
    totals: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run a streaming aggregate in update mode; each micro-batch writes the
    new values of the groups it changed under its batch id."""

    def per_batch(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, sink, batch_id)

    return start_per_batch(totals, per_batch, checkpoint, trigger, output_mode="update")


def run_until_done(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query stops; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_batches(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """All per-batch outputs of ``sink`` with their ``batch_id``.

    A job that saw no data wrote nothing; that reads as an empty table of
    the expected schema.
    """
    full = StructType([*schema.fields, StructField("batch_id", LongType())])
    try:
        return spark.read.schema(full).parquet(sink)
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], full)
