"""Bursts: events of a key that follow each other without a long gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bursts(parts: DataFrame, key: str, gap_seconds: int = 60, width_seconds: int = 3600) -> DataFrame:
    """Join ``parts`` (``key, first, last, events``) of a key that lie at most ``gap_seconds`` apart.

    A part is a single event (``first`` equals ``last``) or a burst found
    before, so results of several batches can be joined again, in any order,
    and give what all events at once would give. Returns the same columns.
    Different pieces of ``width_seconds`` of a busy key are sorted by
    different tasks; what came before a piece is told by one row for each.
    """
    micros = parts.groupBy(key, F.unix_micros("first").alias("first"), F.unix_micros("last").alias("last")).agg(F.sum("events").alias("events"))
    micros = micros.withColumn("piece", F.floor(F.col("first") / F.lit(width_seconds * 1_000_000)))
    inside = Window.partitionBy(key, "piece").orderBy("first", "last")
    earlier = Window.partitionBy(key).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)

    ends = micros.groupBy(key, "piece").agg(F.max("last").alias("end"))
    ends = ends.select(key, "piece", F.max("end").over(earlier).alias("end_before"))
    before = F.max("last").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    marked = micros.withColumn("before", before).join(ends, [key, "piece"])
    quiet = F.col("first") - F.greatest("before", "end_before") > gap_seconds * 1_000_000
    marked = marked.withColumn("start", F.when(F.coalesce(quiet, F.lit(True)), F.col("first")))

    starts = marked.groupBy(key, "piece").agg(F.max("start").alias("start"))
    starts = starts.select(key, "piece", F.max("start").over(earlier).alias("start_before"))
    latest = F.max("start").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    joined = marked.withColumn("start", latest).join(starts, [key, "piece"])
    return joined.groupBy(key, F.coalesce("start", "start_before").alias("start")).agg(
        F.timestamp_micros(F.min("first")).alias("first"), F.timestamp_micros(F.max("last")).alias("last"), F.sum("events").alias("events")
    ).drop("start")
