"""The events just before and just after a moment, per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_events(moments: DataFrame, events: DataFrame, key: str, at: str = "at", width_seconds: int = 600) -> DataFrame:
    """``moments`` (``key, at``) with ``before`` and ``after``: when the latest
    event of the same key up to then happened, and the earliest one later.

    Both inputs are put in one order, so no moment is compared with more than
    its neighbours. Times are cut into pieces of ``width_seconds``, and the
    pieces of a key are sorted by different tasks; what lies beyond a piece comes from
    a table with one row for each. A null key has no events.
    """
    happened = events.where(F.col(key).isNotNull()).select(key, F.unix_micros(at).alias("us")).distinct()
    asked = moments.select(key, F.unix_micros(at).alias("us")).withColumn("asked", F.lit(True))
    both = happened.select(key, "us", F.lit(False).alias("asked"), F.col("us").alias("event"))
    both = both.unionByName(asked, allowMissingColumns=True)
    both = both.withColumn("piece", F.floor(F.col("us") / F.lit(width_seconds * 1_000_000)))

    # An event at the very moment comes before it.
    inside, so_far = Window.partitionBy(key, "piece"), (Window.unboundedPreceding, 0)
    found = both.select(
        key,
        "piece",
        "us",
        "asked",
        F.last("event", ignorenulls=True).over(inside.orderBy("us", "asked").rowsBetween(*so_far)).alias("before"),
        F.last("event", ignorenulls=True).over(inside.orderBy(F.desc("us"), F.desc("asked")).rowsBetween(*so_far)).alias("after"),
    )
    pieces = both.groupBy(key, "piece").agg(F.min("event").alias("first"), F.max("event").alias("last"))
    across, others = Window.partitionBy(key), (Window.unboundedPreceding, -1)
    pieces = pieces.select(
        F.col(key).alias("_key"),
        F.col("piece").alias("_piece"),
        F.last("last", ignorenulls=True).over(across.orderBy("piece").rowsBetween(*others)).alias("earlier"),
        F.last("first", ignorenulls=True).over(across.orderBy(F.desc("piece")).rowsBetween(*others)).alias("later"),
    )
    joined = found.where("asked").join(pieces, F.col(key).eqNullSafe(F.col("_key")) & F.col("piece").eqNullSafe(F.col("_piece")), "left")
    return joined.select(
        key,
        F.timestamp_micros("us").alias(at),
        F.timestamp_micros(F.coalesce("before", "earlier")).alias("before"),
        F.timestamp_micros(F.coalesce("after", "later")).alias("after"),
    )
