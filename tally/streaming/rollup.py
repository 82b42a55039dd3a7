"""Keep the stored counts of an endless stream small while it runs.

Every micro-batch stores its counts in a folder of its own. Whenever ``fan``
folders are full, they are merged into one of the next level, ``fan`` of these
again, and so on, so the folders that a reader needs grow with the logarithm of
the number of micro-batches. Days that are over keep hourly counts only.

A merged folder counts from the moment that Spark marks it as complete, and then
stands for all folders that it was made from. Until then, and if the merge
fails, readers use those. Nothing is ever counted twice or missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators.changelog import sum_per_key
from tally.operators.counts import interval_counts
from tally.streaming.batches import start_per_batch

_COUNTS = "window_start TIMESTAMP, key STRING, n BIGINT"
_DAY = 86_400


def _folder(store: str, first: int, batches: int) -> str:
    return f"{store}/batches={batches}/first={first}"


def complete_folders(spark: SparkSession, store: str) -> list[tuple[int, int]]:
    """First micro-batch and number of micro-batches of each folder that together hold every count once."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/batches=*/first=*/_SUCCESS")
    storage = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    names = [str(status.getPath().getParent()).split("/")[-2:] for status in storage.globStatus(pattern) or []]
    found = [tuple(int(part.split("=")[1]) for part in name) for name in names]
    chosen: list[tuple[int, int]] = []
    for batches, first in sorted(found, reverse=True):
        if not any(start <= first < start + size for start, size in chosen):
            chosen.append((first, batches))
    return sorted(chosen)


def _is_over(counts: DataFrame) -> Column:
    """Whether an interval lies on a day before the latest one of ``counts``."""
    day = F.floor(F.unix_seconds("window_start") / F.lit(_DAY))
    return day < F.lit(counts.agg(F.max(day)).first()[0])


def _hourly(counts: DataFrame, over: Column) -> DataFrame:
    """``counts`` with one interval an hour where ``over``."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("window_start") / F.lit(3600)) * 3600)
    start = F.when(over, hour).otherwise(F.col("window_start"))
    return sum_per_key(counts.withColumn("window_start", start), ["window_start", "key"], ["n"])


def _read(spark: SparkSession, store: str, folders: list[tuple[int, int]]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], _COUNTS)
    return spark.read.schema(_COUNTS).parquet(*[_folder(store, first, batches) for first, batches in folders])


def start_rolled_up_counts(
    lines: DataFrame,
    store: str,
    checkpoint: str,
    ts: str = "arrived_at",
    key: str = "value",
    width: str = "10 seconds",
    fan: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count each whole line per ``width`` interval of ``ts`` and merge stored results on the way.

    A micro-batch that is repeated after a failure replaces its own folder and repeats
    its merges. Merged folders stay on disk for readers that are still at
    work; :func:`complete_folders` tells which ones are in use.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        interval_counts(batch, ts, key, width).write.mode("overwrite").parquet(_folder(store, batch_id, 1))
        size = fan
        while (batch_id + 1) % size == 0:
            first, part = batch_id + 1 - size, size // fan
            parts = _read(spark, store, [(first + i * part, part) for i in range(fan)])
            _hourly(parts, _is_over(parts)).write.mode("overwrite").parquet(_folder(store, first, size))
            size *= fan

    return start_per_batch(lines, per_batch, checkpoint, trigger)


def read_rolled_up_counts(spark: SparkSession, store: str, width_seconds: int = 10) -> DataFrame:
    """``window_start, window_end, key, n``: hourly on all days before the latest one, else per ``width_seconds``."""
    counts = _read(spark, store, complete_folders(spark, store))
    over = _is_over(counts)
    end = F.timestamp_seconds(F.unix_seconds("window_start") + F.when(over, 3600).otherwise(width_seconds))
    return _hourly(counts, over).select("window_start", end.alias("window_end"), "key", "n")
