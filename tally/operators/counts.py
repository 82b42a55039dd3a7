"""Keyed counts over whole tables, fixed intervals and sliding windows.

Every count is a hash aggregate that Spark splits into a partial (map-side)
and a final step, so a key holding a large share of the rows is folded
inside each task before the shuffle and never lands whole in one task.
Keys are compared exactly as stored: no trim, case change or Unicode
normalisation, and null is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import words_of


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by_key(df: DataFrame, key: str | Column, alias: str = "key", n: str = "n") -> DataFrame:
    """One row per distinct key: ``alias`` and its row count ``n``."""
    return df.groupBy(_col(key).alias(alias)).agg(F.count(F.lit(1)).alias(n))


def interval_counts(
    df: DataFrame,
    ts: str,
    key: str | Column,
    width: str = "10 seconds",
    alias: str = "key",
) -> DataFrame:
    """Rows per fixed, epoch-aligned interval of ``ts`` and key.

    Intervals are ``[start, start + width)`` in UTC. Rows with a null ``ts``
    belong to no interval and are dropped; a key absent from an interval has
    no row. Works unchanged on a streaming DataFrame.
    """
    window = F.window(ts, width)
    return (
        df.groupBy(window.alias("window"), _col(key).alias(alias))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), alias, "n")
    )


def sliding_counts(
    df: DataFrame,
    ts: str,
    key: str | Column,
    width: str = "30 seconds",
    slide: str = "10 seconds",
    alias: str = "key",
) -> DataFrame:
    """Rows per sliding window ``[s, s + width)`` for every ``s`` that is a
    multiple of ``slide``; each row falls in ``width / slide`` windows.

    Spark expands each row into its windows inside the scan's code-generated
    stage and folds them map-side, so the shuffle carries partial counts.
    """
    window = F.window(ts, width, slide)
    return (
        df.groupBy(window.alias("window"), _col(key).alias(alias))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            alias,
            "n",
        )
    )


def rollup_counts(counts: DataFrame, width: str, key: str = "key") -> DataFrame:
    """Counts per coarser interval from finer (window_start, key, n) counts.

    ``width`` must be a multiple of the finer width, so each finer interval
    falls in exactly one coarser one. The input is already folded per key,
    so one pass over raw rows can feed several reports.
    """
    window = F.window("window_start", width)
    return (
        counts.groupBy(window.alias("window"), key)
        .agg(F.sum("n").alias("n"))
        .select(F.col("window.start").alias("window_start"), key, "n")
    )


def sliding_from_counts(counts: DataFrame, width: str, slide: str, key: str = "key") -> DataFrame:
    """Sliding-window counts from finer interval counts whose width divides
    ``slide``: each finer interval is added to every window covering it.

    The counts are folded already, so adding them up before the shuffle would
    save little and hold every window of a task's counts in memory. They are
    shuffled first, in partitions that grow in number with their size.
    """
    window = F.window("window_start", width, slide)
    covered = counts.select(window.alias("window"), key, "n").repartition("window", key)
    return (
        covered.groupBy("window", key)
        .agg(F.sum("n").alias("n"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            key,
            "n",
        )
    )


def interval_totals(counts: DataFrame) -> DataFrame:
    """Per interval of :func:`interval_counts` output: ``lines`` (rows) and
    ``distinct_keys`` (keys seen). Re-aggregates the per-key counts, so the
    exact distinct count needs no extra pass over the raw rows."""
    return counts.groupBy("window_start").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_keys")
    )


def dedup_interval_counts(
    df: DataFrame,
    ts: str,
    key: str | Column,
    record_id: str,
    width: str = "10 seconds",
    alias: str = "key",
) -> DataFrame:
    """Like :func:`interval_counts`, counting each ``record_id`` once.

    Re-delivered copies share their id, interval and key, so the first
    aggregate on (interval, key, id) removes them; it shuffles on the id and
    so stays balanced even when one key dominates. The second aggregate then
    counts ids with a map-side partial count.
    """
    window = F.window(ts, width)
    distinct = df.select(window.alias("window"), _col(key).alias(alias), F.col(record_id)).distinct()
    return (
        distinct.groupBy("window", alias)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("window.start").alias("window_start"), alias, "n")
    )


def day_totals(counts: DataFrame, key: str = "key", order: str = "window_start") -> DataFrame:
    """``key, day, n``: the interval counts of each key summed per day."""
    return counts.groupBy(key, F.date_trunc("day", order).alias("day")).agg(F.sum("n").alias("n"))


def running_counts(
    counts: DataFrame, key: str = "key", order: str = "window_start", days: DataFrame | None = None
) -> DataFrame:
    """Adds ``total``: the key's count in this and all earlier intervals.

    Totals run within each day and start from the sum of the days before, so
    no task holds every interval of a busy key. ``days`` takes the
    :func:`day_totals` of ``counts`` where they are stored already.
    """
    days = day_totals(counts, key, order) if days is None else days
    past = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(F.col(key).alias("day_key"), "day", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("before"))
    in_day = Window.partitionBy(key, "day").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    running = counts.withColumn("day", F.date_trunc("day", order)).withColumn("so_far", F.sum("n").over(in_day))
    same_day = (F.col("r.day") == F.col("b.day")) & F.col(f"r.{key}").eqNullSafe(F.col("b.day_key"))
    joined = running.alias("r").join(before.alias("b"), same_day)
    return joined.select(*[f"r.{c}" for c in counts.columns], (F.col("before") + F.col("so_far")).alias("total"))


def word_counts(df: DataFrame, text: str | Column, alias: str = "word") -> DataFrame:
    """Occurrences of each word in ``text``: maximal runs of characters other
    than space, tab, CR and LF, compared exactly."""
    words = df.select(F.explode(words_of(_col(text))).alias(alias))
    return words.groupBy(alias).agg(F.count(F.lit(1)).alias("n"))
