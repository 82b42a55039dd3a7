"""Previews and top-k, bounded before the shuffle.

A ``row_number`` filtered to ``k`` is planned by Spark as a WindowGroupLimit:
each task keeps at most ``k`` rows per group before the exchange, so a group
with millions of keys never travels to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank``."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows overall in ``order``, numbered 1..k in ``rank``.

    Spark keeps each task's best ``k`` before the single final partition, so
    that partition holds at most ``k`` rows per task.
    """
    w = Window.orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def preview(
    counts: DataFrame, by: str, order: Sequence[Column], n: int = 10, flag: str = "truncated"
) -> DataFrame:
    """At most ``n`` rows per ``by`` group in ``order``, with ``flag`` true on
    every row of a group that had more than ``n`` rows.

    Ranks are cut to ``n + 1`` before the group is counted, so the flag needs
    no second pass over the group's full key set.
    """
    ranked = top_k_per_group(counts, by, order, n + 1, rank="_rank")
    flagged = ranked.withColumn(flag, F.max("_rank").over(Window.partitionBy(by)) > F.lit(n))
    return flagged.filter(F.col("_rank") <= n).drop("_rank")
