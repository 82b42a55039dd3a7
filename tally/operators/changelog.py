"""Merging the outputs that streaming jobs write once per micro-batch.

Jobs write each micro-batch's result under its own ``batch_id`` (replacing
it when a batch is replayed). Two read-time merges turn those outputs into
one table:

* additive partials (per-batch counts) are summed per key;
* update-mode changes (the new full value of each changed key) keep the
  value of the latest batch per key.

Both are aggregates with a map-side partial step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_per_key(parts: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Sum additive per-batch partials per key (null partials are skipped)."""
    return parts.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def latest_per_key(
    changes: DataFrame, keys: Sequence[str], values: Sequence[str], version: str = "batch_id"
) -> DataFrame:
    """The values from the highest ``version`` per key."""
    latest = F.max_by(F.struct(*values), F.col(version)).alias("_latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])
