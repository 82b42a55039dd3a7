"""DataFrame-to-DataFrame operators: counts, rankings, sketches, merges."""

from tally.operators.changelog import latest_per_key, sum_per_key
from tally.operators.counts import (
    count_by_key,
    dedup_interval_counts,
    interval_counts,
    interval_totals,
    rollup_counts,
    running_counts,
    sliding_counts,
    sliding_from_counts,
    word_counts,
)
from tally.operators.ranking import preview, top_k, top_k_per_group
from tally.operators.sketches import approx_distinct_per_group, frequent_items, quantile_sketch, sketch_quantiles
from tally.operators.sql import sql_over

__all__ = [
    "approx_distinct_per_group",
    "count_by_key",
    "dedup_interval_counts",
    "frequent_items",
    "interval_counts",
    "interval_totals",
    "latest_per_key",
    "preview",
    "quantile_sketch",
    "rollup_counts",
    "running_counts",
    "sketch_quantiles",
    "sliding_counts",
    "sliding_from_counts",
    "sql_over",
    "sum_per_key",
    "top_k",
    "top_k_per_group",
    "word_counts",
]
