"""Physical plans: map-side partial aggregation, pruning and push-down."""

from __future__ import annotations

import contextlib
import io

from tally.operators.counts import sliding_from_counts
from tally.plans import lines


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_counts_fold_map_side_and_read_one_column(spark, tables):
    plan = _plan(lines.line_counts(spark, tables))
    assert plan.count("HashAggregate") >= 2
    assert "ReadSchema: struct<value:string>" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, tables):
    plan = _plan(lines.top_lines_per_hour(spark, tables))
    assert "WindowGroupLimit" in plan


def test_sliding_windows_are_summed_after_the_shuffle(spark):
    counts = spark.range(9).selectExpr("timestamp_seconds(id * 10) AS window_start", "'a' AS key", "id AS n")
    sliding = sliding_from_counts(counts, "30 seconds", "10 seconds")
    assert sorted(row.n for row in sliding.collect()) == [0, 1, 3, 6, 8, 9, 12, 15, 15, 18, 21]
    steps = _plan(sliding).splitlines()
    spread = next(at for at, step in enumerate(steps) if "Expand" in step)
    assert "Exchange" in steps[spread - 1]
