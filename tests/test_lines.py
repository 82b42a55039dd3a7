"""Line-arrival jobs against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tally.plans import lines
from tests.oracle import assert_matches, duck

CASES = [
    ("line_counts", lines.LINE_COUNTS_SQL),
    ("hourly_line_counts", lines.HOURLY_LINE_COUNTS_SQL),
    ("sent_interval_counts", lines.SENT_INTERVAL_COUNTS_SQL),
    ("batch_totals", lines.BATCH_TOTALS_SQL),
    ("sender_interval_totals", lines.SENDER_INTERVAL_TOTALS_SQL),
    ("top_lines_per_hour", lines.TOP_LINES_PER_HOUR_SQL),
    ("top_lines_overall", lines.TOP_LINES_OVERALL_SQL),
    ("hourly_preview", lines.HOURLY_PREVIEW_SQL),
    ("line_word_counts", lines.LINE_WORD_COUNTS_SQL),
    ("running_line_counts", lines.RUNNING_LINE_COUNTS_SQL),
    ("running_line_counts_late", lines.RUNNING_LINE_COUNTS_LATE_SQL),
    ("running_line_counts_batch", lines.RUNNING_LINE_COUNTS_SQL),
    ("sliding_line_counts", lines.SLIDING_LINE_COUNTS_SQL),
    ("network_batch_counts", lines.NETWORK_BATCH_COUNTS_SQL),
    ("network_batch_preview", lines.NETWORK_BATCH_PREVIEW_SQL),
    ("dedup_line_counts", lines.DEDUP_LINE_COUNTS_SQL),
    ("dedup_line_counts_batch", lines.DEDUP_LINE_COUNTS_SQL),
    ("file_batch_counts", lines.FILE_BATCH_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_matches_duckdb(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    assert_matches(getattr(lines, name)(spark, folder), duck(folder, sql))


def test_replay_emits_a_bounded_preview_per_batch(spark, tables):
    from pyspark.sql import functions as F

    counts, run = lines._replay_interval_counts(spark, tables)
    shown = spark.read.parquet(f"{run}/preview")
    assert shown.groupBy("batch_id", "window_start").count().agg(F.max("count")).first()[0] <= 10
    missing = shown.join(counts, ["window_start", "key", "n"], "left_anti")
    assert missing.count() == 0


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_rollups_from_ten_second_counts(spark, request, which):
    from tally.operators.counts import interval_counts, rollup_counts, sliding_from_counts
    from tally.sources.tables import read_table

    folder = request.getfixturevalue(which)
    ten = interval_counts(read_table(spark, folder, "line_arrivals"), "arrived_at", "value", "10 seconds")
    assert_matches(rollup_counts(ten, "1 hour"), lines.hourly_line_counts(spark, folder).toPandas())
    assert_matches(sliding_from_counts(ten, "30 seconds", "10 seconds"), lines.sliding_line_counts(spark, folder).toPandas())


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_closed_windows_never_exceed_exact_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    closed = lines.sent_window_counts_watermark(spark, folder)
    exact = lines.sent_interval_counts(spark, folder).withColumnRenamed("n", "exact")
    joined = closed.join(exact, ["window_start", "key"], "left")
    assert joined.filter("exact IS NULL OR n > exact").count() == 0
    assert closed.groupBy("window_start", "key").count().filter("count > 1").count() == 0
