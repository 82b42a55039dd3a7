"""Laws about failure and replay: refusing to overwrite, idempotent writes."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_empty_quarantine_reads_back_empty(spark, scratch):
    import os

    from tally.plans import users

    folder = tempfile.mkdtemp(prefix="tables-", dir=scratch)
    # Made-up user lines, all valid, so the quarantine stays empty.
    lines = spark.createDataFrame([("u/a.json", 1, '{"name":"ann","age":"3"}'), ("u/a.json", 2, '{"name":"bo"}')],
                                  "path string, line_no int, value string")
    lines.coalesce(1).write.parquet(os.path.join(folder, "user_json_lines.parquet"))
    assert users.user_json_corrupt_lines(spark, folder).count() == 0
    assert users.user_json_scan(spark, folder).filter("corrupt_record IS NULL").count() == 2
