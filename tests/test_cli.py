"""The command-line runner, in a process of its own."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile


def test_runs_a_job_and_saves_it(tables, spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "top")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run(
        [sys.executable, "-m", "tally", "lines.top_lines_overall", tables, "--out", out,
         "--shuffle-partitions", "8", "--set", "k=7"],
        cwd=repo,
        check=True,
        timeout=300,
        capture_output=True,
    )
    saved = spark.read.parquet(out)
    assert saved.columns == ["rank", "key", "n"]
    assert saved.count() == 7


def test_watch_counts_landed_lines_once(spark):
    run = tempfile.mkdtemp(prefix="watch-", dir="/tmp")
    os.makedirs(f"{run}/in")
    lines = ["A"] * 12 + [f"k{i:02d}" for i in range(12)] + ["", "A "]
    with open(f"{run}/in/f.txt", "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "tally.watch", f"{run}/in", "--sink", f"{run}/out", "--checkpoint", f"{run}/cp",
         "--once", "--shuffle-partitions", "4"],
        cwd=repo, check=True, timeout=300, capture_output=True, text=True,
    )
    assert "batch 0" in done.stdout and "true" in done.stdout
    counts = {r["key"]: r["n"] for r in spark.read.parquet(f"{run}/out").collect()}
    assert counts["A"] == 12 and counts[""] == 1 and counts["A "] == 1 and len(counts) == 15
