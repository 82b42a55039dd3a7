"""Properties checked on generated text against plain-Python splitting."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tally.functions.text import lines_of
from tally.operators.counts import count_by_key, word_counts

ALPHABET = st.sampled_from(["a", "A", "b", " ", "\t", "\r", "\n", "\r\n", "Ａ", "é", "​", " ", "﻿", "😀"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=25)


def python_lines(text: str) -> list[str]:
    parts = re.split(r"\r\n|\r|\n", text)
    return parts[:-1] if parts and parts[-1] == "" else parts


@settings(max_examples=15, deadline=None, derandomize=True)
@given(TEXTS)
def test_lines_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "content string").repartition(3)
    got = count_by_key(df.select(F.explode(lines_of(F.col("content"))).alias("line")), "line")
    expected = Counter(line for t in texts for line in python_lines(t))
    assert {r["key"]: r["n"] for r in got.collect()} == dict(expected)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(TEXTS)
def test_words_match_python_and_sum_to_total(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    got = {r["word"]: r["n"] for r in word_counts(df, "text").collect()}
    expected = Counter(w for t in texts for w in re.split(r"[ \t\r\n]+", t) if w)
    assert got == dict(expected)
    assert sum(got.values()) == sum(expected.values())


STAMPS = st.lists(
    st.tuples(st.integers(min_value=0, max_value=3600 * 5), st.sampled_from(["A", "a", " A", "", "B", "Ａ"])),
    min_size=1,
    max_size=60,
)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(STAMPS, st.integers(min_value=1, max_value=7))
def test_interval_counts_sum_to_rows_and_ignore_partitioning(spark, rows, parts):
    import datetime as dt

    from tally.operators.counts import interval_counts

    base = dt.datetime(2024, 3, 4)
    data = [(base + dt.timedelta(seconds=s), k) for s, k in rows]
    df = spark.createDataFrame(data, "ts timestamp, key string")
    one = {(r["window_start"], r["key"]): r["n"] for r in interval_counts(df.coalesce(1), "ts", "key").collect()}
    many = {(r["window_start"], r["key"]): r["n"] for r in interval_counts(df.repartition(parts), "ts", "key").collect()}
    assert one == many
    assert sum(one.values()) == len(rows)
    expected = Counter((base + dt.timedelta(seconds=s - s % 10), k) for s, k in rows)
    assert one == dict(expected)
