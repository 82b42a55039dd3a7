"""Repeated passages and the suffix order, against plain searches."""

from __future__ import annotations

import random

import pytest

from tally.llm.repeats import without_repeats
from tally.llm.suffixes import sorted_suffixes


def test_suffix_order():
    rng = random.Random(2)
    for _ in range(100):
        length, letters = rng.randrange(1, 20), rng.choice([b"ab", b"abc", bytes(range(256)), b"\x00\x01a"])
        strings = [bytes(rng.choices(letters, k=length + rng.randrange(30))) for _ in range(rng.randrange(1, 30))]
        wanted = [len(s) - length + 1 for s in strings]
        string, place, same = sorted_suffixes(strings, wanted, length)
        starts = [strings[i][j : j + length] for i, j in zip(string, place)]
        assert starts == sorted(starts)
        assert len(set(zip(string, place))) == sum(wanted)
        assert same.tolist() == [i > 0 and starts[i] == starts[i - 1] for i in range(len(starts))]


def _expected(docs, length):
    first, out = {}, {}
    texts = {i: (t or "").encode() for i, t in docs if i is not None}
    for i in sorted(texts):
        for at in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][at : at + length], i)
    for i, raw in texts.items():
        gone = [False] * len(raw)
        for at in range(len(raw) - length + 1):
            if first[raw[at : at + length]] < i:
                gone[at : at + length] = [True] * length
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        out[i] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g))
    return out


@pytest.mark.parametrize("wide", [3, 20_000])
def test_against_every_passage(spark, wide):
    rng = random.Random(wide)
    text = lambda n: "".join(rng.choice("abcdé \n\0") for _ in range(n))
    passages = [text(rng.randrange(30, 140)) for _ in range(12)]
    docs = []
    for _ in range(150):
        docs.append("".join(rng.choice([text(rng.randrange(60)), rng.choice(passages)]) for _ in range(rng.randrange(8))))
    docs += [d[:20] + "X" + d[21:] for d in docs[:40]] + docs[:20]  # near and exact copies
    docs += [None, "", "x" * 49, "x" * 49, "x" * 50, "x" * 3000, "x" * 3001, "ab" * 2000, "ab" * 100, "é" * 100_000, "é" * 70]
    rng.shuffle(docs)
    docs = [*enumerate(docs), (None, "x" * 99)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS first", "'x' AS print")
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(df, wide=wide).collect()}
    assert found == _expected(docs, 50)


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
