"""Benchmark passages in documents, against a search of every window in every text."""

from __future__ import annotations

import random
import re

from tally.llm.decontamination import contaminated_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, window=10):
    out = {}
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            own = _words(item)
            size = min(window, len(own))
            passages = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1) if own else ():
                if tuple(words[i : i + size]) in passages:
                    hit |= set(range(i, i + size))
                    found.add(item_id)
        out[doc_id] = (len(words), len(hit), sorted(found))
    return out


def _found(spark, docs, items, **options):
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS item_id", "2 AS words", "3 AS start")
    b = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS doc_id", "2 AS prints")
    return {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contaminated_words(d, b, **options).collect()}


def test_against_every_window(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(12)] + ["É", "é", "Ab", "ab"]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([0, 1, 3, 5, 9, 10, 11, 25, 40, 40])]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(60)]
    for i in range(60, 90):  # passages of 7 to 14 words cut from items
        own = items[rng.randrange(7, 10)][1].split()
        at, n = rng.randrange(len(own)), rng.randrange(7, 15)
        docs.append((i, " - ".join(["x!", *own[at : at + n], "Y", *own[at : at + n]])))
    docs += [(100, None), (101, ""), (102, "?!"), (103, items[7][1].upper()), (104, " ".join(["w1"] * 5000))]
    assert _found(spark, docs, items) == _expected(docs, items)
    assert _found(spark, docs, items, broadcast_prints=0) == _expected(docs, items)


def test_no_rows(spark):
    assert _found(spark, [], [(1, "a b c")]) == {}
    assert _found(spark, [(1, "a b c")], []) == {1: (3, 0, [])}
    assert _found(spark, [(1, "a b c"), (1, "a b c"), (None, "a")], [(None, "b c")]) == {1: (3, 2, [])}
