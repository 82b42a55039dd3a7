"""Groups of similar documents, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from tally.llm.components import connected
from tally.llm.similarity import similar_documents


def _components(nodes, links):
    top = {n: n for n in nodes}

    def find(n):
        while top[n] != n:
            n = top[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {n: find(n) for n in nodes}


def _expected(docs, length, percent):
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()
    alike = lambda a, b: a and 100 * len(a & b) >= percent * len(a | b)
    links = [(a, b) for a in sets for b in sets if a < b and alike(sets[a], sets[b])]
    return {i: (len(sets[i]), c) for i, c in _components(sets, links).items()}


@pytest.mark.parametrize("length, percent", [(4, 85), (5, 80), (1, 60)])
def test_against_all_pairs(spark, length, percent):
    rng = random.Random(length)
    word = lambda: f"W{rng.randrange(400)}"
    phrase = " ".join(word() for _ in range(12))
    docs = []
    for _ in range(8):
        base = [word() for _ in range(rng.randrange(20, 120))]
        for edits in [0, 0, *range(9), *range(9)]:
            own = list(base)
            for _ in range(edits):
                at = rng.randrange(len(own))
                own[at : at + rng.randrange(2)] = [word()]
            docs.append(" ".join(own) + rng.choice(["", f"\n{phrase}", "\t"]))
    docs += [None, "", " \t", "a b", "A  b", "b a", "a", "É b", "é b", "x " * 3000, "x " * 3001]
    rng.shuffle(docs)
    docs = list(enumerate(docs))
    df = spark.createDataFrame([*docs, (None, "a b")], "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS component")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(df, length, percent).collect()}
    assert found == _expected(docs, length, percent)


def test_no_rows(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(i, 199) for i in range(160, 180)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)] + [(500, 500)]
    found = {r.id: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links for n in (a, b) if a != b}
    assert found == _components(nodes, [p for p in links if p[0] != p[1]])
