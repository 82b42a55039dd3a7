"""The tree of conversation starts, and totals over subtrees, against plain loops."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from tally.llm import prefixes
from tally.llm.prefixes import prefix_tree
from tally.llm.trees import subtree_totals


def plain_tree(conversations):
    """Rows of the tree of ``conversations``: lists of (role, text) by conv_id."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    children = Counter(start[:-1] for start in members if start)
    leaves, saved = Counter(), Counter()
    for start, ids in members.items():
        for depth in range(len(start) + 1):
            leaves[start[:depth]] += not children[start]
            saved[start[:depth]] += (len(ids) - 1) * len(start[-1][1].split()) if start else 0
    return {
        (
            ids[0], len(start), members[start[:-1]][0] if start else None, len(ids), children[start], leaves[start], saved[start],
            hashlib.sha256(",".join(map(str, ends[start])).encode()).hexdigest(),
        )
        for start, ids in members.items()
    }


def test_subtree_totals_of_any_shape(spark):
    random.seed(5)
    parents = {0: None, 1000: None, 2000: None}
    parents |= {i: i - 1 for i in range(1, 120)}  # a long chain
    parents |= {i: 1000 for i in range(1001, 1200)}  # a star
    for i in range(2001, 2300):
        parents[i] = random.randint(max(2000, i - 4), i - 1)
    held = {node: random.randint(0, 9) for node in parents}
    totals = dict.fromkeys(parents, 0)
    for node, value in held.items():
        while node is not None:
            totals[node] += value
            node = parents[node]
    rows = [(node, parent, held[node], 1) for node, parent in parents.items()]
    found = subtree_totals(spark.createDataFrame(rows, "node long, parent long, held long, nodes long"), ["held", "nodes"]).collect()
    assert {r.node: r.held for r in found} == totals
    assert len(found) == len(parents)
    assert next(r.nodes for r in found if r.node == 0) == 120


def test_conversations(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "TURNS", 3)
    monkeypatch.setattr(prefixes, "IDS", 10)
    random.seed(1)
    # Turns made up for the test.
    conversations = {i: [(random.choice("ua"), random.choice(["", "one", "two  words"])) for _ in range(random.randint(0, 8))] for i in range(-5, 80)}
    conversations |= {i: [("u", "the same")] for i in range(100, 200)}
    conversations[300] = [("u", "a"), ("", "b c"), ("", ""), ("u", "a")]
    rows = [(i, n, role, text, 7) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows = [(i, None if i == 300 and n == 0 else n, role or None, text or None, x) for i, n, role, text, x in rows]
    schema = "conv_id long, turn long, role string, text string, depth int"
    turns = spark.createDataFrame([*rows, (None, 1, "u", "x", 7)], schema).repartition(5)
    everyone = spark.createDataFrame([(i,) for i in [*conversations, None]], "conv_id long")
    found = prefix_tree(turns, everyone).collect()
    assert {tuple(row) for row in found} == plain_tree(conversations)
    assert len(found) == len(plain_tree(conversations))
    assert {tuple(row) for row in prefix_tree(turns).collect()} == plain_tree({i: t for i, t in conversations.items() if t})
    assert prefix_tree(turns.limit(0)).count() == 0


def test_repeated_turn_numbers(spark):
    rows = [(c, 1, "u", text) for c in (1, 2) for text in ("a", "b", "b")]
    found = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in found) == [(1, d, 2, 1, 3 - max(0, d - 1)) for d in range(4)]
