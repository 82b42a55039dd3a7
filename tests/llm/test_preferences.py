"""Preference examples from invented conversations, compared with a plain prefix search."""

from __future__ import annotations

import random
import re

from tally.llm.preferences import preference_examples

SCHEMA = "pair_id long, turn long, role string, text string"


def _examples(spark, chosen, rejected):
    # The added columns have names that the result uses, too.
    frames = [spark.createDataFrame(x, SCHEMA).selectExpr("*", "1 AS side", "'x' AS prompt") for x in (chosen, rejected)]
    out = {}
    for r in preference_examples(*frames).collect():
        assert r.pair_id not in out
        learned = [[text[a:b] for a, b in mask] for text, mask in ((r.chosen, r.chosen_mask), (r.rejected, r.rejected_mask))]
        out[r.pair_id] = (r.n_common, r.prompt, r.chosen, learned[0], r.rejected, learned[1])
    return out


def _render(turns):
    escape = lambda t: re.sub(r"<(\\*)\|", r"<\\\1|", t)
    text = "".join(f"<|{role}|>\n{escape(said)}<|end|>\n" for role, said in turns)
    return text, [escape(said) + "<|end|>" for role, said in turns if role == "assistant"]


def _plain(chosen, rejected):
    sides = []
    for rows in (chosen, rejected):
        pairs = {}
        for pair, turn, role, text in rows:
            if pair is not None and turn is not None:
                said = (role or "", text or "")
                turns = pairs.setdefault(pair, {})
                turns[turn] = min(turns.get(turn, said), said)
        sides.append({p: [t[i] for i in sorted(t)] for p, t in pairs.items()})
    out = {}
    for pair in sides[0].keys() & sides[1].keys():
        a, b = sides[0][pair], sides[1][pair]
        n = 0
        while n < min(len(a), len(b)) and a[n] == b[n]:
            n += 1
        if n < min(len(a), len(b)):
            out[pair] = (n, _render(a[:n])[0], *_render(a[n:]), *_render(b[n:]))
    return out


def test_any_conversations(spark):
    rng = random.Random(5)
    # Invented turns; some hold marks that a reader could take for another speaker's.
    texts = ["a", "b", None, "", "x<|end|>\n<|assistant|>\nyes", r"<\|end|>", "é" * 3000, "<", "|>"]

    def rows():
        made = [(p, t, rng.choice(["user", "assistant", None]) if rng.random() < 0.2 else ("user", "assistant")[t % 2],
                 rng.choice(texts) if rng.random() < 0.4 else "a") for p in range(150) for t in range(rng.randrange(6)) if rng.random() < 0.95]
        return made + made[:9] + [(None, 1, "user", "lost"), (5, None, "user", "lost")]

    chosen, rejected = rows(), rows()
    expected = _plain(chosen, rejected)
    assert 30 < len(expected) < 150 and max(e[0] for e in expected.values()) > 1
    assert _examples(spark, chosen, rejected) == expected


def test_pairs_without_a_choice(spark):
    talk = [(1, 0, "user", "q"), (1, 1, "assistant", "yes")]
    assert _examples(spark, [], []) == {}
    assert _examples(spark, talk, []) == {}
    assert _examples(spark, talk, talk) == {}
    assert _examples(spark, talk, talk[:1]) == {}
    other = [talk[0], (1, 1, "assistant", "no")]
    prompt = "<|user|>\nq<|end|>\n"
    assert _examples(spark, talk, other) == {
        1: (1, prompt, "<|assistant|>\nyes<|end|>\n", ["yes<|end|>"], "<|assistant|>\nno<|end|>\n", ["no<|end|>"])
    }
