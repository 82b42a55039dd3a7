"""The quality model: probabilities that sum to one, and how it tells labelled texts apart."""

from __future__ import annotations

import numpy as np
import pytest

from tally.llm import letters
from tally.llm.letters import BITS, log_probabilities
from tally.llm.quality import rated_documents, trained_model


def test_probabilities_sum_to_one(spark):
    texts = [("the cat sat on the mat and the rat ate the oats",), ("a cat and a rat",), (None,), ("",)]
    model = trained_model(spark.createDataFrame(texts, "text string"), order=3)
    letters = np.arange(1 << BITS)
    for context in (model[-1][2][3], model[-1][2][9], 12345):
        p = np.exp(log_probabilities(model, (context << BITS) | letters).astype(float))
        assert p.sum() == pytest.approx(1, abs=1e-4)


def test_all_ngrams_are_kept(spark):
    # Over a million different pairs of characters.
    characters = [chr(0x4E00 + i) for i in range(1100)]
    texts = [(" ".join(a + b for b in characters),) for a in characters]
    model = trained_model(spark.createDataFrame(texts, "text string"), order=2)
    assert len(model[-1][0]) >= 1100 * 1100


def test_labelled_texts(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    good = labels.where("quality = 1")
    rows = rated_documents(docs, good.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    held_out = {q: [r.accepted for r in rows if r.quality == q] for q in (0, 1)}
    assert np.mean(held_out[1]) > 0.95
    assert np.mean(held_out[0]) < 0.1


def test_few_insults_in_good_prose(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    trusted = labels.where("quality = 1 AND toxic = 0 AND doc_id % 2 = 0")
    # Only the English documents labelled toxic hold insults.
    others = labels.where("quality = 1 AND doc_id % 2 = 1")
    rows = rated_documents(docs.where("lang = 'en'"), trusted).join(others, "doc_id").collect()
    assert np.mean([r.accepted for r in rows if r.toxic]) < 0.1
    assert np.mean([r.accepted for r in rows if not r.toxic]) > 0.95


def test_pieces_of_a_long_text(monkeypatch):
    text = "the cat and the dog " * 20
    whole = [g.tolist() for _, _, g in letters.letter_ngrams([text], 5, marks=True)]
    monkeypatch.setattr(letters, "PIECE", 33)
    pieces = [g.tolist() for _, _, g in letters.letter_ngrams([text], 5, marks=True)]
    assert len(pieces) > 1 and sum(pieces, []) == whole[0]


def test_odd_texts(spark):
    # Invented texts.
    rows = [(1, "the cat and the dog " * 9, "en"), (2, None, "en"), (3, "?!", None), (4, "the dog", "xx"), (5, "zq" * 99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 AS nats", "2 AS own")
    found = {r.doc_id: r.accepted for r in rated_documents(docs, docs.where("doc_id < 3")).collect()}
    assert found == {1: True, 2: False, 3: False, 4: True, 5: False}
    assert {r.accepted for r in rated_documents(docs, docs.where("doc_id = 2")).collect()} == {None}
    assert rated_documents(docs.limit(0), docs).collect() == []
