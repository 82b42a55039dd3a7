"""Language models: probabilities that sum to one, and accuracy on texts held out."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm.languages import LanguageModels, predicted_languages, train_languages
from tally.llm.letters import BITS, fit, letter_ngrams, log_probabilities, low


def _counts(text, order=3):
    return np.unique(np.concatenate([g for _, _, g in letter_ngrams([text], order)]), return_counts=True)


def test_probabilities_sum_to_one():
    model = fit(*_counts("the cat sat on the mat and the rat ate the oats"), 3)
    letters = np.arange(1 << BITS)
    for context in (model[-1][2][3], model[-1][2][9], 12345):
        p = np.exp(log_probabilities(model, (context << BITS) | letters))
        assert p.sum() == pytest.approx(1)
    other = fit(*_counts("der hund und die katze"), 3)
    (_, _, grams), = letter_ngrams(["the dog und cat"], 3)
    both, n = LanguageModels(3, ["en", "de"], [model, other], np.zeros(2), np.zeros(2)).sums([None, "the dog und cat"])
    assert both[1] == pytest.approx([log_probabilities(m, grams).sum() for m in (model, other)], abs=1e-4)
    assert n.tolist() == [0, len(grams)]


def test_ngrams_are_those_of_each_text():
    texts = ["Ab, c", None, "", "--", "xyz"]
    (text, starts, grams), = letter_ngrams(texts, 2)
    code = lambda pair: sum((1 + ord(c) % low(1)) * (c != " ") << BITS * (1 - i) for i, c in enumerate(pair))
    own = {t: grams[a:b].tolist() for t, a, b in zip(text, starts, [*starts[1:], len(grams)])}
    assert own == {0: [code(p) for p in (" a", "ab", "b ", " c")], 3: [], 4: [code(p) for p in (" x", "xy", "yz")]}


def test_held_out_texts(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    models = train_languages(docs.where("doc_id % 4 <> 2"))
    rows = predicted_languages(docs.where("doc_id % 4 = 2").withColumnRenamed("source", "score"), models).collect()
    assert np.mean([r.lang_pred == r.lang for r in rows if r.lang]) > 0.97
    assert np.mean([r.rejected for r in rows]) < 0.01
    assert all(0 <= r.score <= 1 for r in rows)


def test_many_languages_keep_all_ngrams(spark):
    # Invented languages, each with letters of its own.
    letters = [chr(0x4E00 + i) for i in range(1560)]
    texts = [(" ".join(a + b for b in letters[i : i + 60] for a in letters[i : i + 60]), f"x{i}") for i in range(0, 1500, 10)]
    models = train_languages(spark.createDataFrame(texts, "text string, lang string"))
    assert len(models.languages) == 150
    assert min(len(model[-1][0]) for model in models.models) >= 60 * 60


def test_usual_texts_beside_many_copies(spark):
    # Invented texts: one is there 600 times, the other, which comes last by hash, is all odd words.
    letters = random.Random(1)
    word = lambda: "".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    odd = spark.createDataFrame([(" ".join(word() for _ in range(200)),) for _ in range(20)], "text string")
    other = odd.orderBy(F.xxhash64("text").desc()).first().text
    docs = spark.createDataFrame([("the cat and the dog " * 20, "en")] * 600 + [(other, "en")], "text string, lang string")
    assert not any(r.rejected for r in predicted_languages(docs, train_languages(docs)).collect())


def test_odd_texts(spark):
    # Invented texts.
    known = [("the cat and the dog " * 9, "en"), ("der hund und die katze " * 9, "de"), (None, "fr"), ("?", None)]
    models = train_languages(spark.createDataFrame(known, "text string, lang string"))
    texts = ["the DOG", "Die Katze", "", None, "12 !?", "дом у реки и лес за ней " * 9, "The cat, and the dog! " * 60_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = predicted_languages(df, models).collect()
    assert [r.lang_pred for r in rows if r.text != texts[5]] == ["en", "de", "und", "und", "und", "en"]
    assert [r.rejected for r in rows] == [False, False, True, True, True, True, False]
    assert train_languages(df.selectExpr("text", "CAST(NULL AS STRING) AS lang")) is None
    assert {r.lang_pred for r in predicted_languages(df, None).collect()} == {"und"}
