"""Tell the language of a text by letter n-gram models.

One interpolated Kneser-Ney model is trained for each language. The language
whose model needs the fewest bits per letter is the prediction; a text that
needs far more than the language's own texts is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.letters import Table, fit, letter_ngrams, log_probabilities, text_sums
from tally.llm.scratch import saved

#: Letters of a usual text that are added to each text before it is rejected, so that a few odd ones don't suffice.
PRIOR_LETTERS = 30


@dataclass
class LanguageModels:
    order: int
    languages: list[str]
    #: By language, so that together they are as large as the n-grams that each language has.
    models: list[list[Table]]
    #: By language: the usual cross-entropy of a text, and the highest that is accepted.
    usual: np.ndarray
    highest: np.ndarray

    def sums(self, texts: list[str | None], languages: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log likelihood by language (all, or those at the given places), and its number of letters and gaps."""
        models = self.models if languages is None else [self.models[i] for i in languages]
        total, n = np.zeros((len(texts), len(models))), np.zeros(len(texts))
        for text, starts, grams in letter_ngrams(texts, self.order):
            different, place = np.unique(grams, return_inverse=True)
            for i, model in enumerate(models):
                np.add.at(total[:, i], text, text_sums(log_probabilities(model, different)[place], starts)[:, 0])
            np.add.at(n, text, np.diff(np.append(starts, len(grams))))
        return total, n

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        total, n = self.sums(texts)
        letters = np.array([any(c.isalpha() for c in text or "") for text in texts], dtype=bool)
        best = total.argmax(axis=1)
        highest = total[np.arange(len(texts)), best]
        entropy = -highest / np.maximum(n, 1)
        shrunk = (n * entropy + PRIOR_LETTERS * self.usual[best]) / (n + PRIOR_LETTERS)
        score = 1 / np.exp(total - highest[:, None]).sum(axis=1)
        return pd.DataFrame(
            {
                "lang_pred": np.where(letters, np.array(self.languages, dtype=object)[best], "und"),
                "score": np.where(letters, score, 0.0),
                "cross_entropy": np.where(letters, entropy, np.nan),
                "rejected": ~letters | (shrunk > self.highest[best]),
            }
        )


def ngram_counts(docs: DataFrame, order: int, marks: bool = False) -> DataFrame:
    """``lang, gram, n``: how often each n-gram occurs in all texts of each lang."""

    def count(batches):
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                for _, _, grams in letter_ngrams(texts.tolist(), order, marks):
                    found, n = np.unique(grams, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": found, "n": n})

    counts = docs.select("text", "lang").mapInPandas(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train_languages(docs: DataFrame, order: int = 4, margin: float = 0.5) -> LanguageModels | None:
    """Train on all texts of ``docs`` (``text, lang``) with a lang; None if there are none.

    All n-grams of all texts are counted and kept; each different one of a
    language takes 12 bytes in every task, and so does each context. A language's
    highest accepted cross-entropy is the highest of its texts, and ``margin`` more.
    """
    docs = docs.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")

    counts = ngram_counts(docs, order).toPandas().sort_values(["lang", "gram"])
    if counts.empty:
        return None
    languages, fitted = [], []
    for lang, own in counts.groupby("lang"):
        languages.append(lang)
        tables = fit(own["gram"].to_numpy(), own["n"].to_numpy(), order)
        fitted.append([(grams, p.astype(np.float32), contexts, back.astype(np.float32)) for grams, p, contexts, back in tables])
    models = LanguageModels(order, languages, fitted, np.zeros(len(languages)), np.full(len(languages), np.inf))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def measure(batches):
        places = {lang: i for i, lang in enumerate(shared.value.languages)}
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                if lang in places:
                    total, n = shared.value.sums(texts.tolist(), [places[lang]])
                    yield pd.DataFrame({"lang": lang, "total": -total[:, 0], "n": n})

    measured = saved(docs.mapInPandas(measure, "lang string, total double, n double").where("n > 0"), "cross-entropies")
    usual = measured.groupBy("lang").agg((F.sum("total") / F.sum("n")).alias("usual"))
    shrunk = (F.col("total") + PRIOR_LETTERS * F.col("usual")) / (F.col("n") + PRIOR_LETTERS)
    limits = measured.join(F.broadcast(usual), "lang").groupBy("lang").agg(F.first("usual").alias("usual"), F.max(shrunk).alias("highest"))
    limits = limits.toPandas().set_index("lang").loc[languages]
    models.usual, models.highest = limits["usual"].to_numpy(), limits["highest"].to_numpy() + margin
    return models


def predicted_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """``docs`` with ``lang_pred, score, cross_entropy, rejected``; only ``text`` is read.

    A text that is null or has no letter is ``und`` with score 0, and
    rejected, as is every text if there are no models. ``score`` is the
    prediction's share of the likelihood. Columns of ``docs`` with the names of
    the new ones are replaced.
    """
    added = ["lang_pred", "score", "cross_entropy", "rejected"]
    docs = docs.drop(*added)
    if models is None:
        none = [F.lit("und"), F.lit(0.0), F.lit(None).cast("double"), F.lit(True)]
        return docs.withColumns(dict(zip(added, none, strict=True)))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, cross_entropy double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts.tolist())

    return docs.withColumn("predicted", predict("text")).select(*docs.columns, "predicted.*")
