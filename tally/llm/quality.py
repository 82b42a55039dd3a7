"""Rate texts by how well a model of trusted text predicts their characters.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing:
n-grams seen once, twice and more often are discounted differently. Its counts
and probabilities are tables, joined by n-gram and by context. Texts whose
perplexity exceeds nearly all trusted texts of their language are turned down,
and so are those with a stretch of a few characters that is less likely than any
in nearly all trusted texts: a few insults hardly change a long text's perplexity.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.languages import PRIOR_LETTERS, ngram_counts
from tally.llm.letters import BITS, UNSEEN, Table, letter_ngrams, log_probabilities, low, text_sums
from tally.llm.scratch import saved, sent_if_small

#: One in so many trusted texts sets thresholds instead of being learned from.
HELD_OUT = 5
#: Characters of a stretch, about a word.
STRETCH = 8


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of one, two, and more."""
    seen = {r.n: r["count"] for r in counts.where("n <= 4").groupBy("n").count().collect()}
    if not all(seen.get(n) for n in range(1, 5)):
        return [0.5, 0.5, 0.5]
    share = seen[1] / (seen[1] + 2 * seen[2])
    return [min(max(n - (n + 1) * share * seen[n + 1] / seen[n], 0.05), n - 0.05) for n in (1, 2, 3)]


def trained_model(texts: DataFrame, order: int = 5) -> list[Table] | None:
    """A model of all texts in ``texts`` (``text``); None if they are all empty.

    All n-grams are counted, smoothed and kept. Each different n-gram and each
    context takes 12 bytes in the driver and in every task.
    """
    counts = ngram_counts(texts.select("text", F.lit("").alias("lang")), order, marks=True).select("gram", "n")
    levels = [saved(counts, "ngrams")]
    for m in range(order - 1, 0, -1):
        # Below the highest order, what counts is after how many different letters an n-gram occurs.
        shorter = levels[-1].select(F.col("gram").bitwiseAND(low(m)).alias("gram"))
        levels.append(saved(shorter.groupBy("gram").agg(F.count("*").alias("n")), "ngrams"))
    if levels[0].isEmpty():
        return None
    below = levels[-1].select(F.lit(0).cast("long").alias("rest"), F.lit(float(np.exp(UNSEEN))).alias("below")).limit(1)
    model: list[Table] = []
    for m, level in enumerate(reversed(levels), 1):
        one, two, more = _discounts(level)
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        level = level.select(
            "gram", "n", discount.alias("taken"), F.shiftright("gram", BITS).alias("context"), F.col("gram").bitwiseAND(low(m - 1)).alias("rest")
        )
        contexts = level.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("back"))
        contexts = saved(contexts, "contexts")
        p = (F.col("n") - F.col("taken")) / F.col("total") + F.col("back") * F.col("below")
        table = saved(level.join(contexts, "context").join(below, "rest").select("gram", p.alias("p")), "probabilities")
        below = table.select(F.col("gram").alias("rest"), F.col("p").alias("below"))
        grams = table.toPandas().sort_values("gram")
        backs = contexts.select("context", "back").toPandas().sort_values("context")
        model.append(
            (
                grams["gram"].to_numpy(),
                np.log(grams["p"].to_numpy())[:, None].astype(np.float32),
                backs["context"].to_numpy(),
                np.log(backs["back"].to_numpy())[:, None].astype(np.float32),
            )
        )
    return model


def rated_documents(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995, allowance: float = 1.05) -> DataFrame:
    """``doc_id, lang, n_characters, perplexity, threshold, oddest, oddest_threshold, accepted`` of ``docs`` (``doc_id, text, lang``).

    ``trusted`` has the doc_id of each trusted document. One in ``HELD_OUT`` isn't
    learned from, but sets the thresholds: a language's is the given quantile of
    these texts' perplexities times ``allowance``; a language without any takes that of all trusted texts.
    Perplexities include a few usual characters, so that short texts aren't judged
    by one odd word. ``oddest`` is the perplexity of a text's least likely
    ``STRETCH`` characters, with a threshold found in the same way, but not below
    that of all trusted texts if the language has too few to tell the quantile;
    accepted texts exceed neither. A text of white space alone has no perplexity and isn't
    accepted; without trusted text, nothing has a perplexity or is judged.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text", "lang")
    trusted = saved(trusted.select("doc_id").where("doc_id IS NOT NULL").distinct(), "trusted")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    learned = saved(trusted.where(~held_out), "trusted-to-learn-from")
    model = trained_model(docs.join(sent_if_small(learned), "doc_id", "left_semi"))
    if model is None:
        numbers = dict.fromkeys(["perplexity", "threshold", "oddest", "oddest_threshold"], "double")
        unknown = {"n_characters": "long", **numbers, "accepted": "boolean"}
        return docs.drop("text").select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in unknown.items()])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("nats double, n_characters long, most double")
    def measure(texts: pd.Series) -> pd.DataFrame:
        nats, n, most = np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        last, end = -1, np.zeros(STRETCH)
        for text, starts, grams in letter_ngrams(texts.tolist(), len(shared.value), marks=True):
            costs = -log_probabilities(shared.value, grams)[:, 0].astype(np.float64)
            np.add.at(nats, text, text_sums(costs[:, None], starts)[:, 0])
            # A text's gaps alone say nothing.
            np.add.at(n, text, text_sums((grams & low(1) > 0)[:, None], starts)[:, 0].astype(np.int64))
            for i, own in zip(text, np.split(costs, starts[1:]), strict=True):
                # Stretches go on from one piece of a text to the next.
                own = np.concatenate([end if i == last else np.zeros(STRETCH), own])
                sums = np.cumsum(own)
                most[i] = max(most[i], (sums[STRETCH:] - sums[:-STRETCH]).max(initial=0))
                last, end = i, own[-STRETCH:]
        return pd.DataFrame({"nats": nats, "n_characters": n, "most": most})

    rated = saved(docs.select("doc_id", "lang", measure("text").alias("m")).select("doc_id", "lang", "m.*"), "rated")
    known = rated.where("n_characters > 0").join(trusted, "doc_id", "left_semi")
    if not known.where(held_out).isEmpty():
        known = known.where(held_out)
    usual = known.agg(F.sum("nats") / F.sum("n_characters")).first()[0]
    perplexity = F.exp((F.col("nats") + PRIOR_LETTERS * usual) / (F.col("n_characters") + PRIOR_LETTERS))
    oddest = F.exp(F.col("most") / STRETCH)
    judged = F.col("n_characters") > 0
    rated = rated.withColumns({"perplexity": F.when(judged, perplexity), "oddest": F.when(judged, oddest)})
    limits = [F.percentile_approx(measured, quantile, 10_000) * allowance for measured in (perplexity, oddest)]
    overall = known.agg(*limits).first()
    enough = F.count("*") * (1 - quantile) >= 1
    own_oddest = F.when(enough, limits[1]).otherwise(F.greatest(limits[1], F.lit(overall[1])))
    by_language = known.where("lang IS NOT NULL").groupBy("lang").agg(limits[0].alias("own"), own_oddest.alias("own_oddest"))
    threshold, oddest_threshold = F.coalesce("own", F.lit(overall[0])), F.coalesce("own_oddest", F.lit(overall[1]))
    accepted = (F.col("perplexity") <= threshold) & (F.col("oddest") <= oddest_threshold)
    return rated.join(by_language, "lang", "left").select(
        "doc_id",
        "lang",
        "n_characters",
        "perplexity",
        threshold.alias("threshold"),
        "oddest",
        oddest_threshold.alias("oddest_threshold"),
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
    )
