"""Words that tell one text from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.text import words_of
from tally.operators.ranking import top_k_per_group


def key_words(df: DataFrame, key: str, text: str, k: int = 10) -> DataFrame:
    """``key, rank, word, n, score``: the ``k`` words of each text that are frequent in it but rare in the others.

    The score is the word's count ``n`` in the text times the logarithm of all
    texts over those that hold the word, rounded to six decimals; equal scores
    are ordered by word. Every row of ``df`` is one text, known by a unique
    ``key``. Null texts and texts without words count as texts but have no rows.

    Words are folded per text before anything else, so the join with the number
    of texts per word meets each word once a text.
    """
    texts = df.count()
    counts = df.select(key, F.explode(words_of(F.col(text))).alias("word")).groupBy(key, "word").agg(F.count(F.lit(1)).alias("n"))
    holders = counts.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    score = F.round(F.col("n") * F.log(F.lit(float(texts)) / F.col("holders")), 6)
    scored = counts.join(holders, "word").select(key, "word", "n", score.alias("score"))
    best = top_k_per_group(scored, [key], [F.col("score").desc(), F.col("word").asc()], k)
    return best.select(key, "rank", "word", "n", "score")
