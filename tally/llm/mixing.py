"""Sample documents so that their tokens match target shares.

Target shares are set for each source, language and topic on its own. Raking
(iterative proportional fitting) finds the weights of all combinations that
meet them and stay as close as possible to the data's own mixture; each
document is then kept with its combination's probability.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.scratch import saved, sent_if_small

#: Combinations of source, language and topic that one task weighs alone.
ONE_TASK = 100_000

#: A share of all tokens by which a value may miss its target without a warning.
TOLERANCE = 0.01

#: Subjects told by their usual phrases; the first that occurs names a text's topic.
TOPICS = {
    "legal": r"(?i)\b(licen[cs]ed?|copyright|all rights reserved)\b",
    "contact": r"(?i)[a-z0-9._-]@[a-z0-9-]+\.[a-z]|\bphone\b",
    "web": r"(?i)https?://",
}


def topic_of(text: Column) -> Column:
    """The topic of a text by ``TOPICS``; other and null texts are ``general``."""
    topic = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        topic = F.when(text.rlike(pattern), name).otherwise(topic)
    return topic


def token_shares(docs: DataFrame, column: str) -> DataFrame:
    """``value, share``: the share of all tokens that each value of ``column`` holds, but for null."""
    total = docs.agg(F.sum("n_tokens")).first()[0] or 0
    by_value = docs.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.sum("n_tokens").alias("n"))
    return by_value.select("value", F.coalesce(F.try_divide("n", F.lit(float(total))), F.lit(0.0)).alias("share"))


def tempered(shares: DataFrame, power: float) -> DataFrame:
    """Shares (``value, share``) drawn towards each other (``power`` below 1), with the same sum."""
    raised = F.pow("share", F.lit(power))
    before, after = shares.agg(F.sum("share"), F.sum(raised)).first()
    return shares.select("value", (raised * F.lit((before or 0.0) / (after or 1.0))).alias("share"))


def _scale(rates: DataFrame, tokens_kept: float | None) -> float:
    """What to multiply each ``rate`` by, so that ``tokens_kept`` of all ``tokens`` are kept with no probability over 1."""
    highest, total = rates.agg(F.max("rate"), F.sum("tokens")).first()
    if tokens_kept is None or not highest:
        return 1 / (highest or 1.0)
    scale, known = 0.0, -1
    while True:
        # What combinations kept whole can't give, the others do. That may fill some of these, too.
        whole = F.col("rate") * F.lit(scale) >= 1
        n, full, rest = rates.agg(
            F.count_if(whole), F.sum(F.when(whole, F.col("tokens"))), F.sum(F.when(~whole, F.col("rate") * F.col("tokens")))
        ).first()
        if n <= known or not rest:
            return scale
        scale, known = (tokens_kept * total - (full or 0.0)) / rest, n


def shares_reached(docs: DataFrame, column: str, targets: DataFrame) -> DataFrame:
    """``value, target, share``: for each value that ``targets`` names, its expected share of the sampled tokens.

    ``docs`` has ``column``, ``n_tokens`` and ``probability``. Values without tokens have share 0.
    """
    kept = F.col("n_tokens") * F.col("probability")
    total = docs.agg(F.sum(kept)).first()[0] or 1.0
    by_value = docs.groupBy(F.col(column).alias("value")).agg((F.sum(kept) / F.lit(total)).alias("reached"))
    return targets.join(by_value, "value", "left").select(
        "value", F.col("share").alias("target"), F.coalesce("reached", F.lit(0.0)).alias("share")
    )


def _warn_of_missed(cells: DataFrame, targets: dict[str, DataFrame]) -> None:
    for column, shares in targets.items():
        gap = F.abs(F.col("target") - F.col("share"))
        missed = shares_reached(cells, column, shares).where(gap > TOLERANCE)
        n, worst = missed.agg(F.count(F.lit(1)), F.max_by(F.struct("value", "target", "share"), gap)).first()
        if n:
            warnings.warn(
                f"{n} values of {column} miss their share of tokens; {worst.value!r} gets {worst.share:.3f}, not {worst.target:.3f}",
                stacklevel=3,
            )


def sampled_mixture(
    docs: DataFrame,
    targets: dict[str, DataFrame | dict[str, float]],
    seed: int = 0,
    rounds: int = 12,
    measured: DataFrame | None = None,
    tokens_kept: float | None = None,
) -> DataFrame:
    """``docs`` with ``probability`` of being sampled and ``sampled``.

    ``docs`` has ``doc_id``, ``n_tokens`` and the columns that ``targets``
    names. ``targets`` gives shares of all tokens by value, as ``value, share``
    or a dict; there may be any number. Values that it doesn't name, null among
    them, keep what is left as one class. Targets of a class without tokens go
    to the others.

    ``tokens_kept`` is the share of all tokens to sample. Combinations too
    scarce for their weight are then kept whole, and the others make up for
    them, so a few rare values hardly change the sample. Without it, targets
    come first: probabilities are as large as they can be with the scarcest
    combination kept whole. Either way, a warning tells which targets are
    missed by over ``TOLERANCE``; :func:`shares_reached` gives all figures.

    Rows that repeat a document are kept or dropped
    together. Columns of ``docs`` named like the two new ones are replaced.
    ``measured`` may hold the same documents without their texts, to count
    tokens from.
    """
    docs = docs.drop("probability", "sampled")
    tokens = F.greatest(F.coalesce("n_tokens", F.lit(0)), F.lit(1)).cast("double")
    # One row for each combination of values.
    cells = (docs if measured is None else measured).groupBy(*targets).agg(F.sum(tokens).alias("tokens"))
    named = {}
    for i, (column, shares) in enumerate(targets.items()):
        if isinstance(shares, dict):
            shares = docs.sparkSession.createDataFrame(list(shares.items()), "value string, share double")
        named[column] = shares = saved(shares.select("value", "share"), "shares")
        shares = shares.select(F.col("value").alias(f"class_{i}"), F.col("share").alias(f"target_{i}"))
        left = max(0.0, 1 - (shares.agg(F.sum(f"target_{i}")).first()[0] or 0.0))
        cells = cells.join(sent_if_small(shares), F.col(column) == F.col(f"class_{i}"), "left")
        cells = cells.withColumn(f"target_{i}", F.coalesce(f"target_{i}", F.lit(left)))
    cells = saved(cells.withColumn("weight", F.col("tokens")), "combinations")
    if cells.count() <= ONE_TASK:
        # Without exchanges, the many steps take a moment.
        cells = cells.coalesce(1)
    for _ in range(rounds):
        for i in range(len(targets)):
            present = F.sum("weight").over(Window.partitionBy(f"class_{i}"))
            share = F.try_divide(F.col("weight") * F.col(f"target_{i}"), present)
            cells = cells.withColumn("weight", F.coalesce(share, F.lit(0.0)))
    rates = saved(cells.select(*targets, "tokens", (F.col("weight") / F.col("tokens")).alias("rate")), "rates")
    probability = F.least(F.lit(1.0), F.col("rate") * F.lit(_scale(rates, tokens_kept))).alias("probability")
    _warn_of_missed(rates.select(*targets, F.col("tokens").alias("n_tokens"), probability), named)
    keys = [F.col(column).alias(f"key_{i}") for i, column in enumerate(targets)]
    rates = sent_if_small(saved(rates.select(*keys, probability), "probabilities"))
    same = [docs[column].eqNullSafe(rates[f"key_{i}"]) for i, column in enumerate(targets)]
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    return (
        docs.join(rates, same)
        .select(*[docs[f"`{c}`"] for c in docs.columns], "probability")
        .withColumn("sampled", draw < F.col("probability"))
    )
