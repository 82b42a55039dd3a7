"""Turn pairs of conversations into preference training examples.

A chosen and a rejected conversation often start with the same turns. That
common start is rendered once, as the prompt; what follows is rendered for
each side, with the assistant's words marked as what to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _escaped(said: Column) -> Column:
    """``said`` with a backslash inside all that could pass for a mark; taking one out of each gives the text again."""
    return F.regexp_replace(said, r"<(\\*+)\|", r"<\\$1|")


def _rendered(turns: Column) -> Column:
    """``text`` of each turn, with the length of its head and whether its words are the assistant's."""

    def one(turn: Column) -> Column:
        head = F.concat(F.lit("<|"), _escaped(F.regexp_replace(turn.role, r"[|>\n]", "_")), F.lit("|>\n"))
        return F.struct(
            F.concat(head, _escaped(turn.text), F.lit("<|end|>\n")).alias("text"),
            F.length(head).alias("head"),
            (turn.role == "assistant").alias("learned"),
        )

    return F.transform(turns, one)


def _mask(rendered: Column) -> Column:
    """``start, end`` of each stretch of the joined texts to learn from, the end mark included."""
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        end = done.at + F.length(turn.text)
        # The line feed after the end mark is not learned.
        span = F.array(F.struct((done.at + turn.head).alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(turn.learned, F.concat(done.spans, span)).otherwise(done.spans).alias("spans"))

    return F.aggregate(rendered, none, add, lambda done: done.spans)


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per pair: ``pair_id, n_common, prompt, chosen, chosen_mask, rejected, rejected_mask``.

    Both inputs have ``pair_id, turn, role, text``; other columns are ignored.
    ``prompt`` is the longest common run of turns from the start (``n_common``
    turns); ``chosen`` and ``rejected`` are what each side goes on with. The
    masks list the stretches (``start`` to before ``end``, in characters) of a
    completion to learn from: the assistant's words, each with its end mark.

    A pair gives a row only if both sides go on after the prompt, as there is
    nothing to prefer otherwise: equal conversations, pairs that one side
    lacks, and conversations that are the start of the other are left out.
    A null role or text counts as empty; rows without pair or turn are left
    out; of rows that repeat a turn, the first by role and text counts. Gaps in
    the turn numbers don't matter. Texts can't pose as another speaker: ``<|``
    is written ``<\\|`` there, with one more backslash than it had. In a role,
    ``|``, ``>`` and line feeds become ``_``.

    Both sides meet in one exchange by pair. A conversation is held in memory
    by its task, as its example is.
    """
    said = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )
    sides = [df.select("pair_id", F.lit(i).alias("side"), said.alias("said")) for i, df in enumerate((chosen, rejected))]
    both = sides[0].unionByName(sides[1]).where("pair_id IS NOT NULL AND said.turn IS NOT NULL")
    both = both.groupBy("pair_id").agg(*[F.array_sort(F.collect_set(F.when(F.col("side") == i, F.col("said")))).alias(f"side_{i}") for i in (0, 1)])

    def first_of_turn(turns: Column) -> Column:
        kept = F.filter(turns, lambda t, i: (i == 0) | (t.turn != F.get(turns, i - 1).turn))
        return F.transform(kept, lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))

    both = both.select("pair_id", *[first_of_turn(F.col(f"side_{i}")).alias(f"side_{i}") for i in (0, 1)])
    equal = F.zip_with("side_0", "side_1", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(equal, False)
    n_common = F.when(differs > 0, differs - 1).otherwise(F.size(equal)).cast("int")
    both = both.withColumn("n_common", n_common).where("n_common < size(side_0) AND n_common < size(side_1)")

    def part(turns: str, start: Column, length: Column) -> Column:
        return _rendered(F.slice(turns, start, length))

    after = F.col("n_common") + 1
    parts = both.select(
        "pair_id",
        "n_common",
        part("side_0", F.lit(1), F.col("n_common")).alias("common"),
        part("side_0", after, F.size("side_0")).alias("chosen"),
        part("side_1", after, F.size("side_1")).alias("rejected"),
    )
    return parts.select(
        "pair_id",
        "n_common",
        F.array_join("common.text", "").alias("prompt"),
        F.array_join("chosen.text", "").alias("chosen"),
        _mask(F.col("chosen")).alias("chosen_mask"),
        F.array_join("rejected.text", "").alias("rejected"),
        _mask(F.col("rejected")).alias("rejected_mask"),
    )
