"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.scratch import saved


def connected(links: DataFrame) -> DataFrame:
    """The nodes of ``links`` (``a``, ``b``) as ``id`` with ``component``, the smallest id that links reach.

    In each round every node merges into the first of its neighbours and
    itself, until no link is left. "First" is the smallest id in one round and
    a new random order in the next, so that stars and chains both end soon.
    """
    links = saved(links.where("a <> b").distinct(), "links")
    labels, turn = links.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("label", F.col("id")), 0
    while not links.isEmpty():
        turn += 1

        def place(node: str) -> Column:
            order = F.xxhash64(F.lit(turn), node) if turn % 2 == 0 else F.lit(0)
            return F.struct(order.alias("order"), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        first = both.groupBy("a").agg(F.min(place("b")).alias("other"))
        merged = saved(first.select(F.col("a").alias("label"), F.least("other", place("a"))["node"].alias("into")), "merged")
        labels = labels.join(merged, "label", "left").select("id", F.coalesce("into", "label").alias("label"))
        labels = saved(labels, "labels")
        ends = [merged.select(F.col("label").alias(end), F.col("into").alias(f"{end}_into")) for end in "ab"]
        links = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_into").alias("a"), F.col("b_into").alias("b"))
        links = saved(links.where("a <> b").distinct(), "links")
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(smallest, "label").select("id", "component")
