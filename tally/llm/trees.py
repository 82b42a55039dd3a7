"""Totals over all subtrees of a forest, in few rounds however deep it is.

Each round contracts the forest. Leaves give what they hold to their parents and
go. Of the nodes with a single child left, many are bridged at once: the child
moves up to its grandparent and carries along what the bridged node holds. When
nothing is left, the rounds are undone from last to first, and each bridged node
takes its total from the child that had replaced it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.scratch import saved


def _coin(node: Column, toss: int) -> Column:
    return F.xxhash64(F.lit(toss), node) % 2 == 0


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and its totals of the columns ``values`` (longs) over the node and all below it.

    ``tree`` has one row for each ``node`` with its ``parent``: null for a root,
    else a node of the tree.
    """
    carried = [f"carried_{v}" for v in values]
    live = saved(tree.select("node", "parent", *values, *[F.lit(0).cast("long").alias(c) for c in carried]), "live-nodes")
    rounds = []
    while not live.isEmpty():
        inner = saved(live.select(F.col("parent").alias("node")).where("node IS NOT NULL").distinct(), "inner-nodes")
        leaves = live.join(inner, "node", "left_anti")
        others = live.join(inner, "node", "left_semi")

        # Rake: what a parent gets from its leaves, and its only other child, if there is one.
        given = leaves.groupBy(F.col("parent").alias("node")).agg(*[F.sum(F.col(v) + F.col(c)).alias(f"given_{v}") for v, c in zip(values, carried, strict=True)])
        below = others.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.min("node").alias("child"))
        grown = [(F.col(v) + F.coalesce(f"given_{v}", F.lit(0))).alias(v) for v in values]
        others = others.join(given, "node", "left").join(below, "node", "left").select("node", "parent", *grown, *carried, "children", "child")

        # Compress: no two neighbours may go at once, so the coin must fall differently for the parent.
        goes = (F.col("children") == 1) & F.col("parent").isNotNull() & _coin(F.col("node"), len(rounds)) & ~_coin(F.col("parent"), len(rounds))
        others = saved(others.withColumn("goes", F.coalesce(goes, F.lit(False))), "raked-nodes")
        sums = [(F.col(v) + F.col(c)).alias(f"above_{v}") for v, c in zip(values, carried, strict=True)]
        bridged = others.where("goes").select(F.col("child").alias("node"), F.col("node").alias("bridged"), F.col("parent").alias("above"), *values, *sums)
        bridged = bridged.withColumnsRenamed({v: f"own_{v}" for v in values})
        moved = saved(others.where("NOT goes").drop("children", "child", "goes").join(bridged, "node", "left"), "moved-nodes")

        held = [(F.col(f"own_{v}") + F.col(c)).alias(v) for v, c in zip(values, carried, strict=True)]
        undo = moved.where("bridged IS NOT NULL").select(F.col("bridged").alias("node"), F.col("node").alias("child"), *held)
        rounds.append((leaves.select("node", *values), undo))
        more = [(F.col(c) + F.coalesce(f"above_{v}", F.lit(0))).alias(c) for v, c in zip(values, carried, strict=True)]
        live = moved.select("node", F.coalesce("above", "parent").alias("parent"), *values, *more)

    totals = tree.select("node", *values).limit(0)
    for leaves, undo in reversed(rounds):
        child = totals.withColumnsRenamed({"node": "child"} | {v: f"child_{v}" for v in values})
        expanded = undo.join(child, "child").select("node", *[(F.col(v) + F.col(f"child_{v}")).alias(v) for v in values])
        totals = saved(reduce(DataFrame.unionByName, [totals, expanded, leaves]), "subtree-totals")
    return totals
