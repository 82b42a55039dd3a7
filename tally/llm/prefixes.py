"""The tree of all starts of conversations, to see what could be computed once.

Conversations that begin with the same turns share a path from the root. Each
start is known by a digest of its turns, so texts are read once and never moved.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.scratch import saved
from tally.llm.trees import subtree_totals

#: Turn numbers of a conversation that are summed up together, so that no task has a whole long one.
TURNS = 1000
#: Neighbouring conv_ids that are listed together.
IDS = 10_000

_DIGEST = ["digest_a", "digest_b"]


def _so_far(turns: DataFrame, how, column: str, add) -> DataFrame:
    """``turns`` with ``column`` replaced by its aggregate over the conversation up to each turn.

    ``how`` aggregates a column, and ``add`` joins two such results.
    """
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "said_a", "said_b", "depth")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(how(column).alias("all"))
    blocks = blocks.select("conv_id", "block", F.coalesce(how("all").over(earlier), F.lit(0)).alias("before"))
    within = how(column).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    return turns.withColumn(column, within).join(blocks, ["conv_id", "block"]).withColumn(column, add(F.col(column), F.col("before"))).drop("before")


def _starts(turns: DataFrame) -> DataFrame:
    """For each turn, its conversation's start up to it: ``conv_id, depth``, a digest, that of the start before, and ``words``."""
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    words = F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        # Turns without a number come first.
        F.coalesce(F.expr(f"turn div {TURNS}"), F.lit(-(1 << 62))).alias("block"),
        F.xxhash64(*said).alias("said_a"),
        F.xxhash64(F.lit(1), *said).alias("said_b"),
        words.alias("words"),
        F.lit(1).cast("long").alias("depth"),
    )
    numbered = _so_far(saved(turns, "turns"), F.sum, "depth", Column.__add__)
    # A start is the set of its turns with their places.
    for lane in ("a", "b"):
        numbered = numbered.withColumn(f"own_{lane}", F.xxhash64("depth", f"said_{lane}"))
        numbered = numbered.withColumn(f"digest_{lane}", F.col(f"own_{lane}"))
    numbered = saved(numbered, "numbered-turns")
    for digest in _DIGEST:
        numbered = _so_far(numbered, F.bit_xor, digest, Column.bitwiseXOR)
    before = [F.col(f"digest_{lane}").bitwiseXOR(F.col(f"own_{lane}")).alias(f"before_{lane}") for lane in ("a", "b")]
    return saved(numbered.select("conv_id", "depth", *_DIGEST, *before, "words"), "starts")


def _listed(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the ids of all conversations that end at each node, in order.

    A hash has to read its input in order. Blocks of ids are written out side by
    side, so that one task only reads the blocks of a node, one after another.
    """
    block = F.floor(F.col("conv_id") / F.lit(IDS)).alias("block")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = ends.groupBy("node", block).agg(F.min("conv_id").alias("first"), ids.alias("ids"))

    def digest(batches):
        node, state = None, None
        for rows in batches:
            found = []
            for key, ids in zip(zip(rows["conv_id"], rows["depth"], strict=True), rows["ids"], strict=True):
                if key == node:
                    state.update(b",")
                else:
                    if node is not None:
                        found.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(found, columns=["conv_id", "depth", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])

    in_order = blocks.repartition("node").sortWithinPartitions("node", "first").select("node.conv_id", "node.depth", "ids")
    digests = in_order.mapInPandas(digest, "conv_id long, depth long, ends_sha256 string")
    return digests.select(F.struct("conv_id", "depth").alias("node"), "ends_sha256")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all different starts of conversations, one row for each.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``conversations`` may list every ``conv_id``, to count those without turns
    too. Turns are taken in order of ``turn``, null first; of rows that repeat a
    turn number, each is a turn. A null role or text is empty, and rows without
    conv_id are left out.

    A node stands for the first ``depth`` turns, and its members are the
    conversations that start with them. Returns ``conv_id`` (smallest member),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree),
    ``saved_tokens`` (words that need not be read again if each start is read
    once, over its subtree) and ``ends_sha256`` (of the ids of the members that
    end there, ascending and joined by commas). Subtrees include their top.
    Without conversations there are no nodes.
    """
    starts = _starts(turns)
    everyone = starts.select("conv_id")
    if conversations is not None:
        everyone = everyone.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    everyone = saved(everyone.distinct(), "conversation-ids")

    nodes = starts.groupBy("depth", *_DIGEST).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
        F.min("before_a").alias("before_a"), F.min("before_b").alias("before_b"),
    )
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("long")
    root = root.select(zero.alias("depth"), *[zero.alias(d) for d in _DIGEST], "conv_id", "n_convs", zero.alias("words"))
    nodes = nodes.unionByName(root, allowMissingColumns=True).withColumn("node", F.struct("conv_id", "depth"))
    nodes = saved(nodes, "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("digest_a").alias("before_a"), F.col("digest_b").alias("before_b"), F.col("node").alias("parent"))
    tree = nodes.join(above, ["depth", "before_a", "before_b"], "left")
    children = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = tree.join(children, "node", "left").select(
        "node", "parent", "n_convs", *_DIGEST,
        F.coalesce("n_children", zero).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    tree = saved(tree, "tree")
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])

    last = starts.groupBy("conv_id").agg(F.max(F.struct("depth", *_DIGEST)).alias("last"))
    last = everyone.join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"last.{c}", zero).alias(c) for c in ("depth", *_DIGEST)])
    places = tree.select("node", F.col("node.depth").alias("depth"), *_DIGEST)
    ends = _listed(last.join(places, ["depth", *_DIGEST]).select("node", "conv_id"))
    joined = tree.drop("n_leaves", "saved_tokens").join(totals, "node").join(ends, "node", "left")
    return joined.select(
        "node.conv_id",
        "node.depth",
        F.col("parent.conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
