"""Link documents whose sets of word sequences are nearly equal.

Two sets can only be that similar if, in any fixed order of all elements,
their first few elements (a sixth or so of the set) have one in common. That
holds for several orders at once. Elements are ordered by how many documents
hold them, so that phrases that many documents share come last and bring no
pairs together, and by their hash values, up and down. Only pairs that meet in
all three orders are compared.

Most documents are like no other, which a part of all elements tells early: of
the elements with small hashes too, most must be shared.

Large groups of near copies aren't compared pair by pair: each document is
first compared with the most typical one that it meets, and only documents
that are still apart are compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.components import connected
from tally.llm.decontamination import hash_from, words
from tally.llm.scratch import saved, sent_if_small

#: White space separates words.
SPACES = r"[\x20\x09-\x0D]+"


def _sets(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``shingles``, the sorted hashes of all runs of ``length`` words."""
    docs = docs.select("doc_id", words(F.col("text"), SPACES).alias("words"))
    runs = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - (length - 1), F.lit(0))),
        lambda word, i: hash_from(word, i, length),
    )
    short = F.size("words") < length
    whole = F.when(F.size("words") == 0, F.array().cast("array<long>")).otherwise(F.array(F.xxhash64(F.size("words"), "words")))
    docs = docs.select("doc_id", F.when(short, whole).otherwise(runs).alias("runs"))
    return docs.select("doc_id", F.sort_array(F.array_distinct("runs")).alias("shingles"))


def _similar(common: Column, one: Column, other: Column, percent: int) -> Column:
    return 100 * common >= percent * (one + other - common)


def _could_be_similar(sets: DataFrame) -> DataFrame:
    """The doc_ids in ``sets`` whose ``part`` holds at most ``spare`` elements of their own."""
    elements = sets.select("doc_id", F.explode("part").alias("element"))
    shared = elements.groupBy("element").count().where("count > 1").select("element")
    found = elements.join(shared, "element", "left_semi").groupBy("doc_id").count()
    needed = F.size("part") - F.col("spare")
    return sets.join(found, "doc_id", "left").where((needed <= 0) | (F.col("count") >= needed)).select("doc_id").distinct()


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are similar. Cheap tests of the first elements in both hash orders come before the full one."""
    sides = [sets.select(F.col("doc_id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("n", "lowest", "highest", "shingles")]) for s in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    both = both.where(F.arrays_overlap("lowest_a", "lowest_b") & F.arrays_overlap("highest_a", "highest_b"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both.where(_similar(common, F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``doc_id, n_shingles, component_id``.

    A document's set holds its different runs of ``length`` words, or all its
    words as one run if it has fewer. Documents are linked if their sets' common
    part is at least ``percent`` of their union; ``component_id`` is the
    smallest doc_id that links reach. A document without words has an empty set
    and no links. Rows without doc_id are left out; other columns are ignored.
    """
    n = F.size("shingles")
    spare = n - F.ceil(n * percent / 100).cast("int")
    sets = _sets(docs.where("doc_id IS NOT NULL"), length).select("doc_id", "shingles", n.alias("n"), spare.alias("spare"))
    # One and a half times as large a part of all elements as a set may have for itself.
    limit = int(-(2**63) + 1.5 * (1 - percent / 100) * 2**64) if percent > 34 else 2**63 - 1
    part = F.filter("shingles", lambda x: x < limit)
    digest = [F.xxhash64("shingles").alias("hash_a"), F.xxhash64(F.lit(1), "shingles").alias("hash_b")]
    all_sets = saved(sets.select("doc_id", "n", "spare", *digest, part.alias("part")), "shingles")

    # Equal sets are one class; its first document stands for all.
    filled = all_sets.where("n > 0")
    classes = saved(filled.groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("stands")), "classes")
    distinct = filled.join(classes.select(F.col("stands").alias("doc_id")), "doc_id", "left_semi")
    candidates = saved(_could_be_similar(distinct), "candidates")

    rest = _sets(docs.join(sent_if_small(candidates), "doc_id", "left_semi"), length)
    rest = rest.select("doc_id", "shingles", n.alias("n"), (spare + 1).alias("first"))
    ends = {"lowest": F.slice("shingles", 1, F.col("first")), "highest": F.slice("shingles", -F.col("first"), F.col("first"))}
    rest = saved(rest, "candidates-shingles").withColumns(ends)
    elements = rest.select("doc_id", "n", "first", F.explode("shingles").alias("element"))
    held = elements.groupBy("element").agg(F.count("*").alias("held")).where("held > 1")
    # Elements that only one document holds come first in its order; what is left of the first few is shared.
    shared = elements.join(held, "element").groupBy("doc_id", "n", "first").agg(
        F.sort_array(F.collect_set(F.struct("held", "element"))).alias("order")
    )
    common = F.size("order")
    left = F.col("first") - (F.col("n") - common)
    meetings = saved(
        shared.where(left > 0)
        .select("doc_id", "n", common.alias("common"), F.posexplode(F.slice("order.element", 1, left)).alias("place", "element"))
        .withColumn("ahead", F.col("common") - F.col("place"))
        .drop("place"),
        "meetings",
    )

    typical = meetings.groupBy("element").agg(F.max_by("doc_id", F.struct(F.col("common") / F.col("n"), -F.col("doc_id"))).alias("b"))
    pairs = meetings.join(typical, "element").select(F.col("doc_id").alias("a"), "b").where("a <> b").distinct()
    links = saved(_verified(pairs, rest, percent), "links-to-typical")
    joined = connected(links)

    # Only documents of different components that could still be similar meet again. Where two similar ones meet first,
    # all that they share lies ahead in both orders, so what is ahead must be enough for their sizes.
    apart = meetings.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    bounds = apart.groupBy("element").agg(
        F.min("component").alias("c_min"), F.max("component").alias("c_max"), F.min("n").alias("n_min"), F.max("ahead").alias("ahead_max")
    )
    possible = F.least("ahead", "ahead_max")
    apart = apart.join(bounds.where("c_min <> c_max"), "element").where(
        _similar(possible, F.col("n"), F.greatest("n_min", possible), percent)
    )
    sides = [apart.select("element", *[F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "component", "n", "ahead")]) for s in "ab"]
    pairs = (
        sides[0]
        .join(sides[1], "element")
        .where("doc_id_a < doc_id_b AND component_a <> component_b")
        .where(_similar(F.least("ahead_a", "ahead_b"), F.col("n_a"), F.col("n_b"), percent))
        .select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
        .distinct()
    )
    joined = connected(links.union(_verified(pairs, rest, percent)))

    standing = classes.join(joined.withColumnRenamed("id", "stands"), "stands", "left").select(
        "hash_a", "hash_b", F.coalesce("component", "stands").alias("component")
    )
    return all_sets.join(standing, ["hash_a", "hash_b"], "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    )
