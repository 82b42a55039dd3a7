"""Find benchmark passages in training documents by winnowed fingerprints.

Every text is cut into words. The fingerprint of a window of words is the
smallest hash among the short word sequences inside it, so equal windows have
equal fingerprints wherever they stand, and neighbouring windows mostly share
theirs. Where a document has a fingerprint of a benchmark item, its windows
there are compared with the items' windows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.scratch import saved

#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column, separators: str = SEPARATORS) -> Column:
    """The words of a text, with A-Z (and no other letter) lower-cased."""
    text = F.coalesce(text, F.lit(""))
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )
    return F.array_remove(F.split(lowered, separators), "")


def _each_start(column: str, length: int) -> Column:
    """The elements of ``column`` at which a run of ``length`` words starts."""
    return F.slice(column, 1, F.greatest(F.size("words") - (length - 1), F.lit(0)))


def hash_from(word: Column, i: Column, length: int, *seed: Column) -> Column:
    """Hash of ``length`` words from position ``i``, where ``word`` stands."""
    return F.xxhash64(*seed, word, *[F.get("words", i + j) for j in range(1, length)])


def _with_fingerprints(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Add ``prints_<length>``: each window's smallest hash of ``gram`` words."""
    k, grams = min(gram, length), f"grams_{length}"
    texts = texts.withColumn(grams, F.transform(_each_start("words", k), lambda word, i: hash_from(word, i, k)))
    if length == k:
        return texts.withColumnRenamed(grams, f"prints_{length}")
    lowest = F.transform(
        _each_start(grams, length),
        lambda first, i: F.least(first, *[F.get(grams, i + j) for j in range(1, length - k + 1)]),
    )
    return texts.withColumn(f"prints_{length}", lowest)


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """Add ``runs_<length>``: fingerprints with the neighbouring windows that share them (first, and one after the last)."""
    prints, starts = f"prints_{length}", f"starts_{length}"
    begins = F.transform(
        prints, lambda own, i: F.when(own.eqNullSafe(F.get(prints, i - 1)), F.lit(None)).otherwise(i)
    )
    return texts.withColumn(starts, F.array_compact(begins)).withColumn(
        f"runs_{length}",
        F.transform(
            starts,
            lambda start, j: F.struct(
                F.get(prints, start).alias("print"),
                start.alias("first"),
                F.coalesce(F.get(starts, j + 1), F.size(prints)).alias("stop"),
                F.lit(length).alias("length"),
            ),
        ),
    )


def _windows(length: int) -> Column:
    """Each window's place (first word and the word after it) and a 128-bit hash of its words."""
    return F.transform(
        _each_start("words", length),
        lambda word, i: F.struct(
            i.alias("start"),
            (i + length).alias("end"),
            hash_from(word, i, length, F.lit(length)).alias("hash_a"),
            hash_from(word, i, length, F.lit(-length)).alias("hash_b"),
        ),
    )


def contaminated_words(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 4, broadcast_prints: int = 2_000_000
) -> DataFrame:
    """Per document, how many words lie in passages that a benchmark item holds too.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. A passage is ``window`` consecutive
    words of an item; an item with fewer words is one passage. Every shared
    passage is found. ``gram`` is the length of the hashed word sequences. Up
    to ``broadcast_prints`` fingerprints of items (16 bytes each) are sent to
    all tasks, and documents are searched where they lie; with more, the
    documents' passages are shuffled by fingerprint.

    Returns ``doc_id, n_words, n_hit`` and ``items``, the sorted ids of the
    items found. A null or empty text has no words. Rows that repeat a doc_id
    count as one document with the words of the longest; rows without doc_id
    are left out. An item without item_id marks words but isn't listed.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = saved(items.withColumn("length", F.least(F.size("words"), F.lit(window))), "benchmark-words")
    # At most `window` different lengths; all but one stand for items shorter than a window.
    lengths = sorted(r.length for r in items.select("length").distinct().collect()) or [window]
    item_prints, item_windows = [], []
    for length in lengths:
        own = items.where(F.col("length") == length)
        prints = _with_fingerprints(own, length, gram)
        item_prints.append(prints.select(F.explode(f"prints_{length}").alias("print")))
        item_windows.append(own.select("item_id", F.inline(_windows(length))).drop("start", "end"))
    item_prints = saved(reduce(DataFrame.union, item_prints).distinct(), "benchmark-prints")
    item_windows = reduce(DataFrame.union, item_windows).distinct()

    runs = docs.withColumn("words", words(F.col("text")))
    for length in lengths:
        runs = _runs(_with_fingerprints(runs, length, gram), length)
    runs = runs.select("doc_id", "words", F.inline(F.concat(*[f"runs_{length}" for length in lengths])))
    passage = F.slice("words", F.col("first") + 1, F.col("stop") - F.col("first") + F.col("length") - 1)
    passages = ["doc_id", "first", "length", passage.alias("words")]
    if item_prints.count() <= broadcast_prints:
        shared = runs.join(F.broadcast(item_prints), "print").select(*passages)
    else:
        shared = runs.select("print", *passages).join(item_prints, "print")
    windows = F.when(F.col("length") == lengths[0], _windows(lengths[0]))
    for length in lengths[1:]:
        windows = windows.when(F.col("length") == length, _windows(length))
    hits = (
        shared.select("doc_id", "first", F.inline(windows))
        .join(item_windows, ["hash_a", "hash_b"])
        .select("doc_id", "item_id", *[(F.col("first") + F.col(c)).alias(c) for c in ("start", "end")])
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("items"),
        )
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda seen, span: F.struct(
            (seen["words"] + F.greatest(span["end"] - F.greatest(span["start"], seen["upto"]), F.lit(0))).alias("words"),
            F.greatest(span["end"], seen["upto"]).alias("upto"),
        ),
        lambda seen: seen["words"].cast("long"),
    )
    none = F.array().cast(f"array<{benchmark.schema['item_id'].dataType.simpleString()}>")
    counted = docs.groupBy("doc_id").agg(F.max(F.size(words(F.col("text"))).cast("long")).alias("n_words"))
    return counted.join(hits.select("doc_id", covered.alias("n_hit"), "items"), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items")
    )
