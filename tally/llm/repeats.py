"""Remove passages that an earlier document holds too.

A passage is a run of ``length`` bytes. Like any window of text it can be
known by the smallest hash of the short strings in it, its print. Prints that
only one document has are dropped early; that leaves the text around shared
ones. All strings around one print are then sorted as suffixes, which brings
equal passages next to each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.scratch import Steps
from tally.llm.suffixes import sorted_suffixes

#: Bytes hashed for a print.
GRAM = 16
#: Windows that are worked on at once, so that long texts need no more memory than short ones.
PIECE = 1 << 17
#: Strings around one print that are sorted together; more are matched by Spark's own grouping.
WIDE = 20_000


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0xBF58476D1CE4E5B9) + b
    return x ^ (x >> np.uint64(31))


def _runs(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with the same print: print, hash of all bytes, first window, and one after the last."""
    parts = []
    for at in range(0, len(text) - length + 1, PIECE):
        piece = np.frombuffer(text[at : at + PIECE + length - 1], dtype=np.uint8)
        hashes, span = [_mixed(piece.astype(np.uint64) + np.uint64(1), np.uint64(0x9E3779B97F4A7C15))], 1
        while span * 2 <= length:
            hashes.append(_mixed(hashes[-1][:-span], hashes[-1][span:]))
            span *= 2
        n = len(piece) - length + 1
        lowest, width, wanted = hashes[GRAM.bit_length() - 1], 1, length - GRAM + 1
        while width * 2 <= wanted:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        lowest = np.minimum(lowest[:n], lowest[wanted - width :][:n])
        first = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
        # A string that repeats itself can hold one print for long; a run has no more windows than strings have bytes.
        if (np.diff(np.append(first, n)) > length).any():
            first = np.union1d(first, np.arange(0, n, length))
        stop = np.append(first[1:], n)
        # Two overlapping hashes cover a window, and a run's first and last window cover the run.
        ends = [_mixed(hashes[-1][i], hashes[-1][i + length - span]) for i in (first, stop - 1)]
        parts.append((lowest[first], _mixed(_mixed(*ends), (stop - first).astype(np.uint64)), first + at, stop + at))
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def _windows_seen_before(strings: list[bytes], owners: np.ndarray, wanted: list[int], length: int) -> list[list[int]]:
    """For each string, which of its windows a string of a smaller owner holds too."""
    string, place, same = sorted_suffixes(strings, wanted, length)
    group = np.flatnonzero(~same)
    least = np.repeat(np.minimum.reduceat(owners[string], group), np.diff(np.append(group, len(same))))
    seen: list[list[int]] = [[] for _ in strings]
    for s, p in zip(string[least < owners[string]], place[least < owners[string]], strict=True):
        seen[s].append(int(p))
    return seen


def without_repeats(docs: DataFrame, length: int = 50, wide: int = WIDE) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of each document (``doc_id, text``).

    Removes each UTF-8 byte of a run of ``length`` bytes (32 or more) that also
    occurs in a document with a smaller doc_id; ``kept`` holds the other bytes
    and ``n_spans`` counts the gaps. What counts is the text as given, not what
    is left of it, and repeats within one document stay. A null text is empty.
    Of rows that repeat a doc_id one counts, rows without doc_id are left out,
    and other columns are ignored.
    """
    spark, steps = docs.sparkSession, Steps()
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    sizes = steps.save(
        docs.select("doc_id", F.octet_length("text").alias("size"), F.xxhash64("text").alias("hash_a"), F.xxhash64(F.lit(1), "text").alias("hash_b")),
        "text-hashes",
    )
    # Whole texts are only sorted out by doc_id if one repeats.
    once = docs if sizes.groupBy("doc_id").count().where("count > 1").isEmpty() else docs.dropDuplicates(["doc_id"])
    # The first of equal texts stands for all of them; the others go as a whole.
    stands = sizes.groupBy("hash_a", "hash_b", "size").agg(F.min("doc_id").alias("stands"))
    copies = steps.save(
        sizes.join(stands, ["hash_a", "hash_b", "size"]).where((F.col("doc_id") > F.col("stands")) & (F.col("size") >= length)).select("doc_id"),
        "copies",
    )

    def runs(batches):
        for rows in batches:
            ids, found, held = [], [], 0
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                raw = text.encode()
                if len(raw) >= length:
                    found.append(_runs(raw, length))
                    ids.append(np.full(len(found[-1][0]), doc_id))
                    held += len(ids[-1])
                if held > 200_000:
                    yield _frame(ids, found)
                    ids, found, held = [], [], 0
            if found:
                yield _frame(ids, found)

    def _frame(ids, found):
        mark, whole, first, stop = (np.concatenate(c) for c in zip(*found, strict=True))
        return pd.DataFrame({"doc_id": np.concatenate(ids), "print": mark.view(np.int64), "whole": whole.view(np.int64), "first": first, "stop": stop})

    all_runs = docs.join(copies, "doc_id", "left_anti").mapInPandas(runs, "doc_id long, print long, whole long, first long, stop long")
    several = all_runs.groupBy("print").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    prints = steps.save(several.select("print"), "shared-prints")
    shared = steps.save(all_runs.join(prints, "print", "left_semi"), "shared-runs")
    steps.drop(spark, "shared-prints")

    # A run whose bytes an earlier document holds as a whole goes; only the first holder's text must be looked into.
    holders = steps.save(
        shared.groupBy("print", "whole").agg(F.min(F.struct("doc_id", "first", "stop")).alias("holder")).select("print", "whole", "holder.*"),
        "first-holders",
    )
    # Only the first holder's own runs still need to be known by their bytes.
    own = F.col("doc_id") == F.col("holder")
    judged = steps.save(
        shared.join(holders.select("print", "whole", F.col("doc_id").alias("holder")), ["print", "whole"]).select(
            "doc_id", "first", "stop", *[F.when(own, F.col(c)).alias(c) for c in ("print", "whole")]
        ),
        "judged-runs",
    )
    steps.drop(spark, "shared-runs")

    around = holders.groupBy("print").agg(F.count("*").alias("strings")).where("strings > 1")
    looked_into = holders.join(around, "print")
    fields = ["print", "whole", "strings", "first", "stop"]
    places = looked_into.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("places"))
    places = places.select("doc_id", *[F.col(f"places.{field}").alias(field) for field in fields])

    def cut(batches):
        for rows in batches:
            for at in range(0, len(rows), 100):
                some = rows.iloc[at : at + 100]
                out = pd.DataFrame({field: np.concatenate(some[field].to_list()) for field in fields})
                texts = zip(map(str.encode, some["text"]), some["first"], some["stop"], strict=True)
                out["string"] = [raw[a : b + length - 1] for raw, first, stop in texts for a, b in zip(first, stop, strict=True)]
                out["doc_id"] = np.repeat(some["doc_id"].to_numpy(), some["first"].map(len))
                yield out.assign(wanted=out["stop"] - out["first"]).drop(columns=["first", "stop"])

    kinds = "print long, whole long, strings long, string binary, doc_id long, wanted int"
    strings = steps.save(once.join(places, "doc_id").mapInPandas(cut, kinds), "strings")
    steps.drop(spark, "first-holders")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        seen = _windows_seen_before(rows["string"].tolist(), rows["doc_id"].to_numpy(), rows["wanted"].tolist(), length)
        # Strings around different prints differ in every window, so they can be sorted together.
        return rows[["print", "whole"]].assign(seen=seen)

    groups = strings.count() // 5000 + 1
    narrow = (
        strings.where(F.col("strings") <= wide)
        .groupBy(F.pmod(F.xxhash64("print"), F.lit(groups)).alias("group"))
        .applyInPandas(compare, "print long, whole long, seen array<int>")
    )
    window = F.explode(F.sequence(F.lit(0), F.col("wanted") - 1)).alias("place")
    windows = strings.where(F.col("strings") > wide).select("print", "whole", "doc_id", "string", window)
    windows = windows.withColumn("window", F.substring("string", F.col("place") + 1, F.lit(length))).drop("string")
    least = windows.groupBy("window").agg(F.min("doc_id").alias("least"))
    broad = windows.join(least, "window").where("least < doc_id").groupBy("print", "whole").agg(F.collect_list("place").alias("seen"))

    in_holder = steps.save(narrow.union(broad).where(F.size("seen") > 0), "seen-in-holders")
    steps.drop(spark, "strings")
    whole = judged.where("print IS NULL").select("doc_id", "first", "stop")
    parts = (
        judged.where("print IS NOT NULL")
        .join(in_holder, ["print", "whole"])
        .select("doc_id", "first", F.explode("seen").alias("place"))
        .selectExpr("doc_id", "first + place AS first", "first + place + 1 AS stop")
    )
    spans = whole.union(parts).groupBy("doc_id").agg(*[F.collect_list(c).alias(c) for c in ("first", "stop")])
    spans = spans.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True)
    # Saved first, so that the files of the steps before can go while whole texts are shuffled.
    spans = steps.save(spans, "spans")
    steps.drop(spark, "judged-runs", "seen-in-holders", "copies", "text-hashes")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def kept(text: pd.Series, first: pd.Series, stop: pd.Series, copy: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_cut_out(t.encode(), a, b, c, length) for t, a, b, c in zip(text, first, stop, copy, strict=True)],
            columns=["n_bytes", "n_removed", "n_spans", "kept"],
        )

    joined = once.join(spans, "doc_id", "left")
    cut_docs = joined.select("doc_id", kept("text", "first", "stop", F.coalesce("copy", F.lit(False))).alias("cut"))
    return cut_docs.select("doc_id", "cut.*")


def _cut_out(raw: bytes, first, stop, copy: bool, length: int) -> tuple[int, int, int, bytes]:
    """Sizes and the rest of ``raw`` without the windows from each ``first`` to before ``stop``."""
    if copy:
        return len(raw), len(raw), 1, b""
    if first is None:
        return len(raw), 0, 0, raw
    change = np.zeros(len(raw) + 1, dtype=np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, np.asarray(stop) + length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return len(raw), int(gone.sum()), spans, np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
