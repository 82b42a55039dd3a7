"""Documents as files of token ids, for training jobs to read.

Ids are ranked by how often the corpus uses them, so that frequent ones become
small numbers. A rank takes one to four bytes. How many is told by two bits
that lie apart from it, four ranks to a control byte, so that a table of all
control bytes decodes a whole document at once.

A folder of token files holds two Parquet tables: ``ranks`` (``rank, id``) and
``documents``, in ascending order of ``doc_id`` over its files, with the number
of the ``file``, the tokens before the document in it (``start``), ``n_tokens``,
``controls`` and ``ranks``.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm.scratch import saved, sent_if_small, setting

#: Bytes of four ranks, by their control byte.
SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

#: Characters of texts encoded at once, and of different words whose ids a worker remembers.
PIECE, REMEMBERED = 1 << 21, 1 << 23

#: Words given to the tokenizer at once; its answer takes far more memory than their ids.
AT_ONCE = 5000

# Kinds of characters. From _OTHER on they are visible; from _QUOTE on it is also sure what they are.
_BLANK, _SPACE, _BREAK, _OTHER, _QUOTE, _LETTER, _NUMBER, _SIGN = range(8)

# Where a character of the first kind comes before one of the second, a new token starts.
_STARTS = np.zeros((8, 8), dtype=bool)
_STARTS[_QUOTE:, _BREAK] = True
_STARTS[_LETTER, [_QUOTE, _NUMBER, _SIGN]] = True
_STARTS[_NUMBER, [_QUOTE, _LETTER, _SIGN]] = True
_STARTS[_SIGN, [_LETTER, _NUMBER]] = True

#: Texts or ids that Spark and a Python worker hand each other at once, in bytes.
_BATCH = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))

_DOCUMENTS = "doc_id long, file int, start long, n_tokens long, controls binary, ranks binary"


def packed(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data of numbers below 2**32."""
    more = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.append(more, np.zeros(-len(more) % 4, dtype=np.uint8)).reshape(-1, 4)
    controls = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    used = np.arange(4) <= more[:, None]
    return controls.tobytes(), numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpacked(controls: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that :func:`packed` made these bytes from."""
    sizes = SIZES[np.frombuffer(controls, dtype=np.uint8)].reshape(-1)[:n]
    numbers = np.zeros((n, 4), dtype=np.uint8)
    numbers[np.arange(4) < sizes[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return numbers.view("<u4").reshape(-1)


def _kinds(tokenizer_file: str) -> np.ndarray:
    """The kind of every character.

    Letters, numbers and signs are told apart only if the tokenizer does so too, and
    only those that all Unicode versions since 3.2 agree on.
    """
    kinds = np.full(0x110000, _OTHER, dtype=np.uint8)
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    splits = settings.get("pre_tokenizer") or {}
    by_kind = splits.get("type") == "ByteLevel" and splits.get("use_regex", True) and not splits.get("add_prefix_space")
    if by_kind and not settings.get("normalizer") and all(token["special"] for token in settings.get("added_tokens", [])):
        named = {"L": _LETTER, "N": _NUMBER, "P": _SIGN, "S": _SIGN}
        for code in range(0x10000):
            category = unicodedata.category(chr(code))
            if category == unicodedata.ucd_3_2_0.category(chr(code)):
                kinds[code] = named.get(category[0], _OTHER)
        kinds[ord("'")] = _QUOTE  # It may start a token like 's.
    kinds[[code for code in range(0x10000) if chr(code).isspace()]] = _BLANK
    kinds[ord(" ")] = _SPACE
    kinds[[ord(c) for c in "\t\n\r"]] = _BREAK
    return kinds


@lru_cache(maxsize=1)
def _words_known(tokenizer_file: str) -> tuple[Tokenizer, np.ndarray, list[int], dict[str, bytes]]:
    """The tokenizer, its kinds of characters, and ids of words that a worker process has met; they serve all its tasks.

    The list holds one number, the characters of all these words.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives every core a task of its own.
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True  # A text that spells a special token is still text.
    return tokenizer, _kinds(tokenizer_file), [0], {}


def _words(texts: list[str], kinds: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All texts cut into words whose tokens don't depend on their neighbours, and how many words lie before each text's end."""
    text = "".join(texts)
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    kind = kinds[codes]
    starts = np.zeros(len(codes) + 1, dtype=bool)
    starts[1:-1] = _STARTS.reshape(-1)[kind[:-1] * 8 + kind[1:]]
    first, middle, last = kind[:-2], kind[1:-1], kind[2:]
    # A single space belongs to the word after it, a single line break to none.
    starts[1:-2] |= (first >= _OTHER) & (middle == _SPACE) & (last >= _OTHER)
    starts[2:-1] |= (first >= _QUOTE) & (middle == _BREAK) & (last >= _QUOTE)
    ends = np.cumsum([len(t) for t in texts])
    starts[0] = starts[ends] = True
    at = np.flatnonzero(starts)
    data = text.encode()
    places = at
    if len(data) > len(codes):
        sizes = 1 + (codes > 0x7F).astype(np.uint8) + (codes > 0x7FF) + (codes > 0xFFFF)
        places = np.append(0, np.cumsum(np.add.reduceat(sizes, at[:-1], dtype=np.int64)))
    words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data))
    return words.dictionary_encode(), np.searchsorted(at, ends)


def encoded_texts(texts: list[str], tokenizer_file: str) -> list[np.ndarray]:
    """The ids of each text. Each different word is encoded once, and its ids are copied to all its places."""
    tokenizer, kinds, length, known = _words_known(tokenizer_file)
    found, ends = _words(texts, kinds)
    words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
    ids = list(map(known.get, words))
    new = [at for at, i in enumerate(ids) if i is None]
    for some in batched(new, AT_ONCE):
        for at, e in zip(some, tokenizer.encode_batch_fast([words[at] for at in some], add_special_tokens=False), strict=True):
            ids[at] = array("I", e.ids).tobytes()
    if length[0] < REMEMBERED:
        # Frequent words come early, so later ones need no place.
        known.update((words[at], ids[at]) for at in new)
        length[0] += sum(len(words[at]) for at in new)
    flat = np.frombuffer(b"".join(ids), dtype=np.uint32)
    sizes = np.array([len(i) for i in ids], dtype=np.int64) // 4
    word = found.indices.to_numpy()
    first, sizes = (np.cumsum(sizes) - sizes)[word], sizes[word]
    stops = np.cumsum(sizes)
    every = flat[np.arange(sizes.sum()) + np.repeat(first - stops + sizes, sizes)]
    return np.split(every, np.append(0, stops)[ends[:-1]])


def _encoded(docs: DataFrame, tokenizer_file: str, end_id: int, kind: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` of each document, the ids as numbers of type ``kind``."""

    def encode(batches):
        for rows in batches:
            # Only one piece's texts are Python strings at a time.
            piece = np.cumsum(pc.utf8_length(rows["text"]).to_numpy(), dtype=np.int64) // PIECE
            starts = np.unique(piece, return_index=True)[1].tolist()
            for start, end in pairwise([*starts, rows.num_rows]):
                some = rows.slice(start, end - start)
                ids = [np.append(i, end_id).astype(kind) for i in encoded_texts(some["text"].to_pylist(), tokenizer_file)]
                columns = [some["doc_id"], pa.array(map(len, ids), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def _slices(batches, rows: int = 500):
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows].copy()


def _uses(encoded: DataFrame, kind: str) -> DataFrame:
    """``id, n``: how often each id is used."""

    def count(batches):
        total = np.zeros(0, dtype=np.int64)
        for rows in batches:
            found = np.bincount(np.frombuffer(b"".join(rows["ids"]), dtype=kind), minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pd.DataFrame({"id": ids, "n": total[ids]})

    return encoded.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, file_bytes: int = 128 << 20) -> None:
    """Encode ``docs`` (``doc_id, text``) and write them as token files to the new folder ``path``.

    ``tokenizer_file`` is a JSON file of the tokenizers library that every
    executor can read. It must hold byte pairs that are found within words, where a
    word takes the space before it along. ``end_id`` follows each document. A null or empty text
    has no other token. Each row is a document of its own, also if it repeats a
    doc_id; then the shorter one comes first. Rows without doc_id come before
    all others, and other columns are ignored. A file holds about
    ``file_bytes`` bytes, or one document if that is longer.
    """
    spark = docs.sparkSession
    largest = max(_words_known(tokenizer_file)[0].get_vocab_size() - 1, end_id)
    kind = "<u2" if largest < 1 << 16 else "<u4"
    with setting(spark, *_BATCH):
        encoded = saved(_encoded(docs, tokenizer_file, end_id, kind), "token-ids")
        # At most as many rows as the tokenizer has ids.
        uses = _uses(encoded, kind).orderBy(F.desc("n"), "id").collect()
    ids = np.array([row["id"] for row in uses], dtype=np.int64)
    ranks = pd.DataFrame({"rank": np.arange(len(ids)), "id": ids})
    spark.createDataFrame(ranks, "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(ids.max(initial=0) + 1, dtype=np.uint32)
    rank_of[ids] = np.arange(len(ids))
    size = sum(row["n"] * (1.25 + (rank > 0xFF) + (rank > 0xFFFF)) for rank, row in enumerate(uses))

    def pack(batches):
        start = 0
        for rows in _slices(batches):
            counts = rows["n_tokens"]
            rows["start"] = start + counts.cumsum() - counts
            start += int(counts.sum())
            both = [packed(rank_of[np.frombuffer(raw, dtype=kind)]) for raw in rows.pop("ids")]
            yield rows.assign(doc_id=rows["doc_id"].astype("Int64"), controls=[c for c, _ in both], ranks=[d for _, d in both])

    in_order = encoded.repartitionByRange(int(size // file_bytes) + 1, "doc_id", "n_tokens")
    in_order = in_order.sortWithinPartitions("doc_id", "n_tokens", "ids").withColumn("file", F.spark_partition_id())
    with setting(spark, *_BATCH):
        in_order.mapInPandas(pack, _DOCUMENTS).write.parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each document in the token files at ``path``.

    ``start`` counts the tokens of all documents before it, and ``ids`` holds
    its tokens as little-endian 32-bit numbers.
    """
    ranks = spark.read.parquet(f"{path}/ranks").toPandas()
    id_of = ranks.sort_values("rank")["id"].to_numpy(dtype="<u4")

    def unpack(batches):
        for rows in _slices(batches):
            columns = zip(rows.pop("controls"), rows.pop("ranks"), rows["n_tokens"], strict=True)
            ids = [id_of[unpacked(controls, data, n)].tobytes() for controls, data, n in columns]
            yield rows.assign(doc_id=rows["doc_id"].astype("Int64"), ids=ids)

    documents = spark.read.schema(_DOCUMENTS).parquet(f"{path}/documents")
    files = documents.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before")), "tokens-before")
    decoded = documents.mapInPandas(unpack, "doc_id long, file int, start long, n_tokens long, ids binary")
    joined = decoded.join(sent_if_small(before), "file")
    return joined.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
