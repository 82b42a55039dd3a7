"""Token files give back exactly what the tokenizer made of each text, in order."""

from __future__ import annotations

import json
import os
import random
import zlib
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tally.llm import token_files
from tally.llm.jobs import document_tokens
from tally.llm.token_files import encoded_texts, packed, read_token_files, unpacked, write_token_files
from tally.sources.tables import read_table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


PLAIN = Tokenizer.from_file(TOKENIZER)
PLAIN.encode_special_tokens = True


def _ids(text):
    return [*PLAIN.encode(text or "", add_special_tokens=False).ids, 0]


def test_numbers_of_all_sizes():
    edges = [0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1]
    for n in range(len(edges) + 1):
        controls, data = packed(np.array(edges[:n], dtype=np.uint32))
        assert len(controls) == -(-n // 4)
        assert unpacked(controls, data, n).tolist() == edges[:n]
    assert len(packed(np.array(edges, dtype=np.uint32))[1]) == 3 * 1 + 2 * 2 + 2 * 3 + 2 * 4


def test_a_word_is_encoded_once_whatever_signs_follow_it():
    token_files._words_known.cache_clear()
    encoded_texts(["so word, word. word! word\nword"], TOKENIZER)
    assert sorted(token_files._words_known(TOKENIZER)[-1]) == ["\n", " word", "!", ",", ".", "so", "word"]


def test_new_words_are_encoded_a_few_at_a_time(monkeypatch):
    tokenizer, *others = token_files._words_known(TOKENIZER)
    given = []

    class Watched:
        def encode_batch_fast(self, words, **options):
            given.append(len(words))
            return tokenizer.encode_batch_fast(words, **options)

    monkeypatch.setattr(token_files, "_words_known", lambda file: (Watched(), *others))
    text = " ".join(f"{a}{b}{c}q" for a in ascii_lowercase for b in ascii_lowercase for c in ascii_lowercase)
    assert [*encoded_texts([text], TOKENIZER)[0].tolist(), 0] == _ids(text)
    assert sum(given) > 17_000 and max(given) <= 5000


def test_long_texts_reach_workers_in_small_batches(spark, scratch, monkeypatch):
    def sizes(docs, *_):
        def measure(batches):
            for rows in batches:
                size = pa.array([rows.nbytes] * len(rows), pa.int64())
                yield pa.RecordBatch.from_arrays([rows["doc_id"], size, rows["text"].cast(pa.binary())], ["doc_id", "n_tokens", "ids"])

        return docs.mapInArrow(measure, "doc_id long, n_tokens long, ids binary")

    monkeypatch.setattr(token_files, "_encoded", sizes)
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    docs = spark.range(24).selectExpr("id AS doc_id", "repeat('x', 1000000) AS text").coalesce(1)
    write_token_files(docs, f"{scratch}/batches", TOKENIZER)
    written = spark.read.parquet(f"{scratch}/batches/documents")
    assert written.count() == 24
    assert written.agg({"n_tokens": "max"}).first()[0] < 8_000_000
    assert spark.conf.get(name) == before


def _odd_texts():
    # Characters thrown together for the test.
    parts = [*"ab12 .,!-'\n\t\r_\x85\x1c\u3000é中½٣😀\u0301\u200b", "'s", "'ll", "  ", " \n", "\n\n", ". "]
    draw = random.Random(5)
    return ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)]


def test_any_mix_of_characters():
    texts = _odd_texts()
    assert [[*ids.tolist(), 0] for ids in encoded_texts(texts, TOKENIZER)] == [_ids(text) for text in texts]


def test_tokenizer_that_joins_signs_and_letters(scratch):
    with open(TOKENIZER, encoding="utf-8") as file:
        settings = json.load(file)
    joins = {"type": "Split", "pattern": {"Regex": r" ?[^\s]+|\s+(?!\S)|\s+"}, "behavior": "Isolated", "invert": False}
    settings["pre_tokenizer"] = {"type": "Sequence", "pretokenizers": [joins, {**settings["pre_tokenizer"], "use_regex": False}]}
    with open(f"{scratch}/joins.json", "w", encoding="utf-8") as file:
        json.dump(settings, file)
    other = Tokenizer.from_file(f"{scratch}/joins.json")
    texts = _odd_texts()
    expected = [other.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoded_texts(texts, f"{scratch}/joins.json")] == expected


def test_texts_come_back_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "PIECE", 1000)
    monkeypatch.setattr(token_files, "REMEMBERED", 100)
    # Texts made up for the test; one spells a special token.
    texts = {
        5: "plain words, don't  split\n\n here \t x", 3: None, 4: "", 9: "<|endoftext|> is text", 1: "中文" * 3000,
        2: " leading and trailing ", 8: "\x1c odd\x85 spaces  a", 7: "ab " * 5000, 6: "q" * 5000,
    }
    rows = [(i, text, i, "x") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, ids string").repartition(3)
    write_token_files(docs, f"{scratch}/tokens", TOKENIZER, file_bytes=2000)
    found = sorted(read_token_files(spark, f"{scratch}/tokens").collect())
    start = 0
    for row, doc_id in zip(found, sorted(texts), strict=True):
        ids = _ids(texts[doc_id])
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        start += len(ids)
    assert len(os.listdir(f"{scratch}/tokens/documents")) > 4


def test_missing_and_repeated_ids(spark, scratch):
    rows = [(None, "a b"), (1, "c"), (1, "c d"), (1, "c"), (None, None)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/repeated", TOKENIZER)
    found = sorted(read_token_files(spark, f"{scratch}/repeated").collect(), key=lambda row: row.start)
    assert [(row.doc_id, row.start, row.n_tokens) for row in found] == [(None, 0, 1), (None, 1, 3), (1, 4, 2), (1, 6, 2), (1, 8, 3)]


def test_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", TOKENIZER)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_stored_documents(spark, odd_tables):
    expected, start = [], 0
    for row in read_table(spark, odd_tables, "documents").orderBy("doc_id").collect():
        ids = np.array(_ids(row.text), dtype="<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = document_tokens(spark, odd_tables)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, found.collect())) == expected
