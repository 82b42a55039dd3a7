"""The corpus operators applied to stored tables.

Each job takes the session and the folder of the tables, works on every row,
and returns the operator's result with long texts reduced to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.decontamination import contaminated_words
from tally.llm.languages import predicted_languages, train_languages
from tally.llm.mixing import sampled_mixture, tempered, token_shares, topic_of
from tally.llm.neighbours import highest_products
from tally.llm.quality import rated_documents
from tally.llm.repeats import without_repeats
from tally.llm.scratch import saved
from tally.llm.sharding import shuffled_shards
from tally.llm.similarity import similar_documents
from tally.llm.token_files import read_token_files, write_token_files
from tally.llm.urls import judged_urls
from tally.llm.whitening import whitened
from tally.sources.tables import read_table
from tally.workspace import new_run_dir


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that lie in passages of ten words of a benchmark item."""
    found = contaminated_words(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window=10
    )
    ids = F.sort_array(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 40 shards by a uniform shuffle; row counts differ by one at most."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"),
    )
    return shuffled_shards(docs, shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mixed(docs: DataFrame) -> DataFrame:
    """Sample ``docs`` towards a flatter mixture of sources and languages.

    Shares of tokens (words) by source and language are drawn towards each
    other; topics keep theirs. 85 % of all tokens are sampled. Adds ``topic``, ``n_tokens``, ``probability`` and
    ``sampled``.
    """
    docs = _measured(docs)
    return _towards_targets(docs, saved(docs.select(*SIZE_COLUMNS), "document-sizes"))


SIZE_COLUMNS = ["doc_id", "source", "lang", "topic", "n_tokens"]


def _measured(docs: DataFrame) -> DataFrame:
    words = F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")).cast("long")
    return docs.withColumns({"topic": topic_of(F.col("text")), "n_tokens": words})


def _towards_targets(docs: DataFrame, measured: DataFrame) -> DataFrame:
    power = {"source": 0.9, "lang": 0.9, "topic": 1.0}
    targets = {column: tempered(token_shares(measured, column), p) for column, p in power.items()}
    return sampled_mixture(docs, targets, measured=measured, tokens_kept=0.85)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its probability in the target mixture and whether it was sampled."""
    # Texts are read once, to measure them.
    sizes = saved(_measured(read_table(spark, tables_dir, "documents")).select(*SIZE_COLUMNS), "document-sizes")
    return _towards_targets(sizes, sizes).select(*SIZE_COLUMNS, "probability", "sampled")


#: Hosts and the start of their paths, with what to do with their pages; the longest that fits decides.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page, whether its address allows or blocks it, by ``URL_RULES`` and else by its words."""
    return judged_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its predicted language; a quarter of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    models = train_languages(docs.where("NOT held_out"))
    return predicted_languages(docs.select("doc_id", "text", "held_out"), models).drop("text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product, in steps of 1/256."""
    return highest_products(_whole_vectors(spark, tables_dir), F.col("vec_id") % 50 == 0, k=5)


def _whole_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vec_id, vector``: the stored vectors in steps of 1/256, without those that hold nulls or non-finite entries."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return read_table(spark, tables_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored vector, its first four whitened components, in steps of 1/256."""
    return whitened(_whole_vectors(spark, tables_dir), components=4)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files; per document, its place among all tokens and a checksum of its ids.

    ``tokenizer_file`` is by default a vocabulary of 50,257 byte pairs in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of documents that share 85 % of their runs of four words."""
    return similar_documents(read_table(spark, tables_dir, "documents"), length=4, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what is left without runs of 50 bytes that an earlier document holds."""
    cut = without_repeats(read_table(spark, tables_dir, "documents"), length=50)
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its perplexity under a model of the documents labelled good, and whether it is accepted."""
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0")
    return rated_documents(read_table(spark, tables_dir, "documents"), trusted)
