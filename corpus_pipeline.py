"""Prepare stored documents for training, stage by stage.

``STAGES`` names the stages in order. Each takes the session, the documents
that the stage before it kept, and the folder of the tables, and returns the
documents that it keeps; the last one also tells each document's shard. ``run``
applies them all and writes every stage's result to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.llm.decontamination import contaminated_words
from tally.llm.jobs import mixed
from tally.llm.languages import predicted_languages, train_languages
from tally.llm.scratch import saved, sent_if_small
from tally.llm.sharding import shuffled_shards
from tally.llm.similarity import similar_documents
from tally.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but those whose doc_id is in ``dropped``; documents without doc_id stay."""
    return docs.join(sent_if_small(saved(dropped.select("doc_id"), "dropped")), "doc_id", "left_anti").select(docs.columns)


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones are written in."""
    return predicted_languages(docs, train_languages(docs)).where("NOT rejected").select(docs.columns)


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of similar ones (runs of five words, 80 % in common)."""
    return _without(docs, similar_documents(docs, length=5, percent=80).where("doc_id <> component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of ten words of a benchmark item."""
    return _without(docs, contaminated_words(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0"))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with a flatter mixture of sources and languages."""
    return mixed(docs).where("sampled").select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, uniformly shuffled into 40 shards of equal size, with ``shard`` and ``slot``."""
    return shuffled_shards(docs, shards=40)


STAGES = [
    ("language", in_known_language),
    ("similar documents", one_of_similar),
    ("benchmarks", without_benchmarks),
    ("mixture", mixture),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
