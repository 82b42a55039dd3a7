"""Folders of text files, read line by line as a batch or as a stream.

Spark's text source ends a line at LF, CR or CRLF and reads UTF-8; each row
is one line of one file, so a large file is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file in ``folder``: ``path`` and ``value``."""
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    return lines.select(F.col("_metadata.file_path").alias("path"), "value")


def stream_text_folder(
    spark: SparkSession, folder: str, files_per_trigger: int | None = 1000
) -> DataFrame:
    """Lines of the files that appear in ``folder`` or its sub-folders, as a stream.

    Spark remembers the files it has read in the checkpoint, so after a
    restart only new files are read. ``files_per_trigger`` bounds each
    micro-batch, so a backlog is read in steps that a restart needn't repeat.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("path"), "value")
