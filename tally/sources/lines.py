"""Streams of text lines: one string column ``value`` per line.

* ``text`` - files landing in a folder or its sub-folders; LF, CR and CRLF end a line. Spark
  records the files it read in the checkpoint, so a restart reads only new
  files and nothing is lost.
* ``socket`` - a TCP line server (``host``, ``port``); Spark reads it on
  the driver and cannot replay it, so use it for demonstrations only.
* ``parquet`` - stored line tables with a ``value`` column (for example
  landed arrivals), streamed file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(
    spark: SparkSession,
    fmt: str = "text",
    path: str | None = None,
    files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Lines from ``fmt`` as a streaming DataFrame."""
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "socket":
        return reader.load()
    if path is None:
        raise ValueError(f"a {fmt} line stream needs a path")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "text":
        reader = reader.option("recursiveFileLookup", True)
    if fmt == "parquet":
        reader = reader.schema(spark.read.parquet(path).schema)
    return reader.load(path)
