"""Reading stored tables as batches or as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file, on whatever storage it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return storage.getFileStatus(place).isFile()


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    files_per_trigger: int | None = 1000,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Table ``name`` as a stream of its Parquet files.

    Without ``schema`` the stored schema is read from the files first. A
    table kept as one file is streamed from its folder through a file-name
    filter, since a file stream watches folders. ``files_per_trigger`` bounds
    the size of each micro-batch, so replaying a large table runs as many
    bounded micro-batches (also under ``availableNow``).
    """
    path = table_path(tables_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
