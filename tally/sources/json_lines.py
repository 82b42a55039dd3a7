"""JSON-lines text parsed with a declared schema, keeping corrupt lines.

A non-blank line that is exactly one JSON object (ignoring surrounding
white space) gives the schema's fields; field names match exactly, missing
fields and JSON nulls are null. Any other non-blank line (cut off, two
objects back to back, an array, other text) gives null fields and the line
unchanged in ``corrupt_record``. Blank lines give no row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tally.functions.json import is_one_object, parse_json_object
from tally.functions.text import blank
from tally.sources.text import read_text_folder


def parse_json_lines(
    lines: DataFrame, schema: StructType, value: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """The ``keep`` columns, the fields of ``schema`` and ``corrupt_record``."""
    staged = lines.filter(~blank(F.col(value))).select(*keep, F.col(value).alias("_text"))
    parsed = staged.select(*keep, "_text", parse_json_object(F.col("_text"), schema).alias("_rec"))
    ok = F.col("_ok")
    return parsed.withColumn("_ok", is_one_object(F.col("_text"), F.col("_rec"))).select(
        *keep,
        *[F.when(ok, F.col("_rec").getField(f.name)).alias(f.name) for f in schema.fields],
        F.when(~ok, F.col("_text")).alias("corrupt_record"),
    )


def read_json_folder(
    spark: SparkSession, folder: str, schema: StructType, casts: Mapping[str, str] | None = None
) -> DataFrame:
    """Every line of every JSON-lines file in ``folder``, parsed with ``schema``,
    with the file's ``path`` in front.

    ``casts`` maps fields to SQL types (for example ``{"age": "int"}``); a
    value that does not convert becomes null instead of failing the job.
    """
    parsed = parse_json_lines(read_text_folder(spark, folder), schema, keep=("path",))
    for field, sql_type in (casts or {}).items():
        parsed = parsed.withColumn(field, F.col(field).try_cast(sql_type))
    return parsed
