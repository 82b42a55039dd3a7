"""JSON-lines user records, parsed with an explicit all-text schema.

A line that is exactly one JSON object gives ``name``, ``sex`` and ``age``
from its fields (names match exactly; other fields are ignored). Any other
non-blank line - cut off, two objects, an array, other text - is kept whole
in ``corrupt_record`` with null fields. ``age`` becomes an INT only from a
JSON integer or a string that is, after trimming spaces, a signed integer
within range; bad text gives null and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tally.functions.json import signed_int_text
from tally.sources.json_lines import parse_json_lines

# Declared record schema: every field as text, so no value can fail a cast.
USER_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("sex", StringType()),
        StructField("age", StringType()),
    ]
)


def parse_user_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("path", "line_no")) -> DataFrame:
    """Parse the non-blank lines of ``lines`` into user records.

    Returns the ``keep`` columns, then ``name``, ``sex``, ``age`` and
    ``corrupt_record``.
    """
    parsed = parse_json_lines(lines, USER_SCHEMA, value, keep)
    return parsed.withColumn("age", signed_int_text(F.col("age")))


def land_users(parsed: DataFrame, folder: str) -> None:
    """Write parsed records in one pass: good records under
    ``outcome=good`` and corrupt lines (with where they came from) under
    ``outcome=corrupt``, a quarantine apart from the good records."""
    outcome = F.when(F.col("corrupt_record").isNull(), "good").otherwise("corrupt")
    parsed.withColumn("outcome", outcome).write.partitionBy("outcome").mode("error").parquet(folder)
