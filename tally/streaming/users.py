"""Parse user JSON-lines files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tally.sources.users import parse_user_lines


def start_user_json_stream(
    landed_lines: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse each landed file's lines (``path``, ``line_no``, ``value``) into
    user records and append them to a Parquet folder.

    Spark's file sink commits each batch's files together with the
    consumed-file log, so after a restart no file is read or written twice.
    """
    return (
        parse_user_lines(landed_lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(table_dir)
    )
