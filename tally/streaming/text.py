"""Running word counts over a folder of text files read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tally.operators.counts import word_counts
from tally.streaming.batches import start_changes


def start_word_count_stream(
    lines: DataFrame, sink: str, checkpoint: str, text: str = "value", trigger: dict | None = None
) -> StreamingQuery:
    """Keep a running count of each word as new files land.

    The totals live in Spark's state store (one entry per distinct word) and
    survive a restart through the checkpoint. Each micro-batch writes the
    new totals of the words it changed under its batch id; the latest total
    per word is the current count (see ``latest_per_key``).
    """
    return start_changes(word_counts(lines, text), sink, checkpoint, trigger)
