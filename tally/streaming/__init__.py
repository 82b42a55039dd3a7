"""Structured Streaming jobs.

Jobs that count per micro-batch use ``foreachBatch`` and write each batch's
result under ``batch_id=<id>``, replacing it when Spark replays a batch after
a failure; the checkpoint records consumed input only after that write.
Jobs that keep totals across batches use Spark's state store, so totals
survive a stop and restart through the checkpoint.
"""

from tally.streaming.batches import (
    read_batches,
    run_until_done,
    start_changes,
    start_per_batch,
    write_batch,
)

__all__ = ["read_batches", "run_until_done", "start_changes", "start_per_batch", "write_batch"]
