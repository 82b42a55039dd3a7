"""Run the continuous line-count job on a folder of landed line files.

    python -m tally.watch /landing/lines --sink /shared/counts --checkpoint /shared/cp
    python -m tally.watch /landing/lines --sink ... --checkpoint ... --once

Every interval (10 seconds by default) it counts each whole line of the
files that landed since the last batch - counts restart every batch - writes
the counts under the batch id and prints at most ten pairs. Files are a
durable source: after a stop it resumes from the checkpoint with the files
it has not read. ``--once`` consumes the files there now and stops.
"""

from __future__ import annotations

import argparse

from tally.config import build_session
from tally.sources.lines import read_lines
from tally.streaming.batches import run_until_done
from tally.streaming.lines import start_live_line_counts


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tally.watch", description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="folder the line files land in")
    parser.add_argument("--sink", required=True, help="shared folder for the per-batch counts")
    parser.add_argument("--checkpoint", required=True, help="shared folder for the stream checkpoint")
    parser.add_argument("--interval", default="10 seconds")
    parser.add_argument("--rows", type=int, default=10, help="pairs shown per batch")
    parser.add_argument("--once", action="store_true", help="consume the files there now and stop")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    spark = build_session("tally watch", shuffle_partitions=args.shuffle_partitions)
    query = start_live_line_counts(
        read_lines(spark, "text", args.folder),
        args.sink,
        args.checkpoint,
        interval=args.interval,
        rows=args.rows,
        trigger={"availableNow": True} if args.once else None,
    )
    run_until_done(query)


if __name__ == "__main__":
    main()
