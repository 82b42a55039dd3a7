"""Keep hourly price bars per symbol up to date from a live message bus.

    python -m tally.bars /shared/bars --servers broker1:9092,broker2:9092
    python -m tally.bars /shared/bars --records /landing/bus --once --show 20

The job subscribes to the symbol event topics, or reads bus records landed as
Parquet files, and adds new events to the bars every interval. Started again on
the same folder, it goes on with the first message it has not read. ``--once``
reads what is there now and stops; ``--show`` prints bars at the end. A live
subscription needs Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

import argparse

from tally.config import build_session
from tally.sources.bus import MAIN_TOPIC, RETRY_TOPIC, stream_records
from tally.streaming.batches import run_until_done
from tally.streaming.prices import read_price_bars, start_price_bars


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tally.bars", description=__doc__.splitlines()[0])
    parser.add_argument("folder", help="shared folder for the bars and the stream checkpoint")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="addresses of the message bus")
    source.add_argument("--records", help="folder that bus records land in as Parquet files")
    parser.add_argument("--topics", default=f"{MAIN_TOPIC},{RETRY_TOPIC}")
    parser.add_argument("--interval", default="10 seconds")
    parser.add_argument("--once", action="store_true", help="read what is there now and stop")
    parser.add_argument("--show", type=int, default=0, help="bars to print at the end, latest first")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)

    spark = build_session("tally bars", shuffle_partitions=args.shuffle_partitions)
    topics = tuple(args.topics.split(","))
    messages = stream_records(spark, topics, servers=args.servers, folder=args.records)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    run_until_done(start_price_bars(messages, args.folder, topics, trigger))
    if args.show:
        read_price_bars(spark, args.folder).orderBy("window_start", "symbol", ascending=False).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
