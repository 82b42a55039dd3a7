"""Run one job from the shell and show or save its result.

    python -m tally lines.hourly_line_counts /data/tables --show 20
    python -m tally bus.bus_stream_sql /data/tables --out /data/out/symbols
    python -m tally accounts.load_accounts_table /data/tables --set city=Vennick

``JOB`` is ``<module>.<function>`` under ``tally.plans``; every job takes
the folder of stored tables. Jobs that write (streams, catalog tables,
databases) need ``spark.checkpoint.dir`` or ``--checkpoint-dir``.
"""

from __future__ import annotations

import argparse
import ast
import importlib

from tally.config import build_session


def _parameter(item: str) -> tuple[str, object]:
    name, _, text = item.partition("=")
    try:
        return name, ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return name, text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tally", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under tally.plans, e.g. lines.line_counts")
    parser.add_argument("tables_dir", help="folder holding the stored tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--checkpoint-dir", help="shared folder, when the cluster names none")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a keyword parameter of the job")
    args = parser.parse_args(argv)
    params = dict(_parameter(item) for item in args.set)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tally.plans.{module_name}"), function_name)
    spark = build_session(f"tally {args.job}", args.checkpoint_dir, args.shuffle_partitions)
    result = job(spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
