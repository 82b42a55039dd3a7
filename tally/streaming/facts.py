"""Keep a catalog table of symbol events, completed with their accounts' data.

The stream stores each event's first occurrence, and a refresh brings the table
in line with these and with the accounts as they stand. Only days that differ
are written again, so a refresh without news writes nothing, and one that failed
on its way is simply repeated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tally.functions.time import utc_day
from tally.operators.changelog import latest_per_key
from tally.sources.bus import MAIN_TOPIC, RETRY_TOPIC
from tally.sources.catalog import load_table, overwrite_partitions, save_table
from tally.streaming.batches import read_batches, start_changes
from tally.streaming.bus import first_occurrences, symbol_events

_FIRST = (
    "event_id STRING, first STRUCT<msg_time: TIMESTAMP, topic: STRING, partition: INT, offset: BIGINT, "
    "account_id: BIGINT, symbol: STRING, qty: BIGINT, event_time: TIMESTAMP, price: DOUBLE>"
)
_EVENT = ["event_id", "msg_time", "event_time", "day", "symbol", "qty", "price", "account_id"]
FACT_COLUMNS = [*_EVENT, "account_known", "sex", "age", "city"]


def start_first_events(messages: DataFrame, run_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the first occurrence of every event of the main and retry topics under ``run_dir``; a restart resumes there."""
    firsts = first_occurrences(symbol_events(messages, (MAIN_TOPIC, RETRY_TOPIC)), "price")
    return start_changes(firsts, f"{run_dir}/changes", f"{run_dir}/checkpoint", trigger)


def _facts(firsts: DataFrame, accounts: DataFrame) -> DataFrame:
    events = latest_per_key(firsts, ["event_id"], ["first"]).select("event_id", "first.*")
    known = accounts.select("account_id", "sex", "age", "city", F.lit(True).alias("account_known"))
    return (
        events.join(known, "account_id", "left")
        .withColumn("account_known", F.coalesce("account_known", F.lit(False)))
        .withColumn("day", utc_day(F.coalesce("event_time", "msg_time")))
        .select(*FACT_COLUMNS)
    )


def _day_digests(facts: DataFrame) -> dict[date, tuple[int, int]]:
    """Rows of each day and a hash over all of them: one small row a day."""
    row = F.xxhash64(*[part for c in FACT_COLUMNS for part in (F.col(c).isNull(), F.col(c))])
    days = facts.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("digest"))
    return {day.day: (day.n, day.digest) for day in days.collect()}


def refresh_event_table(spark: SparkSession, run_dir: str, table: str, accounts: DataFrame) -> list[date]:
    """Bring catalog table ``table`` in line with the stored events and ``accounts``; returns the days that changed.

    The first refresh creates the table, partitioned by day and stored under
    ``run_dir``. ``accounts`` holds each account_id once. Events whose account has
    appeared or changed since are completed, whatever their age. A refresh reads all
    stored events, so run it as often as analysts need it, not per micro-batch.
    """
    facts = _facts(read_batches(spark, f"{run_dir}/changes", StructType.fromDDL(_FIRST)), accounts)
    if not spark.catalog.tableExists(table):
        save_table(facts, table, partition_by=["day"], path=f"{run_dir}/facts")
        return sorted(_day_digests(load_table(spark, table)))
    wanted, held = _day_digests(facts), _day_digests(load_table(spark, table))
    changed = sorted(day for day, digest in wanted.items() if held.get(day) != digest)
    if changed:
        overwrite_partitions(facts.where(F.col("day").isin(changed)), table)
    # A day is left empty if an earlier copy moved its last event to another one.
    gone = sorted(held.keys() - wanted.keys())
    for day in gone:
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (day = DATE'{day}')")
    return sorted([*changed, *gone])
