"""Shuffle rows uniformly into shards of equal size.

How many rows of each input partition go to each shard is drawn first, from
the distribution that a uniform shuffle of all rows would give. Each
partition then permutes its rows and deals them out by those counts, and each
shard permutes what it got. No row is compared with rows of other partitions
before the exchange, and the shard sizes are exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.scratch import saved

#: numpy draws from at most so many rows at once; more are dealt in independent regions.
REGION_ROWS = 500_000_000


def shard_counts(rows: dict[tuple[int, int], int], shards: int, seed: int) -> list[tuple[int, int, list[int]]]:
    """Draw the rows that go from each (region, block) to each shard.

    Shard sizes differ by one at most. Returns for each region and block the
    running totals over the shards.
    """
    rng = np.random.default_rng(seed)
    total = sum(rows.values())
    larger = set(rng.permutation(shards)[: total % shards].tolist())
    free = np.array([total // shards + (s in larger) for s in range(shards)], dtype=np.int64)
    out = []
    for region in sorted({r for r, _ in rows}):
        own = {block: n for (r, block), n in sorted(rows.items()) if r == region}
        # Rows fall into regions at random, so the regions can fill the shards one after another.
        before = np.concatenate([[0], np.cumsum(free)[:-1]])
        room = np.clip(sum(own.values()) - before, 0, free)
        free = free - room
        for block, n in own.items():
            drawn = rng.multivariate_hypergeometric(room, n, method="marginals")
            room = room - drawn
            out.append((region, block, np.cumsum(drawn).tolist()))
    return out


def shuffled_shards(
    df: DataFrame, shards: int, seed: int = 0, blocks: int = 4096, rows_per_sort: int = 1_000_000
) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps, in each shard).

    Every order of the rows over all shards is equally likely. Any columns
    may be null and rows may repeat; each row has its own place. Columns of
    ``df`` named ``shard`` or ``slot`` are replaced. Input partitions are
    counted in at most ``blocks`` blocks, the only figures that reach the
    driver. ``rows_per_sort`` bounds what one task sorts for the second
    permutation.
    """
    spark = df.sparkSession
    columns = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    rows = saved(
        df.select(
            F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
            F.monotonically_increasing_id().alias("row_id"),
            (F.spark_partition_id() % blocks).alias("block"),
            F.rand(seed).alias("draw"),
        ),
        "rows-to-shuffle",
    )
    total = rows.count()
    regions = 1 + total // REGION_ROWS
    places = rows.select("row_id", "block", "draw", F.floor(F.col("draw") * regions).cast("int").alias("region"))
    counts = {(r.region, r.block): r["count"] for r in places.groupBy("region", "block").count().collect()}
    matrix = spark.createDataFrame(shard_counts(counts, shards, seed), "region int, block int, ends array<long>")

    local = Window.partitionBy("region", "block").orderBy("draw", "row_id")
    again = F.xxhash64(F.lit(seed), "draw", "row_id")
    pieces = 1 + total // (shards * rows_per_sort)
    dealt = (
        places.withColumn("rank", F.row_number().over(local))
        .join(matrix, ["region", "block"])
        .select(
            "row_id",
            F.size(F.filter("ends", lambda end: end < F.col("rank"))).alias("shard"),
            again.alias("again"),
            F.pmod(again, F.lit(pieces)).alias("piece"),
        )
    )
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("shard", "piece").count().select(
            "shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
        )
    )
    within = Window.partitionBy("shard", "piece").orderBy("again", "row_id")
    slots = (
        dealt.withColumn("place", F.row_number().over(within))
        .join(offsets, ["shard", "piece"])
        .select("row_id", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
    )
    return rows.select("row_id", "row").join(slots, "row_id").select("row.*", "shard", "slot")
