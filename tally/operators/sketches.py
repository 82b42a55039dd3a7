"""Approximate answers whose size does not grow with the data.

* :func:`approx_distinct_per_group` - HyperLogLog distinct estimates.
* :func:`quantile_sketch` / :func:`sketch_quantiles` - KLL quantile sketches.
* :func:`frequent_items` - keys above a share of all rows, with counts that
  may be low by at most ``error * N``. Each task counts its own rows and
  sends on only keys above ``error`` of its rows, so the shuffle carries at
  most ``1 / error`` keys per task however long the key tail is.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType


def approx_distinct_per_group(
    df: DataFrame,
    group: list[str | Column],
    value: str | Column,
    rows: str = "rows",
    estimate: str = "distinct_est",
    lg_k: int = 14,
) -> DataFrame:
    """Per group: exact row count and a distinct-value estimate of ``value``.

    Uses DataSketches HLL sketches with ``2**lg_k`` buckets (relative
    standard error about 1.04 / sqrt(2**lg_k), 0.8 % at the default). A
    sketch starts as a short list and grows to at most a few KB, so many
    small groups stay cheap. Repeated rows never raise the estimate, and
    nulls are not counted as a value.
    """
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias(rows),
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).alias(estimate),
    )


def quantile_sketch(value: str | Column, k: int = 200) -> Column:
    """Aggregate: a DataSketches KLL sketch of BIGINT ``value`` (nulls skipped).

    Sketches merge across tasks (map-side partial aggregation) and stay a few
    KB; with the default ``k`` a returned quantile's rank is off by about
    1.7 % at most, with high probability.
    """
    return F.kll_sketch_agg_bigint(value, k)


def sketch_quantiles(sketch: Column, ranks: list[float]) -> Column:
    """Array of the values at ``ranks`` (0..1) from a :func:`quantile_sketch`;
    null for an empty sketch."""
    return F.when(
        F.kll_sketch_get_n_bigint(sketch) > 0,
        F.kll_sketch_get_quantile_bigint(sketch, F.array(*[F.lit(r) for r in ranks])),
    )


_PARTIAL = StructType(
    [
        StructField("key", StringType()),
        StructField("n", LongType()),
        StructField("is_total", BooleanType()),
    ]
)


def _local_heavy_keys(error: float):
    """Per task: exact counts of the task's values (Arrow's C++ kernels), then
    only the keys above ``error`` of the task's rows, plus the row total.

    Everything the task runs is defined in here and needs only ``pyarrow``
    on the workers, not this package.
    """

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        def merge(parts):
            merged = pa.concat_tables(parts).group_by("key").aggregate([("n", "sum")])
            return merged.select(["key", "n_sum"]).rename_columns(["key", "n"])

        parts = []
        total = 0
        for batch in batches:
            total += batch.num_rows
            counted = pc.value_counts(batch.column(0))
            parts.append(pa.table({"key": counted.field("values"), "n": counted.field("counts")}))
            if len(parts) >= 64:
                parts = [merge(parts)]
        if total == 0:
            return
        counts = merge(parts)
        heavy = counts.filter(pc.greater(counts["n"], error * total))
        keys = pa.concat_arrays([heavy["key"].cast(pa.string()).combine_chunks(), pa.array([None], pa.string())])
        ns = pa.concat_arrays([heavy["n"].cast(pa.int64()).combine_chunks(), pa.array([total], pa.int64())])
        flags = pa.array([False] * heavy.num_rows + [True])
        yield pa.RecordBatch.from_arrays([keys, ns, flags], names=["key", "n", "is_total"])

    return run


def frequent_items(
    df: DataFrame, column: str, support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Keys of ``column`` making up at least ``support`` of all rows.

    Returns ``key`` and ``n_est`` with ``n - error*N <= n_est <= n``. Every
    key with ``n >= support*N`` is reported and none with
    ``n < (support - error)*N``. A key is dropped from a task's output only
    when it holds at most ``error`` of that task's rows, so the total
    undercount over all tasks is at most ``error * N``.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    partials = df.select(F.col(column).cast("string").alias(column)).mapInArrow(
        _local_heavy_keys(error), _PARTIAL
    )
    merged = partials.groupBy("key", "is_total").agg(F.sum("n").alias("n"))
    total_rows = df.select(F.count(F.lit(1))).scalar()
    return merged.filter(
        ~F.col("is_total") & (F.col("n") >= F.lit(support - error) * total_rows)
    ).select("key", F.col("n").alias("n_est"))
