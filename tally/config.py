"""Session settings the jobs are designed for.

Callers own the SparkSession; :func:`recommended_settings` lists the
settings that matter at scale, and :func:`build_session` applies them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recommended_settings(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Settings for large inputs.

    * Adaptive execution coalesces small shuffle partitions, splits skewed
      ones (joins and rebalanced writes) and picks broadcast joins from
      measured sizes.
    * ``shuffle_partitions`` is the starting count before coalescing; size
      it so one partition of the largest aggregate fits in executor memory.
      Streaming checkpoints fix it for the life of a query.
    * 128 MB input splits keep scan tasks short.
    * RocksDB keeps de-duplication and aggregation state on disk, so state
      larger than memory survives; changelog checkpointing uploads only each
      batch's state changes rather than whole snapshots.
    * UTC session time, so zone-less text and day boundaries are UTC.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app: str, checkpoint_dir: str | None = None, shuffle_partitions: int = 2000) -> SparkSession:
    """A session with :func:`recommended_settings`; ``checkpoint_dir`` is
    used only when the cluster does not name ``spark.checkpoint.dir``."""
    builder = SparkSession.builder.appName(app)
    for key, value in recommended_settings(shuffle_partitions).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
