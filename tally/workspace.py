"""Where jobs keep the files they make: sinks, checkpoints and catalog tables.

Everything lives under the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor and a restarted driver can reach
it. Each job run takes a new sub-folder and never touches another run's files.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session.

    In local mode (one JVM runs every task) an unset folder is replaced by a
    new temporary one, set on the session so later jobs share it. On a
    cluster an unset folder is an error: a machine-local folder would not
    be seen by the other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.partition("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tally-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tally-runs/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A filesystem path without a ``file:`` scheme (for embedded databases)."""
    return re.sub(r"^file:(//)?", "", path) if path.startswith("file:") else path


def run_database(spark: SparkSession, run_dir: str) -> str:
    """Create a catalog database for one run, stored inside ``run_dir``.

    Table names such as ``accounts_by_city`` stay as they are; the database
    keeps runs (and concurrent jobs) from seeing each other's tables.
    """
    name = "tally_" + uuid.uuid4().hex[:12]
    spark.sql(f"CREATE DATABASE {name} LOCATION '{run_dir}/warehouse'")
    return name
