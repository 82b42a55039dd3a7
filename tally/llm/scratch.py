"""Intermediate tables kept in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.workspace import new_run_dir

#: Makes Spark delete a query's shuffle files when the query ends, not when its plan is garbage-collected.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries that run inside have this Spark setting; afterwards it is as before."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _write(df: DataFrame, path: str) -> DataFrame:
    with setting(df.sparkSession, DROP_SHUFFLES, "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    This cuts the lineage, survives lost executors, and tells Spark the real
    size of the table when it plans the next join. The shuffle files behind it
    are deleted at once, as nothing reads them again.
    """
    return _write(df, new_run_dir(df.sparkSession, name))


class Steps:
    """Saved tables of one run, each of which can go once the steps after it are saved too."""

    def __init__(self) -> None:
        self._made: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`saved`; ``name`` is new in this run."""
        if name in self._made:
            raise ValueError(f"{name} is saved already")
        path = new_run_dir(df.sparkSession, name)
        self._made[name] = path
        return _write(df, path)

    def drop(self, spark: SparkSession, *names: str) -> None:
        """Delete tables that this run saved; nothing may read them any more."""
        for name in names:
            path = spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def sent_if_small(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """A saved table of a few numbers a row, marked to be sent to every task if it has ``rows`` rows or fewer."""
    return F.broadcast(df) if df.count() <= rows else df
