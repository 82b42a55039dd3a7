"""SQL over a DataFrame - a table, a stream or one micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_over(df: DataFrame, view: str, query: str) -> DataFrame:
    """Run ``query`` with ``df`` visible as ``view``.

    The view is registered in ``df``'s own session: inside ``foreachBatch``
    that is the batch's session, the only one that can see the batch. On a
    stream the result is a streaming DataFrame planned incrementally by
    Catalyst.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query)
