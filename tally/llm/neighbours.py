"""Exact search for the vectors with the highest inner products.

Vectors are grouped around pivots. From each group's size and extent follow
bounds for its scores with any query, so a query goes only to the groups that
can hold one of its best. Large groups are searched in parts, and the best of
all parts are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.scratch import saved


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of numbers, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def _groups_to_search(query: np.ndarray, pivots: np.ndarray, size: np.ndarray, extent: np.ndarray, k: int) -> np.ndarray:
    """For each query, the groups whose highest possible score reaches what ``k`` + 1 vectors have at least."""
    middle, spread = query @ pivots.T, np.linalg.norm(query, axis=1)[:, None] * extent
    # Rounding must not rule out a group, so bounds are widened by far more than its error.
    spread = spread * (1 + 1e-9) + 1e-6 * (1 + np.abs(middle))
    lowest = middle - spread
    order = np.argsort(-lowest, axis=1)
    enough = np.cumsum(size[order], axis=1) > k  # one more than k, as the query itself may be among them
    at = np.where(enough.any(axis=1), enough.argmax(axis=1), len(size) - 1)
    floor = np.take_along_axis(np.take_along_axis(lowest, order, axis=1), at[:, None], axis=1)
    return middle + spread >= floor


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest finite scores; of equal ones, those with the smaller ids."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k][:, None]
        row, column = np.nonzero((scores >= least) & np.isfinite(scores))
    else:
        row, column = np.nonzero(np.isfinite(scores))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    kept = np.arange(len(row)) - first < k
    return row[kept], column[kept]


def highest_products(
    vectors: DataFrame, is_query, k: int, pivots: int = 64, block_rows: int = 16384, query_rows: int = 4096
) -> DataFrame:
    """Each query's ``k`` highest inner products with the other rows.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers;
    ``is_query`` is the condition that tells the queries. Returns ``query_id,
    rank`` (from 1), ``vec_id, score``; equal scores are ranked by vec_id. A
    query isn't compared with its own row, but with equal ones. Shorter vectors
    count as filled up with zeros. Rows with a null id or vector, or a null in
    the vector, take no part. ``pivots`` vectors are drawn as pivots; a task
    compares about ``query_rows`` queries with ``block_rows`` vectors.
    """
    spark = vectors.sparkSession
    usable = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & F.col("vec_id").isNotNull()
    rows = saved(
        vectors.where(usable).select(
            F.monotonically_increasing_id().alias("row_id"), "vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("query")
        ),
        "vectors",
    )
    drawn = rows.orderBy(F.xxhash64("row_id")).limit(pivots).toPandas()["vector"]
    result = "query_id long, rank int, vec_id long, score long"
    if drawn.empty:
        return spark.createDataFrame([], result)
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    centres = np.unique(_matrix(drawn, width), axis=0)

    def nearest(batches):
        for rows in batches:
            points = _matrix(rows["vector"], width)
            squares = (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)
            cell = squares.argmin(axis=1)
            yield rows.assign(cell=cell, far=np.linalg.norm(points - centres[cell], axis=1))

    placed = saved(rows.mapInPandas(nearest, f"{_ddl(rows)}, cell int, far double"), "vectors-by-pivot")
    summary = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("far").alias("far"), F.sum(F.col("query").cast("int")).alias("queries")).toPandas()
    size, extent = np.zeros(len(centres)), np.zeros(len(centres))
    size[summary["cell"]], extent[summary["cell"]] = summary["n"], summary["far"]
    # A group's parts, and parts of all queries, so that no task gets more than it can hold.
    parts = F.element_at(F.array(*[F.lit(int(n // block_rows) + 1) for n in size]), F.col("cell") + 1)
    query_parts = int(summary["queries"].sum()) // query_rows + 1

    def addressed(batches):
        for rows in batches:
            reach = _groups_to_search(_matrix(rows["vector"], width), centres, size, extent, k) & (size > 0)
            yield rows.assign(cells=[np.flatnonzero(r) for r in reach])

    queries = (
        rows.where("query")
        .drop("query")
        .mapInPandas(addressed, f"{_ddl(rows.drop('query'))}, cells array<int>")
        .select(
            F.pmod(F.xxhash64("row_id"), F.lit(query_parts)).alias("query_part"),
            F.col("row_id").alias("own_row"),
            F.col("vec_id").alias("query_id"),
            F.col("vector").alias("wanted"),
            F.explode("cells").alias("cell"),
        )
    )
    meetings = queries.select("cell", F.col("query_part").alias("query_part")).distinct()
    data = placed.select("cell", F.pmod(F.xxhash64("row_id"), parts).alias("part"), "row_id", "vec_id", "vector").join(
        meetings, "cell"
    )
    queries = queries.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1).cast("array<long>")))

    def search(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        points, ids, found = _matrix(held["vector"], width), held["vec_id"].to_numpy(), []
        for at in range(0, len(wanted), 512):
            some = wanted.iloc[at : at + 512]
            scores = _matrix(some["wanted"], width) @ points.T if len(held) else np.zeros((len(some), 0))
            _, own, same = np.intersect1d(some["own_row"], held["row_id"], return_indices=True)
            scores[own, same] = -np.inf
            row, column = _best(scores, ids, k)
            found.append(pd.DataFrame({"own_row": some["own_row"].to_numpy()[row], "query_id": some["query_id"].to_numpy()[row], "vec_id": ids[column], "score": scores[row, column].astype("int64")}))
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in ("own_row", "query_id", "vec_id", "score")}, dtype="int64")

    meet = ["cell", "part", "query_part"]
    best = queries.groupBy(*meet).cogroup(data.groupBy(*meet)).applyInPandas(search, "own_row long, query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("own_row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)
