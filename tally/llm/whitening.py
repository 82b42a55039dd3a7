"""Whiten vectors: turn them so that their components are uncorrelated and equally wide.

Covariances come from variances alone. The variance of the sum of two dimensions
is that of each one plus twice their covariance, so it is enough to add up
squares, for every dimension and for every sum of two. Vectors hold whole
numbers, which keeps these totals exact however many rows there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.scratch import saved

#: Bits of the lower part of a centred value, which is squared in two parts.
LOW = 26
#: Vectors that are worked on at once; more could exceed 64 bits.
BLOCK = 512


def _blocks(batches):
    for rows in batches:
        for at in range(0, len(rows), BLOCK):
            yield rows.iloc[at : at + BLOCK]


def _centred(rows: pd.DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the distance of each vector from the mean, as whole numbers."""
    vectors = np.stack(rows["vector"].to_list())
    if np.abs(vectors.astype(float)).max() * n >= 1 << 2 * LOW - 2:
        raise OverflowError(f"{n} vectors with values as large as these can't be added up exactly")
    return n * vectors - sums


def _covariance(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance matrix of the vectors of ``fit``, each entry exact but for its last rounding."""
    size = len(sums)

    def squares(batches):
        totals = np.zeros((3, size, size), dtype=object)
        for rows in _blocks(batches):
            centred = _centred(rows, n, sums)
            for i in range(size):
                # The dimension itself, then its sum with each later one.
                both = centred[:, i:] + np.where(np.arange(i, size) > i, centred[:, [i]], 0)
                high, low = both >> LOW, both & (1 << LOW) - 1
                added = np.stack([(high * high).sum(axis=0), (high * low).sum(axis=0), (low * low).sum(axis=0)])
                totals[:, i, i:] += added.astype(object)  # Python's own numbers have no limit.
        first, second = np.triu_indices(size)
        high, middle, low = (part[first, second] for part in totals)
        whole = high * 2 ** (2 * LOW) + middle * 2 ** (LOW + 1) + low
        # In pieces of 60 bits, which Spark adds up as decimals.
        pieces = {f"part_{k}": (whole // 2 ** (60 * k) % 2**60).astype(np.int64) for k in range(4)}
        yield pd.DataFrame({"first": first, "second": second, **pieces})

    parts = [f"part_{k}" for k in range(4)]
    added = fit.mapInPandas(squares, "first int, second int, " + ", ".join(f"{p} long" for p in parts))
    totals = added.groupBy("first", "second").agg(*[F.sum(F.col(p).cast("decimal(28,0)")).alias(p) for p in parts])
    # One row for each pair of dimensions.
    square = {(row["first"], row["second"]): sum(int(row[p]) << 60 * k for k, p in enumerate(parts)) for row in totals.collect()}
    matrix = np.zeros((size, size))
    for (i, j), total in square.items():
        shared = total if i == j else (total - square[i, i] - square[j, j]) // 2
        matrix[i, j] = matrix[j, i] = shared / n**3
    return matrix


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Each vector's first ``components`` whitened components.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; other
    columns are ignored. Mean and covariance are those of the different vectors,
    each counted once. Returns a row for each row and component, numbered from 1
    by falling variance: ``vec_id``, ``component``, ``n`` (different vectors),
    ``deviation`` (the squared distance from the mean, times n squared; exact,
    and null if it exceeds a long), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error``, the largest difference
    between the covariances of the whitened vectors and the identity matrix.

    Vectors that are null, empty, hold a null, or have another length than most
    are left out. Of a component in which vectors don't differ, ``whitened`` is
    null; ``explained`` is null if they don't differ at all.
    """
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usable = vectors.select("vec_id", F.col("vector").cast("array<long>").alias("vector"))
    usable = usable.where("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result)
    usable = usable.where(F.size("vector") == lengths["size"])
    fit = saved(usable.select("vector").distinct(), "different-vectors")
    totals = [F.sum(F.col("vector")[i].cast("decimal(28,0)")) for i in range(lengths["size"])]
    n, *sums = map(int, fit.agg(F.count("*"), *totals).first())
    sums = np.array(sums, dtype=np.int64)

    covariance = _covariance(fit, n, sums)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    all_variance = np.trace(covariance)
    varied = variances > all_variance * len(sums) * np.finfo(float).eps
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, variances, 1.0)), np.nan) / n

    def products(batches):
        total = np.zeros((varied.sum(), varied.sum()))
        for rows in _blocks(batches):
            white = (_centred(rows, n, sums) @ axes * scale)[:, varied]
            total += white.T @ white
        yield pd.DataFrame({"place": np.arange(total.size), "product": total.ravel()})

    added = fit.mapInPandas(products, "place int, product double").groupBy("place").agg(F.sum("product").alias("product"))
    identity = np.eye(varied.sum()).ravel()
    error = max((abs(row["product"] / n - identity[row["place"]]) for row in added.collect()), default=None)

    def project(batches):
        for rows in _blocks(batches):
            centred = _centred(rows, n, sums)
            white = centred @ axes * scale
            fits = (centred.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            out = pd.DataFrame({"vec_id": rows["vec_id"].astype("Int64"), "deviation": (centred**2).sum(axis=1)})
            out["deviation"] = out["deviation"].astype("Int64").where(fits)
            yield out.assign(whitened=[[None if np.isnan(w) else w for w in row] for row in white.tolist()])

    projected = usable.mapInPandas(project, "vec_id long, deviation long, whitened array<double>")
    explained = F.array(*[F.lit(float(v / all_variance) if all_variance > 0 else None).cast("double") for v in variances])
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
