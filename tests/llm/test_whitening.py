"""Whitened vectors against plain arithmetic with whole numbers of any size."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from tally.llm.jobs import whitened_vectors
from tally.llm.whitening import whitened
from tally.sources.tables import read_table


def _check(rows, vectors, components=4):
    """``vectors`` maps the ids of ``rows`` to whole numbers."""
    fit = np.array(sorted({tuple(v) for v in vectors.values()}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = n * fit - sums
    covariance = np.array([[float(Fraction(int(v), n**3)) for v in row] for row in centred.T.dot(centred)])
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c + 1) for i in sorted(vectors) for c in range(min(components, len(sums)))]
    white = {}
    for row in rows:
        distance = n * np.array(vectors[row.vec_id], dtype=object) - sums
        assert (row.n, row.deviation) == (n, int((distance * distance).sum()))
        white.setdefault(row.component, {})[tuple(vectors[row.vec_id])] = row.whitened
    values = np.sort(np.linalg.eigvalsh(covariance))[::-1]
    for row in rows:
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
    # One value for equal vectors, no correlation between components, and each one an axis of the covariance matrix.
    matrix = np.array([[white[c][tuple(v)] for v in fit.tolist()] for c in sorted(white)])
    assert np.allclose(matrix @ matrix.T / n, np.eye(len(matrix)), atol=1e-9)
    axes = matrix @ (centred.astype(float) / n) / n
    assert np.allclose(axes @ covariance, values[: len(axes), None] * axes, atol=1e-7 * values[0])


def test_matches_plain_arithmetic(spark):
    rng = np.random.default_rng(3)
    vectors = {i: (rng.normal(size=6) * [900, 500, 200, 90, 40, 10]).astype(int).tolist() for i in range(1500)}
    vectors |= {i: [5, 4, 3, 2, 1, 0] for i in range(1500, 2500)}
    rows = [(i, v, "x", 1.5) for i, v in vectors.items()]
    rows += [(9001, None, "x", 0.0), (9002, [], "x", 0.0), (9003, [1, None, 1, 1, 1, 1], "x", 0.0), (9004, [1, 2], "x", 0.0)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>, component string, n double").repartition(5)
    _check(whitened(df).collect(), vectors)


def test_vectors_that_hardly_differ(spark):
    schema = "vec_id long, vector array<long>"
    assert whitened(spark.createDataFrame([], schema)).count() == 0
    same = whitened(spark.createDataFrame([(1, [3, 4]), (None, [3, 4])], schema)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(1, 0, None, None, None)] * 4
    flat = whitened(spark.createDataFrame([(1, [3, 4]), (2, [5, 4])], schema)).orderBy("vec_id", "component").collect()
    assert [abs(r.whitened) if r.whitened is not None else None for r in flat] == [pytest.approx(1), None] * 2


def test_large_values(spark):
    schema = "vec_id long, vector array<long>"
    far = whitened(spark.createDataFrame([(1, [2**40]), (2, [0])], schema)).collect()
    assert [r.deviation for r in far] == [None, None]
    with pytest.raises(Exception, match="can't be added up exactly"):
        whitened(spark.createDataFrame([(1, [2**60]), (2, [0])], schema)).collect()


def test_stored_vectors(spark, odd_tables):
    vectors = {
        row.vec_id: [int(np.floor(256 * float(x))) for x in row.embedding]
        for row in read_table(spark, odd_tables, "embeddings").collect()
        if row.embedding is not None and all(x is not None and np.isfinite(x) for x in row.embedding)
    }
    found = whitened_vectors(spark, odd_tables)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    _check(found.collect(), vectors)
