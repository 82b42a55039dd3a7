"""The highest inner products, against all products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm.neighbours import _groups_to_search, highest_products


def _expected(rows, k):
    rows = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    out = []
    for at, (q, wanted) in enumerate(rows):
        if q % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(wanted, v)), i) for other, (i, v) in enumerate(rows) if other != at]
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"pivots": 7, "block_rows": 20, "query_rows": 9}])
def test_against_all_products(spark, sizes):
    rng = np.random.default_rng(5)
    middles = rng.integers(-200, 200, (6, 8))
    rows = [(i, (middles[i % 6] + rng.integers(-9, 9, 8)).tolist()) for i in range(300)]
    rows += [(i, [50] * 8) for i in range(300, 420)]  # many equal vectors
    rows += [(500, None), (505, [1, None]), (None, [1] * 8), (510, []), (515, [3, 4]), (520, [0] * 8), (520, [0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<int>").selectExpr("*", "1 AS cell", "'x' AS query")
    found = highest_products(df, F.col("vec_id") % 5 == 0, 5, **sizes).collect()
    assert sorted(map(tuple, found)) == _expected(rows, 5)


def test_few_rows(spark):
    one = spark.createDataFrame([(5, [1, 2])], "vec_id long, vector array<int>")
    assert highest_products(one, F.lit(True), 5).collect() == []
    assert highest_products(one.limit(0), F.lit(True), 5).collect() == []


def test_distant_groups_are_left_out():
    pivots = np.array([[100.0, 0], [-100, 0], [0, 100]])
    reach = _groups_to_search(np.array([[50.0, 0]]), pivots, np.array([10, 10, 10]), np.array([5.0, 5, 5]), 5)
    assert reach.tolist() == [[True, False, False]]
