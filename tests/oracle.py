"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import datetime
import decimal
import glob
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _plain(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize(None) if v.tzinfo is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _normal(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        else:
            out[c] = s.map(_plain).astype(object)
            out[c] = out[c].where(out[c].notna(), None)
    return out


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    frame = _normal(frame)
    rows = [tuple(None if (v is None or (isinstance(v, float) and pd.isna(v))) else v for v in r)
            for r in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, repr(v)) for v in r))


def assert_matches(result: DataFrame, expected: pd.DataFrame) -> None:
    got = result.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected[list(got.columns)])
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
