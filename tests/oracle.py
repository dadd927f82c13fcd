"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, decimal.Decimal, np.number)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, (datetime.date, pd.Timestamp)):
        t = pd.Timestamp(v)
        return str(t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(repr(_norm(x)) for x in r) for r in df.itertuples(index=False))


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con.sql(sql).df()


def assert_matches(spark_df, data_dir: str, sql: str) -> None:
    got = spark_df.toPandas()
    exp = duckdb_result(data_dir, sql)
    assert list(got.columns) == list(exp.columns)
    a, b = rows(got), rows(exp)
    assert len(a) == len(b)
    assert a == b
