"""Compare a Spark result with check SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _missing(x) -> bool:
    """pandas shows null as None, NaN or NaT depending on dtype; treat all alike."""
    if isinstance(x, (list, tuple, bytes, bytearray, dict)) or hasattr(x, "__len__") and not isinstance(x, str):
        return False
    return bool(pd.isna(x))


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if _missing(x) else x) for x in rec))
    return out


def _key_part(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and v.is_integer():
        v = int(v)
    return (1, str(v))


def _key(row):
    return tuple(_key_part(v) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9):
    """Assert equal row sets: same columns, same rows by key, floats within ``rel``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a = sorted(_rows(got, cols), key=lambda r: _key([r[cols.index(k)] for k in key]))
    b = sorted(_rows(expected, cols), key=lambda r: _key([r[cols.index(k)] for k in key]))
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
