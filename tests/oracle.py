"""Comparing a job's DataFrame with DuckDB's answer to the job's reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, tuple):
            pass
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def spark_rows(df):
    cols = df.columns
    out = []
    for row in df.collect():
        d = row.asDict(recursive=False)
        for c in cols:
            x = d[c]
            if hasattr(x, "asDict"):
                d[c] = tuple(x)
        out.append(d)
    return cols, _rows(out, cols)


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, _rows([dict(zip(cols, r)) for r in rel.fetchall()], cols)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql, tol=1e-6, ordered=False):
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert list(scols) == list(dcols), f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}"
    if not ordered:
        srows = sorted(srows, key=_key)
        drows = sorted(drows, key=_key)
    bad = [(s, d) for s, d in zip(srows, drows) if not _close(s, d, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(srows)
