"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime

import duckdb
import pandas as pd


def data_dir(scale: str) -> str:
    """Folder of one scale's tables (``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def compare(df, sql: str, tables_dir: str, ignore: tuple[str, ...] = ()) -> tuple[bool, str]:
    """Same columns (in order) and the same multiset of rows."""
    con = duckdb_over(tables_dir)
    expected = con.execute(sql).df()
    columns = [c for c in df.columns if c not in ignore]
    if list(expected.columns) != list(df.columns):
        return False, f"columns differ: spark={df.columns} sql={list(expected.columns)}"
    got = _rows([r.asDict() for r in df.collect()], columns)
    want = _rows(expected.to_dict("records"), columns)
    if got == want:
        return True, f"{len(got)} rows equal"
    got_set, want_set = set(got), set(want)
    missing = [r for r in want if r not in got_set][:3]
    extra = [r for r in got if r not in want_set][:3]
    return False, f"spark={len(got)} sql={len(want)} missing={missing} extra={extra}"
