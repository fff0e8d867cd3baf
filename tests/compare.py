"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd


def duckdb_result(data_dir: Path, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in data_dir.glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def canonical(value, digits: int = 6) -> str:
    if value is None or value is pd.NaT:
        return "NULL"
    if isinstance(value, float):
        if math.isnan(value):
            return "NULL"
        value = round(value, digits)
        if value.is_integer():
            return str(int(value))
        return f"{value:.{digits}f}"
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(value).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, dt.date):
        return value.isoformat() + " 00:00:00"
    if isinstance(value, (bool,)):
        return str(value)
    try:
        if pd.isna(value):
            return "NULL"
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return canonical(value.item(), digits)
    return str(value)


def _value(v):
    """Floats stay floats (compared with a tolerance); everything else becomes canonical text."""
    if isinstance(v, float) and not math.isnan(v):
        return v
    if hasattr(v, "item") and not isinstance(v, (pd.Timestamp,)):
        try:
            item = v.item()
        except (ValueError, AttributeError):
            item = v
        if isinstance(item, float) and not math.isnan(item):
            return item
        if isinstance(item, int) and not isinstance(item, bool):
            return float(item)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return canonical(v)


def _sort_key(row):
    return tuple(("~" if isinstance(v, str) else f"{round(v, 2):.2f}") + (v if isinstance(v, str) else "")
                 for v in row)


def canonical_rows(df: pd.DataFrame, columns) -> list[tuple]:
    rows = [tuple(_value(v) for v in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, data_dir: Path, sql: str, rel: float = 1e-9, abs_tol: float = 1e-6):
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, sql)
    columns = list(got.columns)
    assert set(columns) == set(want.columns), (columns, list(want.columns))
    a = canonical_rows(got, columns)
    b = canonical_rows(want, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(u, v, rel, abs_tol) for u, v in zip(x, y)), f"\nspark : {x}\nduckdb: {y}"
