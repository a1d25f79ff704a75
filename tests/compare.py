"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

from kitbase.sources.tables import table_path


def duckdb_result(tables_dir: str, names: list[str], sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{table_path(tables_dir, n)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    return v


def _sort_key(row: tuple) -> tuple:
    """Order rows by their values with floats coarsened, so float noise does not reorder them."""
    def k(x):
        if isinstance(x, float):
            return (False, f"{x:.6g}")
        if isinstance(x, int) and not isinstance(x, bool):
            return (False, f"{float(x):.6g}")
        return (x is None, str(x))
    return tuple(k(x) for x in row) + tuple((x is None, repr(x)) for x in row)


def _same(a, b) -> bool:
    """Equal values; numbers within a relative 1e-9 (summation order differs between engines)."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) \
            and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x)
                         for x in rec))
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    columns = list(spark_df.columns)
    assert list(duck_df.columns) == columns, (list(duck_df.columns), columns)
    got = rows(spark_df.toPandas(), columns)
    want = rows(duck_df, columns)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if not _same(g, w)]
    assert not diff, diff[:5]
