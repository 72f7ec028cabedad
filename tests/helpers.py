"""Comparison of Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["area_panel", "panel_raw", "indicator_export", "listed_areas", "area_aliases",
          "area_groups", "indicator_catalog"]


class Result:
    """Column names and rows of a DuckDB result, nulls kept as None."""

    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duck_query(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, [tuple(_norm(v) for v in r) for r in cur.fetchall()])


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(x) if isinstance(x, float) else str(x))
                 for x in row)


def rows_of(pdf: pd.DataFrame, columns):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def values_close(a, b, rtol=1e-7, atol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rtol, abs_tol=atol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def assert_matches(spark_df, expected: Result, keys=None, rtol=1e-7, atol=1e-9):
    """Same columns, same number of rows and equal values after sorting."""
    cols = list(spark_df.columns)
    assert cols == list(expected.columns), (cols, list(expected.columns))
    order = list(keys) if keys else cols
    idx = [cols.index(c) for c in order]
    got = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    g = sorted(got, key=lambda r: _sort_key([r[i] for i in idx]))
    e = sorted(expected.rows, key=lambda r: _sort_key([r[i] for i in idx]))
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for a, b in zip(g, e):
        assert all(values_close(x, y, rtol, atol) for x, y in zip(a, b)), (a, b)
