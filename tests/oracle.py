"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("markets", "products", "volume_obs", "planned_drivers", "long_forecasts",
          "run_requests", "upload_lines", "lineitem", "part", "supplier", "nation", "region")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _sortable(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(records, digits):
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=_sortable)


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 6, ordered: bool = False,
                rel: float = 1e-9):
    cols = spark_df.columns
    got_raw = [tuple(r) for r in spark_df.collect()]
    con = duck(data_dir)
    rel_ = con.sql(sql)
    assert [c.lower() for c in rel_.columns] == [c.lower() for c in cols], (rel_.columns, cols)
    want_raw = rel_.fetchall()
    assert len(got_raw) == len(want_raw), (len(got_raw), len(want_raw))
    if ordered:
        got, want = [tuple(_norm(v, 12) for v in r) for r in got_raw], \
                    [tuple(_norm(v, 12) for v in r) for r in want_raw]
    else:
        got, want = rows_of(got_raw, 12), rows_of(want_raw, 12)
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                if math.isinf(a) or math.isinf(b):
                    assert a == b, (g, w)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=10 ** -digits), (g, w)
            else:
                assert a == b, (g, w)
