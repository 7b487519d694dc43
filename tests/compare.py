"""Comparison of DataFrame results with DuckDB reference SQL over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("exposures", "campaigns", "users", "profile_updates", "prospects")


def data_dir(name: str) -> str:
    """A folder of the test tables: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _round_key(row):
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def assert_same_rows(spark_df, sql: str, folder: str, ordered: bool = False):
    """The DataFrame and the DuckDB query give the same columns and rows."""
    con = duck(folder)
    rel = con.execute(sql)
    d_cols = [c[0] for c in rel.description]
    d_rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    s_cols = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert s_cols == d_cols, f"columns {s_cols} != {d_cols}"
    assert len(s_rows) == len(d_rows), f"{len(s_rows)} rows != {len(d_rows)}"
    if not ordered:
        s_rows = sorted(s_rows, key=lambda r: _key(_round_key(r)))
        d_rows = sorted(d_rows, key=lambda r: _key(_round_key(r)))
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"
