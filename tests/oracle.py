"""Compare Spark results with portable SQL statements of the same results, run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("news_events", "event_lines", "export_files")


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (2, round(v, 6)))
        elif isinstance(v, bool):
            out.append((3, int(v)))
        elif isinstance(v, int):
            out.append((2, v))
        else:
            out.append((4, str(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> int:
    """Spark result equals the SQL result as a multiset, with float tolerance."""
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    ocols, want = run_sql(data_dir, sql)
    assert ocols == cols, f"columns differ: {ocols} vs {cols}"
    want = [tuple(_norm(v) for v in r) for r in want]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    got.sort(key=_sort_key)
    want.sort(key=_sort_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), f"row differs:\n spark {g}\n sql   {w}"
    return len(got)


def assert_frames_close(a, b, rel: float = 1e-9) -> int:
    """Two DataFrames hold the same multiset of rows, floats within ``rel``."""
    assert a.columns == b.columns, f"columns differ: {a.columns} vs {b.columns}"
    return assert_rows_close(a.collect(), b.collect(), rel)


def assert_rows_close(a, b, rel: float = 1e-9) -> int:
    """Two lists of rows are the same multiset, floats within ``rel``."""
    left = sorted((tuple(_norm(v) for v in r) for r in a), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in b), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for g, w in zip(left, right):
        assert all(_close(x, y, rel) for x, y in zip(g, w)), f"row differs:\n {g}\n {w}"
    return len(left)
