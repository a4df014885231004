"""Helpers comparing Spark results with DuckDB statements or plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["silver_prices", "sheet_rows", "fetch_log", "csv_lines"]


def duck(data_dir: str, sql: str):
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
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, float(f"{v:.6g}"), v)
    if isinstance(v, decimal.Decimal):
        return (2, float(f"{float(v):.6g}"), float(v))
    if isinstance(v, int):
        return (2, float(v), float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (5, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (6, str(v))


def canon(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str):
    cols, expected = duck(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = canon(spark_rows(df))
    want = canon(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not mismatches, mismatches[:5]


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        if len(a) == 3 and len(b) == 3 and a[0] == 2 and b[0] == 2:
            return math.isclose(a[2], b[2], rel_tol=1e-9, abs_tol=1e-12)
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
