"""Comparing a query's rows with comparison SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

TABLES = ("monitored_sites", "lookup_requests", "recorded_responses", "call_log", "air_quality_history")
SQL_DIRS = [Path(__file__).resolve().parents[1] / "airloom" / "plans" / "sql", Path(__file__).resolve().parents[1] / "airloom" / "streaming" / "sql"]


def sql_for(name: str) -> str | None:
    for d in SQL_DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p.read_text()
    return None


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(spark_rows, spark_cols, duck_cols, duck_rows_):
    """Multiset equality of rows (column order by name), floats to 6 decimals."""
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (spark_cols, duck_cols)
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows_), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark {x}\n sql   {y}"
