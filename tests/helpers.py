"""Comparison helpers: Spark results against DuckDB reference SQL or plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("roster", "crumb_messages", "crumb_payloads", "stop_pages", "stop_messages",
          "trip", "breadcrumb", "stop_event", "tsv_lines")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 7)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 7)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def same_multiset(got: list[tuple], expected: list[tuple]) -> str | None:
    """None when equal as multisets, else a short description of the difference."""
    cg, ce = Counter(got), Counter(expected)
    if cg == ce:
        return None
    missing = list((ce - cg).elements())[:3]
    extra = list((cg - ce).elements())[:3]
    return f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
