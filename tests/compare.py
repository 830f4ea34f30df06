"""Row-set comparison of Spark results with DuckDB or Python results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("universe", "feeds", "asset_profiles", "daily_history", "minute_bars", "quote_messages",
          "news_messages", "feed_docs", "model_replies")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def run_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, Decimal):
        return ("num", float(value))
    if isinstance(value, float):
        return ("num", None if math.isnan(value) else value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(norm(v) for v in value))
    if isinstance(value, dict):
        return ("dict", tuple(sorted((k, norm(v)) for k, v in value.items())))
    if hasattr(value, "asDict"):
        return norm(value.asDict())
    return ("v", value)


def close(a, b, tol=1e-9) -> bool:
    if a == b:
        return True
    if a[0] == "num" and b[0] == "num" and a[1] is not None and b[1] is not None:
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "list" and b[0] == "list" and len(a[1]) == len(b[1]):
        return all(close(x, y, tol) for x, y in zip(a[1], b[1]))
    return False


def _key(row):
    return repr(tuple(("num", round(v[1], 6)) if v[0] == "num" and v[1] is not None else v for v in row))


def diff_rows(actual: list[tuple], expected: list[tuple], tol=1e-9, show=5) -> list[str]:
    """Differences between two row multisets, compared after normalisation."""
    a = sorted((tuple(norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(norm(v) for v in r) for r in expected), key=_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for x, y in zip(a, e):
        if len(x) != len(y) or not all(close(p, q, tol) for p, q in zip(x, y)):
            problems.append(f"{x} != {y}")
            if len(problems) >= show:
                break
    return problems


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
