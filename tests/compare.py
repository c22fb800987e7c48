"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["landed_trips", "calendar_days", "weather_days", "api_pages", "extract_sources", "extract_cursors"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {only_a}\nsql-only {only_b}"
