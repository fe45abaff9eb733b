"""Comparing Spark results with DuckDB reference SQL over the same tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["topic_log", "send_log", "group_commits", "line_files", "order_requests", "catalog_snapshots",
          "metric_scrapes", "events", "conversations"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def rows_of(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return rows_of(con.execute(sql).fetchall())
