"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

WAREHOUSE_TABLES = (
    "lake_posts", "lake_drops", "raw_messages", "scrape_log", "image_files",
    "box_outputs", "detection_csv", "stored_detections", "detector_history",
)


def duckdb_over(tables_dir: str, tables=WAREHOUSE_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_rows, duck_rows, limit: int = 5):
    """Empty string when both row multisets agree, else a short description."""
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return ""
    only_a = [r for r in a if r not in b][:limit]
    only_b = [r for r in b if r not in a][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
