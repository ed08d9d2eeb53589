"""Row-multiset comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter

import duckdb

RAW_TABLES = ("app_log", "db_changes", "table_routes", "report_requests")

# Columns holding JSON text, compared as parsed JSON rather than as text.
JSON_COLUMNS = {"data"}


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01"))
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, column) for v in value)
    return value


def normalized(columns: list[str], rows) -> Counter:
    return Counter(tuple(_norm(v, c) for v, c in zip(row, columns)) for row in rows)


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark DataFrame and the SQL return the same rows (as multisets)."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duckdb_rows(folder, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    a, b = normalized(s_cols, s_rows), normalized(s_cols, d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (f"{sum(a.values())} spark rows vs {sum(b.values())} sql rows; "
            f"only in spark: {only_s}; only in sql: {only_d}")
