"""Builders for small warehouse folders written by the tests."""

from __future__ import annotations

import datetime as dt
import json

from tidemart import schemas

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM:SS'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def ms(text: str) -> int:
    return int(at(text).timestamp() * 1000)


def write_folder(spark, root: str, app_log=(), db_changes=(), table_routes=(), report_requests=()) -> str:
    """Write the four raw tables of a warehouse folder from Python rows."""
    tables = {
        "app_log": app_log,
        "db_changes": db_changes,
        "table_routes": table_routes,
        "report_requests": report_requests,
    }
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), schemas.RAW_TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def log(arrived: str, doc, partition: int = 0):
    """An app log row; ``doc`` is a dict (serialised) or raw text."""
    value = doc if isinstance(doc, str) or doc is None else json.dumps(doc)
    return (at(arrived), partition, value)


def change(seq: int, arrived: str, table: str, kind: str, data: dict | None, partition: int = 0):
    """A change-log row with an envelope of ``table``, ``kind`` and ``data``."""
    env = {"database": "shopdb", "table": table, "type": kind, "ts": 0}
    if data is not None:
        env["data"] = data
    return (seq, at(arrived), partition, json.dumps(env))


ROUTES = [
    ("order_info", "fact", None),
    ("order_detail", "fact", None),
    ("user_info", "dim", None),
    ("base_province", "dim", None),
]
