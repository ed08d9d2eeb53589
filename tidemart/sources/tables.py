"""Batch readers for the raw tables of a warehouse folder.

A warehouse folder holds one Parquet table per raw input: ``app_log``, ``db_changes``,
``table_routes`` and ``report_requests``. Every read passes a declared schema, so nothing
is inferred and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart import schemas


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` inside warehouse folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(root, name))


def app_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_log")


def db_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "db_changes")


def table_routes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "table_routes")


def report_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_requests")

