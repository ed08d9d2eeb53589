"""Loading stored tables from history, and merging their files.

History is loaded as the streaming jobs would have written it day by day: one batch per UTC day
of arrival, all in one Spark job. A batch that is loaded again replaces itself, and the streaming
jobs can go on with the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart import schemas
from tidemart.operators import dau, dimensions
from tidemart.plans.warehouse import AGES_AS_OF, Warehouse
from tidemart.session import new_run_dir
from tidemart.streaming.jobs import (
    dau_table_schema, order_pairs, order_table_schema, paired_orders, read_dau_table, read_order_table,
)
from tidemart.streaming.sinks import append_batch, compact, read_merged, read_table


# The batch that the two table queries write a second time.
REPLAYED_DAY = dt.date(2024, 1, 15)


def _arrival_day(arrived_at: Column) -> Column:
    return F.floor(F.unix_millis(arrived_at) / 86_400_000)


def load_visits(w: Warehouse, table: str, days: str = "true") -> None:
    """Load the active device table with the app log's entries, one batch per day of arrival.

    ``days`` is a SQL condition on ``batch``, the day's number since 1970, to load only some.
    """
    entries = w.entries.withColumn("batch", _arrival_day(F.col("arrived_at"))).where(days)
    visits = dau.daily_first_visit(entries, extra=("value",), per=("batch",))
    rows = dau.enrich_visits(visits, w.users, w.provinces)
    append_batch(rows.select(*schemas.DAU_WIDE_COLUMNS, "value", "batch"), table, "dt")


def load_orders(w: Warehouse, table: str, days: str = "true") -> None:
    """Load the wide order table; a line is in the batch of the day on which it met its header."""
    met = F.greatest("l_arrived_at", "h_arrived_at")
    pairs = order_pairs(w.header_copies, w.line_copies).withColumn("batch", _arrival_day(met)).where(days)
    append_batch(paired_orders(pairs, w.users, w.provinces, per=("batch",)), table, "create_date")


def _load_with_replay(load, w: Warehouse, table: str, day: dt.date) -> None:
    load(w, table)
    load(w, table, f"batch = {(day - dt.date(1970, 1, 1)).days}")


def dau_table_write(spark: SparkSession, root: str, as_of: dt.date = AGES_AS_OF, replayed: dt.date = REPLAYED_DAY) -> DataFrame:
    """The active device table (key columns) merged from batches by day of arrival, one of them written twice."""
    table = f"{new_run_dir(spark, 'dau_table')}/table"
    _load_with_replay(load_visits, Warehouse(spark, root, as_of), table, replayed)
    return read_dau_table(spark, table).select("mid", "dt", "ts", "page_id", "user_gender", "province_name")


def order_table_write(spark: SparkSession, root: str, as_of: dt.date = AGES_AS_OF, replayed: dt.date = REPLAYED_DAY) -> DataFrame:
    """The wide order table (key columns) merged from batches by day of arrival, one of them written twice."""
    table = f"{new_run_dir(spark, 'order_table')}/table"
    _load_with_replay(load_orders, Warehouse(spark, root, as_of), table, replayed)
    return read_order_table(spark, table).select("detail_id", "create_date", "order_id", "split_total_amount")


def table_compaction_job(spark: SparkSession, root: str, as_of: dt.date = AGES_AS_OF) -> DataFrame:
    """Load both stored tables in batches, merge the files of every day, and tell rows and files per day."""
    run, w = new_run_dir(spark, "compaction"), Warehouse(spark, root, as_of)
    found = []
    for name, load, schema, day, keys, order in (
        ("dau", load_visits, dau_table_schema(), "dt", ["dt", "mid"], ["ts", "value"]),
        ("order_wide", load_orders, order_table_schema(), "create_date", ["detail_id"], ["line_seq", "header_seq"]),
    ):
        load(w, f"{run}/{name}")
        merged = read_merged(spark, f"{run}/{name}", schema, keys, order)
        if merged is not None:
            compact(merged, f"{run}/{name}_merged", day)
        stored = read_table(spark, f"{run}/{name}_merged", schema)
        stored = spark.createDataFrame([], schema).withColumn("file", F.lit("")) if stored is None else stored.withColumn("file", F.col("_metadata.file_path"))
        found.append(stored.groupBy(F.lit(name).alias("table_name"), F.col(day).alias("day")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("file").alias("files")
        ))
    return found[0].unionByName(found[1])
