"""Every version of the dimension rows, with the time in which it was current.

Batches add their changes to a table stored by dimension; a version ends where the next one
begins, which readers work out per row. The result is the same for any split into batches and
for changes that are read out of order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.operators import cdc
from tidemart.session import new_run_dir
from tidemart.sources import streams, tables
from tidemart.streaming.jobs import finish, start
from tidemart.streaming.sinks import append_batch, read_table

CHANGES = "table_name string, id long, seq long, arrived_at timestamp, op string, data string"


def keep_history(
    raw_stream: DataFrame, read_routes: Callable[[], DataFrame], table: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Add the dimension changes of the change log stream to ``table``; see :func:`read_history`.

    The routing list is read for every batch.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = cdc.route(cdc.normalize(cdc.parse_changes(batch)), read_routes())
        append_batch(cdc.dimension_changes(routed), table, "table_name", batch_id)

    return start(raw_stream, handle, checkpoint, "dimension_history", once)


def versions(changes: DataFrame) -> DataFrame:
    """One row per version: ``table_name, id, valid_from, valid_to, deleted, data``.

    A change counts from its arrival until a change with a larger ``seq`` has arrived; one that
    arrives no earlier than such a change never counts. Changes in a row with the same data,
    compared as JSON whatever the order of its members, and the same ``deleted`` are one version.
    """
    row = Window.partitionBy("table_name", "id").orderBy("valid_from")
    counted = cdc.dimension_versions(changes).where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    content = F.struct((F.col("op") == "D").alias("deleted"), F.to_json(F.try_parse_json("data")).alias("json"))
    begun = (
        counted.withColumn("content", content)
        .withColumn("before", F.lag("content").over(row))
        .where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("content")))
    )
    return begun.select("table_name", "id", "valid_from", F.lead("valid_from").over(row).alias("valid_to"), "content.deleted", "data")


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The versions of all dimension rows; a filter on ``table_name`` or ``id`` reaches the scan."""
    stored = read_table(spark, table, CHANGES)
    return versions(spark.createDataFrame([], CHANGES) if stored is None else stored)


def dimension_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Follow the folder's change log; every version of its dimension rows."""
    run = new_run_dir(spark, "dimension_history")
    changes = streams.table_stream(spark, root, "db_changes")
    finish(keep_history(changes, lambda: tables.table_routes(spark, root), f"{run}/table", f"{run}/checkpoint"))
    return read_history(spark, f"{run}/table")
