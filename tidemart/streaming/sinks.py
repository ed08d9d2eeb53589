"""Replay-safe sinks for ``foreachBatch``.

Structured Streaming re-runs a micro-batch with the same ``batch_id`` and the same input
after a failure, and records the batch as done only after ``foreachBatch`` returns. The
sinks below make a re-run harmless:

* :func:`write_topics` writes each batch's records under ``topic=<t>/batch=<id>`` and
  overwrites exactly those folders, so a replayed batch replaces its own output.
* :func:`append_batch` adds a batch's rows to a keyed table the same way, in folders of its
  own, and :func:`read_merged` keeps one row per key when the table is read. A batch never
  rewrites rows of another one, so a crash cannot lose stored rows, and a small batch
  costs no more than its own rows. Merging is idempotent and order-independent: a replay,
  a restart or a different batch split gives the same table.
* :func:`compact` writes the merged rows as a new table, for a job to go on with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemart.operators.keyed import keep_first


# Topic files that a task writes side by side, and the size of their row groups, which it holds in memory.
OPEN_TOPICS, ROW_GROUP_BYTES = 16, 32 << 20


def write_topics(records: DataFrame, path: str, batch_id: int) -> None:
    """Deliver ``(topic, value)`` records to a folder per topic, one sub-folder per batch.

    A task keeps a file open for each of its first :data:`OPEN_TOPICS` topics, so it need not sort
    its records by topic: its memory does not grow with them.
    """
    conf, key = records.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, OPEN_TOPICS)
    try:
        (
            records.select("topic", F.lit(batch_id).alias("batch"), "value")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("parquet.block.size", ROW_GROUP_BYTES)
            .partitionBy("topic", "batch")
            .parquet(path)
        )
    finally:
        conf.set(key, before)


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    """Everything delivered by :func:`write_topics`: ``topic, batch, value``."""
    schema = "topic string, batch long, value string"
    found = read_table(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found.select("topic", "batch", "value")


def read_table(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Read a Parquet table with a declared schema; None when it does not exist yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_batch(batch: DataFrame, path: str, partition_column: str, batch_id: int | None = None) -> None:
    """Add the rows of one batch to the table at ``path``, partitioned by ``partition_column``.

    A batch that is written again replaces exactly its own earlier rows. Without ``batch_id`` the
    rows name their batches themselves, in a column ``batch``: that loads many batches at once.
    """
    (
        batch.withColumn("batch", (F.col("batch") if batch_id is None else F.lit(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column, "batch")
        .parquet(path)
    )


def read_merged(
    spark: SparkSession, path: str, schema: StructType | str, keys: Sequence[str], order_by: Sequence[str], largest: bool = False
) -> DataFrame | None:
    """The table that :func:`append_batch` keeps at ``path``, one row per ``keys``.

    Of rows that share a key, the one that sorts first by ``order_by`` (last with ``largest``)
    counts. Filters on the partition column and on keys reach the scan. None without a table.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    stored = read_table(spark, path, StructType([*schema.fields, StructField("batch", LongType())]))
    if stored is None:
        return None
    columns = [c for c in schema.names if c not in keys]
    return keep_first(stored, list(keys), list(order_by), columns, largest=largest).select(*schema.names)


def compact(merged: DataFrame, path: str, partition_column: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``merged`` (rows of :func:`read_merged`) as a new table at ``path``, in few files.

    A partition of n rows gets at most n / ``rows_per_file`` files, rounded up; a large one is
    written by several tasks. The old table is only read: its readers see every row once while
    this runs, and it stays as it is if this stops. A job whose streams are stopped can go on with
    the new table and its old checkpoint: later batches are merged with the compacted rows.
    """
    sizes = merged.groupBy(F.col(partition_column).alias("_part")).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    placed = merged.join(sizes, merged[partition_column].eqNullSafe(sizes["_part"])).withColumn("_file", F.pmod(F.xxhash64(*merged.columns), "_files"))
    append_batch(placed.repartition(partition_column, "_file").drop("_part", "_files", "_file"), path, partition_column, -1)
