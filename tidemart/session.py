"""Spark session defaults and the shared work folder.

Jobs that write tables (stream sinks, staged merges, checkpoints) keep them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be shared by all
executors (HDFS, S3, a network mount); the library never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every tidemart job is written for.
#  * UTC sessions, so datetime text parses the same on every executor.
#  * AQE re-plans at run time: it coalesces small shuffle partitions, splits skewed join
#    partitions, and turns a join into a broadcast only after measuring the smaller side.
#  * Static (estimate-based) broadcasts are off: a side is broadcast only once its real
#    size is known.
#  * Streaming state (the order join) lives in RocksDB with changelog checkpoints, so it
#    spills to local disk instead of filling the executor heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tidemart",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with tidemart's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: tidemart needs a shared folder for its "
            "tables, stream checkpoints and staged merges"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under ``<spark.checkpoint.dir>/tidemart``."""
    return "/".join([checkpoint_root(spark), "tidemart", *parts])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return work_dir(spark, job, uuid.uuid4().hex)


def materialize(df, partition_by: str | None = None):
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    Used where one derived table feeds several branches of a plan (dimensions, the lines
    of the days a batch of reports asks about): it is computed once, and the read-back
    has no lineage, so a lost executor never forces recomputing the upstream plan. This
    is a single computation, unlike an RDD checkpoint of an uncached plan. With
    ``partition_by``, readers filtering on that column read only their partitions.
    """
    spark = df.sparkSession
    path = work_dir(spark, "tables", uuid.uuid4().hex)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
