"""Watching the active device job as it runs, per hour of arrival.

Counts records, page views and entry pages as they arrive, and the devices that open their first
visit of a day. Devices are remembered per day in Spark's streaming state until 24 hours after
the day's end; entries that arrive later are counted apart and give no first visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.timefmt import MS_PER_DAY, utc_date
from tidemart.operators import logs
from tidemart.session import new_run_dir
from tidemart.sources import streams
from tidemart.streaming.jobs import JOIN_DISORDER, finish, start
from tidemart.streaming.sinks import append_batch, read_table

COUNTS = ["records", "page_views", "entries", "first_visits", "too_late"]
HOURS = "arrival_day date, arrival_hour timestamp, " + ", ".join(f"{c} long" for c in COUNTS)


def intake(raw_stream: DataFrame, disorder: str) -> DataFrame:
    """``arrived_at`` and a 0 or 1 for each of :data:`COUNTS`, for records and for first visits."""
    is_page = (F.col("status") == "ok") & F.col("has_page")
    is_entry = is_page & F.col("rec.page.last_page_id").isNull()
    day = utc_date(F.col("ts"))
    forgotten = F.timestamp_millis((F.unix_date(day).cast("long") + 2) * F.lit(MS_PER_DAY))
    late = F.coalesce(F.col("arrived_at") >= forgotten, F.lit(False))
    flag = lambda condition, name: condition.cast("long").alias(name)
    parsed = logs.parse_log(raw_stream.withWatermark("arrived_at", disorder))
    records = parsed.select("arrived_at", flag(F.lit(True), "records"), flag(is_page, "page_views"), flag(is_entry, "entries"), flag(F.lit(False), "first_visits"), flag(is_entry & late, "too_late"))

    # A day's devices are dropped once the watermark passes the time they are forgotten. Spark takes the
    # lesser of both watermarks, so entries dated in the future do not move it on.
    in_time = logs.parse_log(raw_stream).where(is_entry & ~late & day.isNotNull())
    in_time = in_time.select("mid", forgotten.alias("forgotten"), "arrived_at", F.current_timestamp().alias("read_at")).withWatermark("forgotten", disorder)
    # All rows of a batch have one current time: a device is new if its first batch is this one.
    seen = in_time.groupBy("forgotten", "mid").agg(F.min(F.struct("read_at", "arrived_at")).alias("first"))
    firsts = seen.where(F.col("first.read_at") == F.current_timestamp()).select(F.col("first.arrived_at").alias("arrived_at"))
    return records.unionByName(firsts.select("arrived_at", *[F.lit(int(c == "first_visits")).cast("long").alias(c) for c in COUNTS]))


def watch_intake(raw_stream: DataFrame, table: str, checkpoint: str, disorder: str = JOIN_DISORDER, once: bool = True) -> StreamingQuery:
    """Add each batch's counts per hour of arrival to ``table``; see :func:`read_intake`.

    Records may be read out of arrival order by ``disorder``; an entry read later than that still
    counts while its day's devices are remembered. The clock must not go back between batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", "arrived_at")
        counts = batch.groupBy(hour.alias("arrival_hour")).agg(*[F.sum(c).alias(c) for c in COUNTS])
        append_batch(counts.withColumn("arrival_day", F.to_date("arrival_hour")), table, "arrival_day", batch_id)

    return start(intake(raw_stream, disorder), handle, checkpoint, "dau_intake", once, mode="update")


def read_intake(spark: SparkSession, table: str) -> DataFrame:
    """One row per hour of arrival: records, page views, entries, first visits and entries too late."""
    stored = read_table(spark, table, HOURS)
    if stored is None:
        stored = spark.createDataFrame([], HOURS)
    return stored.groupBy("arrival_hour").agg(*[F.sum(c).alias(c) for c in COUNTS])


def dau_intake_job(spark: SparkSession, root: str) -> DataFrame:
    """Follow the folder's app log, which is stored in arrival order; its counts per hour of arrival."""
    run = new_run_dir(spark, "dau_intake")
    finish(watch_intake(streams.table_stream(spark, root, "app_log"), f"{run}/table", f"{run}/checkpoint", disorder="1 millisecond"))
    return read_intake(spark, f"{run}/table")
