"""The warehouse's streaming jobs.

Each job reads a raw topic as a stream (Kafka in production, Parquet files offline),
does its work per micro-batch in ``foreachBatch`` and writes replay-safe outputs (see
:mod:`tidemart.streaming.sinks`). Progress is committed to the checkpoint only after a
batch's writes succeed, and a failed write fails the batch, so a stopped job restarts
from its checkpoint without losing or repeating output.

* :func:`split_log` - app log -> error, start, page, display and action topics plus a
  quarantine of unreadable records.
* :func:`route_changes` - change log -> per-table fact streams and latest-row dimension
  tables, re-reading the routing list every batch.
* :func:`build_dau` - app log -> DAU table partitioned by day, earliest entry winning.
* :func:`build_order_wide` - header and line insert streams -> wide order table, as a
  stream-stream join holding each side 24 hours of arrival.
* :func:`maintain_hour_counts` and :func:`keep_first_arrivals` - live DAU counters.

The functions named after queries at the end run a job over a warehouse folder to
completion (``availableNow``) in a fresh folder under ``spark.checkpoint.dir`` and return
what the job wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemart import schemas
from tidemart.functions.timefmt import as_date
from tidemart.operators import cdc, dau, dimensions, logs, orders
from tidemart.operators.keyed import keep_first
from tidemart.session import materialize, new_run_dir
from tidemart.sources import streams, tables
from tidemart.streaming.sinks import append_batch, read_merged, read_table, read_topics, write_topics

BATCH_INTERVAL = "5 seconds"
# The order join pairs headers and lines that arrive at most so long after each other. Records
# of different topic partitions may be read out of arrival order by as much as the disorder.
JOIN_WINDOW, JOIN_DISORDER = "24 hours", "10 minutes"

# A provider of the current dimension rows (``table_name, id, seq, op, data``); jobs call
# it once per micro-batch so enrichment sees dimension changes made while they run.
DimensionSource = Callable[[], DataFrame]


def start(stream: DataFrame, handler, checkpoint: str, name: str, once: bool, mode: str = "append") -> StreamingQuery:
    writer = (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=BATCH_INTERVAL)
    return writer.start()


def finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


# ---- app log split -----------------------------------------------------------------------


def split_log(raw_stream: DataFrame, out: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Split the app log stream into topic folders under ``out``.

    All six outputs come from one parse of each record (one ``explode``), written in one
    job per batch; a replayed batch overwrites its own folders.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = logs.split_records(logs.parse_log(batch), with_rejects=True)
        write_topics(records, out, batch_id)

    return start(raw_stream, handle, checkpoint, "log_split", once)


def split_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows delivered to each of the six outputs (0 for an empty output)."""
    written = read_topics(spark, out)
    counts = written.agg(*[
        F.count_if(F.col("topic") == topic).alias(name) for name, topic in logs.OUTPUT_TOPICS.items()
    ])
    rows = F.array(*[
        F.struct(F.lit(name).alias("output"), F.col(name).cast(T.LongType()).alias("rows"))
        for name in logs.OUTPUT_TOPICS
    ])
    return counts.select(F.explode(rows).alias("r")).select("r.output", "r.rows")


# ---- change routing ------------------------------------------------------------------------

DIMENSION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("data", T.StringType()),
])


def route_changes(
    raw_stream: DataFrame,
    read_routes: Callable[[], DataFrame],
    facts_out: str,
    dims_table: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Route the change log: fact data to ``facts_out/topic=<route>``, dimension rows upserted
    into ``dims_table`` (partitioned by table, latest ``seq`` per id). The routing list is
    re-read every batch, so a table listed while the job runs is routed from then on."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = cdc.route(cdc.normalize(cdc.parse_changes(batch)), read_routes())
        routed = routed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fact_rows = cdc.facts(routed).select(F.col("route").alias("topic"), F.col("data").alias("value"))
            write_topics(fact_rows, facts_out, batch_id)
            append_batch(cdc.dimensions(cdc.dimension_changes(routed)), dims_table, "table_name", batch_id)
        finally:
            routed.unpersist()

    return start(raw_stream, handle, checkpoint, "cdc_route", once)


def stored_dimensions(spark: SparkSession, dims_table: str) -> DataFrame:
    """The dimension table maintained by :func:`route_changes`."""
    table = read_merged(spark, dims_table, DIMENSION_SCHEMA, ["table_name", "id"], ["seq"], largest=True)
    return table if table is not None else spark.createDataFrame([], DIMENSION_SCHEMA)


def route_counts(spark: SparkSession, facts_out: str, dims_table: str) -> DataFrame:
    """Records per fact route, and ids per dimension table as ``DIM:<TABLE>``."""
    fact_counts = read_topics(spark, facts_out).groupBy(F.col("topic").alias("route")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    dim_counts = stored_dimensions(spark, dims_table).groupBy(
        F.concat(F.lit("DIM:"), F.upper("table_name")).alias("route")
    ).agg(F.count(F.lit(1)).alias("rows"))
    return fact_counts.unionByName(dim_counts)


# ---- DAU -----------------------------------------------------------------------------------

def dau_table_schema() -> T.StructType:
    fields = []
    for c in schemas.DAU_WIDE_COLUMNS:
        kind = {"during_time": T.LongType(), "user_age": T.IntegerType(), "dt": T.DateType(), "ts": T.LongType()}
        fields.append(T.StructField(c, kind.get(c, T.StringType())))
    fields.append(T.StructField("value", T.StringType()))
    return T.StructType(fields)


def batch_first_visits(batch: DataFrame) -> DataFrame:
    """First visits per (dt, mid) within one batch of raw records, raw text kept."""
    pages = logs.log_pages(logs.parse_log(batch), keep=("value", "arrived_at"))
    return dau.daily_first_visit(dau.entry_pages(pages), extra=("value",))


def build_dau(
    raw_stream: DataFrame,
    dimension_source: DimensionSource,
    table: str,
    checkpoint: str,
    as_of: dt.date,
    once: bool = True,
) -> StreamingQuery:
    """Maintain the DAU table at ``table``: one row per (dt, mid), partitioned by ``dt``.

    Each batch's first visits are enriched and added; on reading, the earliest entry of a
    device and day wins, so a late record carrying an earlier entry replaces the stored row.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        dims = dimension_source()
        users, provinces = dimensions.user_dim(dims, as_of), dimensions.province_dim(dims)
        rows = dau.enrich_visits(batch_first_visits(batch), users, provinces)
        append_batch(rows.select(*schemas.DAU_WIDE_COLUMNS, "value"), table, "dt", batch_id)

    return start(raw_stream, handle, checkpoint, "dau", once)


def read_dau_table(spark: SparkSession, table: str) -> DataFrame:
    stored = read_merged(spark, table, dau_table_schema(), ["dt", "mid"], ["ts", "value"])
    if stored is None:
        stored = spark.createDataFrame([], dau_table_schema())
    return stored.select(*schemas.DAU_WIDE_COLUMNS)


def maintain_hour_counts(raw_stream: DataFrame, state_table: str, counts_table: str, checkpoint: str,
                         once: bool = True) -> StreamingQuery:
    """Keep per (dt, hr) active-device counts current after every batch.

    The first-visit table (earliest entry per device and day) is the state; after each
    merge the counts of the touched days are recomputed from it and their partitions
    rewritten, so a late earlier entry moves its device to the earlier hour.
    """
    state_schema = T.StructType([
        T.StructField("dt", T.DateType()), T.StructField("mid", T.StringType()),
        T.StructField("ts", T.LongType()), T.StructField("value", T.StringType()),
        T.StructField("hr", T.StringType()),
    ])

    def handle(batch: DataFrame, batch_id: int) -> None:
        visits = batch_first_visits(batch).select("dt", "mid", "ts", "value", "hr")
        append_batch(visits, state_table, "dt", batch_id)
        state = read_merged(batch.sparkSession, state_table, state_schema, ["dt", "mid"], ["ts", "value"])
        if state is None:
            return
        # The days of this batch come from its folders. Equality lets Spark skip all other days' files.
        written = read_table(batch.sparkSession, state_table, "dt date, batch long")
        days = written.where(F.col("batch") == batch_id).select("dt").distinct()
        touched = state.join(days, "dt", "left_semi").unionByName(state.where(F.col("dt").isNull()))
        counts = touched.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("devices"))
        (counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt").parquet(counts_table))

    return start(raw_stream, handle, checkpoint, "dau_hour_counts", once)


def keep_first_arrivals(raw_stream: DataFrame, table: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep the first-arriving entry page per (dt, mid); later arrivals never replace it."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages = logs.log_pages(logs.parse_log(batch), keep=("value", "arrived_at"))
        entries = dau.with_day_hour(dau.entry_pages(pages))
        first = entries.select("dt", "mid", "hr", "ts", "page_id", "user_id", "arrived_at", "value")
        first = keep_first(first, ["dt", "mid"], ["arrived_at", "value"], ["hr", "ts", "page_id", "user_id", "arrived_at", "value"])
        append_batch(first, table, "dt", batch_id)

    return start(raw_stream, handle, checkpoint, "dau_first_arrival", once)


# ---- wide orders ---------------------------------------------------------------------------


def order_insert_streams(changes_stream: DataFrame, routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded header and line insert streams (all copies), routed by ``routes``."""
    facts = cdc.facts(cdc.route(cdc.normalize(cdc.parse_changes(changes_stream)), routes))
    return orders.decode_headers(facts), orders.decode_lines(facts)


def order_pairs(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Copies of headers (columns ``h_*``) and lines (``l_*``) that arrived within 24 hours of each other.

    Both may be streams or tables.
    """
    h = headers.withWatermark("arrived_at", JOIN_DISORDER).select(
        *[F.col(c).alias(f"h_{c}") for c in headers.columns]
    )
    ln = lines.withWatermark("arrived_at", JOIN_DISORDER).select(
        *[F.col(c).alias(f"l_{c}") for c in lines.columns]
    )
    window = F.expr(f"INTERVAL {JOIN_WINDOW}")
    return ln.join(
        h,
        (ln["l_order_id"] == h["h_id"])
        & (ln["l_arrived_at"] >= h["h_arrived_at"] - window)
        & (ln["l_arrived_at"] <= h["h_arrived_at"] + window),
        "inner",
    )


def paired_orders(pairs: DataFrame, users: DataFrame, provinces: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Enriched wide order rows from :func:`order_pairs`, one per line (and ``per`` columns).

    A line's row is its copy with the smallest ``seq``, joined to the header's.
    """
    keys = [*per, "l_id"]
    first = keep_first(pairs, keys, ["l_seq", "h_seq"], [c for c in pairs.columns if c not in keys])
    first = first.withColumnsRenamed({c: c[2:] for c in first.columns if c.startswith("h_")})
    wide = orders.enrich_headers(first, users, provinces)
    from_line = {"detail_id": "l_id", **{c: f"l_{c}" for c in orders.LINE_VALUES}}
    return wide.select(
        *[F.col(from_line.get(c, c)).alias(c) for c in schemas.ORDER_WIDE_COLUMNS],
        F.col("l_seq").alias("line_seq"), F.col("seq").alias("header_seq"), *per,
    )


def build_order_wide(
    changes_stream: DataFrame,
    routes: DataFrame,
    dimension_source: DimensionSource,
    table: str,
    checkpoint: str,
    as_of: dt.date,
    once: bool = True,
) -> StreamingQuery:
    """Join header and line insert streams into the wide order table at ``table``.

    A stream-stream inner join on the order id: a pair joins only when the two arrived at
    most 24 hours apart, in either order, and each side is held in state for that long (and
    the few minutes that partitions may be out of step). Matched rows are enriched
    with the current dimensions and merged by ``detail_id`` into a table partitioned by
    the header's ``create_date``; copies of a line collapse to the smallest ``seq``.
    """
    pairs = order_pairs(*order_insert_streams(changes_stream, routes))

    def handle(batch: DataFrame, batch_id: int) -> None:
        dims = dimension_source()
        rows = paired_orders(batch, dimensions.user_dim(dims, as_of), dimensions.province_dim(dims))
        append_batch(rows, table, "create_date", batch_id)

    return start(pairs, handle, checkpoint, "order_wide", once)


def order_table_schema() -> T.StructType:
    money = T.DecimalType(18, 2)
    kinds = {
        "detail_id": T.LongType(), "order_id": T.LongType(), "sku_id": T.LongType(), "sku_num": T.LongType(),
        "province_id": T.LongType(), "user_id": T.LongType(), "user_age": T.IntegerType(),
        "create_date": T.DateType(),
    }
    amounts = {"order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount",
               "total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
               "freight_fee", "freight_fee_reduce"}
    fields = [T.StructField(c, money if c in amounts else kinds.get(c, T.StringType())) for c in schemas.ORDER_WIDE_COLUMNS]
    fields += [T.StructField("line_seq", T.LongType()), T.StructField("header_seq", T.LongType())]
    return T.StructType(fields)


def read_order_table(spark: SparkSession, table: str) -> DataFrame:
    stored = read_merged(spark, table, order_table_schema(), ["detail_id"], ["line_seq", "header_seq"])
    if stored is None:
        stored = spark.createDataFrame([], order_table_schema())
    return stored.select(*schemas.ORDER_WIDE_COLUMNS)


# ---- queries over a warehouse folder -------------------------------------------------------


def _changes_dimensions(spark: SparkSession, root: str) -> DimensionSource:
    """Current dimensions of the folder's change log, written once, by table."""
    routed = cdc.route(cdc.normalize(cdc.parse_changes(tables.db_changes(spark, root))), tables.table_routes(spark, root))
    stored = materialize(cdc.dimensions(cdc.dimension_changes(routed)), partition_by="table_name")
    return lambda: stored


def log_split_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the log split over the folder's app log; rows delivered per output."""
    run = new_run_dir(spark, "log_split")
    finish(split_log(streams.table_stream(spark, root, "app_log"), f"{run}/topics", f"{run}/checkpoint"))
    return split_counts(spark, f"{run}/topics")


def log_fanout_write(spark: SparkSession, root: str) -> DataFrame:
    """Deliver the five log outputs to a folder per topic; returns what was delivered."""
    run = new_run_dir(spark, "log_fanout")
    records = logs.split_records(logs.parse_log(tables.app_log(spark, root)))
    write_topics(records, f"{run}/topics", 0)
    return read_topics(spark, f"{run}/topics").select("topic", "value")


def cdc_route_job(spark: SparkSession, root: str) -> DataFrame:
    """Run change routing over the folder's change log; records per route."""
    run = new_run_dir(spark, "cdc_route")
    finish(route_changes(
        streams.table_stream(spark, root, "db_changes"),
        lambda: tables.table_routes(spark, root),
        f"{run}/facts", f"{run}/dimensions", f"{run}/checkpoint",
    ))
    return route_counts(spark, f"{run}/facts", f"{run}/dimensions")


def _run_dau(spark: SparkSession, root: str, as_of: dt.date) -> str:
    run = new_run_dir(spark, "dau")
    finish(build_dau(streams.table_stream(spark, root, "app_log"), _changes_dimensions(spark, root),
                      f"{run}/table", f"{run}/checkpoint", as_of))
    return f"{run}/table"


def dau_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 2, 1)) -> DataFrame:
    """Build the DAU table from the folder's app log; returns the stored table."""
    return read_dau_table(spark, _run_dau(spark, root, as_of))



def day_scan(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 1, 15)) -> DataFrame:
    """Devices stored for ``day`` in a first-visit table partitioned by ``dt``."""
    run = new_run_dir(spark, "day_scan")
    entries = dau.entry_pages(logs.log_pages(logs.parse_log(tables.app_log(spark, root)), keep=("value", "arrived_at")))
    visits = dau.daily_first_visit(entries)
    visits.write.partitionBy("dt").parquet(f"{run}/table")
    return scan_day(spark, f"{run}/table", visits.schema, as_date(day))


def scan_day(spark: SparkSession, table: str, schema: T.StructType, day: dt.date) -> DataFrame:
    """``mid`` of the rows stored for ``day``; only that partition is read, and a missing
    day (or table) gives no rows."""
    stored = read_table(spark, table, schema)
    if stored is None:
        return spark.createDataFrame([], "mid string")
    return stored.where(F.col("dt") == F.lit(day)).select("mid")


def dau_hour_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the live hour counters over the folder's app log; the counts they hold."""
    run = new_run_dir(spark, "dau_hour_counts")
    finish(maintain_hour_counts(streams.table_stream(spark, root, "app_log"), f"{run}/state",
                                 f"{run}/counts", f"{run}/checkpoint"))
    counts = read_table(spark, f"{run}/counts", "hr string, devices long, dt date")
    if counts is None:
        return spark.createDataFrame([], "dt date, hr string, devices long")
    return counts.select("dt", "hr", "devices")


def dau_first_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Run the first-arrival stream over the folder's app log; the devices it kept."""
    run = new_run_dir(spark, "dau_first_arrival")
    finish(keep_first_arrivals(streams.table_stream(spark, root, "app_log"), f"{run}/table", f"{run}/checkpoint"))
    schema = "mid string, hr string, ts long, page_id string, user_id string, arrived_at timestamp, value string, dt date"
    stored = read_merged(spark, f"{run}/table", T.StructType.fromDDL(schema), ["dt", "mid"], ["arrived_at", "value"])
    if stored is None:
        return spark.createDataFrame([], "mid string, dt date, hr string, ts long, page_id string, user_id string")
    return stored.select("mid", "dt", "hr", "ts", "page_id", "user_id")


def _run_orders(spark: SparkSession, root: str, as_of: dt.date) -> str:
    run = new_run_dir(spark, "order_wide")
    finish(build_order_wide(
        streams.table_stream(spark, root, "db_changes"),
        tables.table_routes(spark, root),
        _changes_dimensions(spark, root),
        f"{run}/table", f"{run}/checkpoint", as_of,
    ))
    return f"{run}/table"


def order_wide_job(spark: SparkSession, root: str, as_of: dt.date = dt.date(2024, 2, 1)) -> DataFrame:
    """Run the order join over the folder's change log; returns the wide order table."""
    return read_order_table(spark, _run_orders(spark, root, as_of))
