"""Current orders with the money paid and refunded, kept up to date from the change log.

Status changes, payments and refunds come as separate fact streams, in any order. Each batch
adds what it knows about an order, a payment or a refund to one keyed table; readers keep the
row that counts of each. Orders go by the time of the change in the shop, not by its place in
the log, so a late or repeated insert never sets an order back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.lenient import evaluated_once, integer_or_null, money_or_zero
from tidemart.functions.timefmt import datetime_date
from tidemart.operators import cdc
from tidemart.operators.keyed import keep_first
from tidemart.session import new_run_dir
from tidemart.sources import streams, tables
from tidemart.streaming.jobs import finish, start
from tidemart.streaming.sinks import append_batch, read_merged

#: Source tables and operations that tell about an order, and what their rows are.
EVENT_KINDS = {"order_info": ("order", "IUD"), "payment_info": ("payment", "I"), "refund_payment": ("refund", "I")}

_DATA = "id string, order_id string, user_id string, order_status string, operate_time string, total_amount variant"
# Of the rows with one kind and id, the largest by these columns counts.
_RANK = ["changed_at", "deleted", "nth"]
_VALUES = [*_RANK, "order_id", "user_id", "order_status", "amount"]
EVENTS = "kind string, id long, changed_at string, deleted boolean, nth long, order_id long, user_id long, order_status string, amount decimal(18,2)"


def order_events(facts: DataFrame) -> DataFrame:
    """What routed ``facts`` tell about orders, payments and refunds, one row per kind and id.

    An order's row is its change with the latest ``operate_time`` (an unreadable one is
    earliest), then a delete, then the largest ``seq``. A payment's or refund's row is the one
    with the smallest ``seq``. Rows without an integer id are left out.
    """
    kind = F.lit(None).cast("string")
    for table, (name, operations) in EVENT_KINDS.items():
        kind = F.when((F.col("table_name") == table) & F.col("op").isin(*operations), name).otherwise(kind)
    told = facts.select(kind.alias("kind"), "op", "seq", "data").where(F.col("kind").isNotNull())
    d, is_order = F.col("row"), F.col("kind") == "order"
    events = evaluated_once(told, row=F.from_json("data", _DATA)).select(
        "kind", integer_or_null(d["id"]).alias("id"),
        F.when(is_order & datetime_date(d["operate_time"]).isNotNull(), d["operate_time"]).otherwise("").alias("changed_at"),
        (is_order & (F.col("op") == "D")).alias("deleted"),
        F.when(is_order, F.col("seq")).otherwise(-F.col("seq")).alias("nth"),
        integer_or_null(d["order_id"]).alias("order_id"), integer_or_null(d["user_id"]).alias("user_id"),
        d["order_status"].alias("order_status"), money_or_zero(d["total_amount"]).alias("amount"),
    ).where(F.col("id").isNotNull())
    return keep_first(events, ["kind", "id"], _RANK, _VALUES, largest=True)


def track_orders(
    raw_stream: DataFrame, read_routes: Callable[[], DataFrame], table: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep the table of order events at ``table`` current, partitioned by kind; see :func:`read_orders`."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        facts = cdc.facts(cdc.route(cdc.normalize(cdc.parse_changes(batch)), read_routes()))
        append_batch(order_events(facts), table, "kind", batch_id)

    return start(raw_stream, handle, checkpoint, "order_lifecycle", once)


def read_orders(spark: SparkSession, table: str) -> DataFrame:
    """One current row per order: order_id, user_id, order_status, total_amount, deleted, paid_amount, refunded_amount.

    Deleted orders stay as rows. Payments and refunds of unknown orders give no row; their money
    counts as soon as the order is known.
    """
    events = read_merged(spark, table, EVENTS, ["kind", "id"], _RANK, largest=True)
    if events is None:
        events = spark.createDataFrame([], EVENTS)
    money = events.where("kind != 'order'").groupBy("order_id").agg(*[
        F.sum(F.when(F.col("kind") == kind, F.col("amount"))).alias(name) for kind, name in (("payment", "paid"), ("refund", "refunded"))
    ])
    orders = events.where("kind = 'order'").select(F.col("id").alias("order_id"), "user_id", "order_status", F.col("amount").alias("total_amount"), "deleted")
    exact = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(28,2)").alias(f"{name}_amount")
    return orders.join(money, "order_id", "left").select(*orders.columns, exact("paid"), exact("refunded"))


def order_lifecycle_job(spark: SparkSession, root: str) -> DataFrame:
    """Follow the folder's change log; every order as it stands in the end, with the money paid and refunded."""
    run = new_run_dir(spark, "order_lifecycle")
    changes = streams.table_stream(spark, root, "db_changes")
    finish(track_orders(changes, lambda: tables.table_routes(spark, root), f"{run}/table", f"{run}/checkpoint"))
    return read_orders(spark, f"{run}/table")
