"""Which page view led to an order.

An order is credited to its buyer's last page view before it. Views and orders are brought
together per user and hour, so that a user with very many views is spread over tasks; what was
last viewed before an hour comes from one row per user and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.timefmt import MS_PER_HOUR, datetime_ms
from tidemart.operators.keyed import keep_first

_VIEW = "struct<mid:string,channel:string,page_ts:bigint>"


def credited_orders(headers: DataFrame, pages: DataFrame) -> DataFrame:
    """``headers`` (one row per order) with ``mid``, ``channel`` and ``page_ts`` of the credited view.

    ``pages`` are page views with their raw ``value``, which decides between views at one time: the
    smallest text counts. Users are compared as text. Orders without a user, a readable time or an
    earlier view stay, with nulls.
    """
    seen = keep_first(pages.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()), ["user_id", "ts"], ["value"], ["mid", "channel"])
    hour = lambda ms: F.floor(F.col(ms) / MS_PER_HOUR).alias("hour")
    views = seen.select("user_id", hour("ts"), F.col("ts").alias("at"), F.struct("mid", "channel", F.col("ts").alias("page_ts")).alias("view"))

    orders = headers.select(F.col("id").alias("order_id"), "user_id", "total_amount", datetime_ms(F.col("create_time")).alias("at"))
    placed = orders.where(F.col("user_id").isNotNull() & F.col("at").isNotNull()).select(F.col("user_id").cast("string").alias("user_id"), hour("at"), "at", "order_id")

    # The last view of each hour, carried to the later hours in which the user ordered.
    so_far = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    by_hour = views.groupBy("user_id", "hour").agg(F.max_by("view", "at").alias("view")).withColumn("ordered", F.lit(False))
    order_hours = placed.select("user_id", "hour").distinct().select("*", F.lit(None).cast(_VIEW).alias("view"), F.lit(True).alias("ordered"))
    hours = by_hour.unionByName(order_hours).groupBy("user_id", "hour").agg(F.max("view").alias("view"), F.max("ordered").alias("ordered"))
    carried = hours.withColumn("earlier", F.last("view", ignorenulls=True).over(so_far)).where("ordered").select("user_id", "hour", "earlier")

    # Within an hour, views at the time of an order come before it.
    until = Window.partitionBy("user_id", "hour").orderBy("at", F.col("order_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    events = placed.withColumn("view", F.lit(None).cast(_VIEW)).unionByName(views.withColumn("order_id", F.lit(None).cast("bigint")))
    in_hour = events.withColumn("view", F.last("view", ignorenulls=True).over(until)).where(F.col("order_id").isNotNull())
    credit = in_hour.join(carried, ["user_id", "hour"]).select("order_id", F.coalesce("view", "earlier").alias("view"))
    return orders.join(credit, "order_id", "left").select("order_id", "user_id", "total_amount", "view.mid", "view.channel", "view.page_ts")
