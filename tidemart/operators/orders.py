"""Order headers, order lines and the wide order table.

Headers (``order_info``) and lines (``order_detail``) arrive as insert streams of the
change log, in either order. A wide order row is one line joined to its header and
enriched with the buyer's gender and age and the province's name and codes; its
``create_time`` is the line's, but ``create_date`` and ``create_hour`` are the header's.

Repeated inserts (copies with a new ``seq``) carry the same data; values always come
from the copy with the smallest ``seq``. A live join holds each side for 24 hours of
arrival, so a line is only emitted when some copy of it and some copy of its header
arrived at most 24 hours apart (:func:`arrival_matched_lines`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart import schemas
from tidemart.functions.lenient import evaluated_once, integer_or_null, integer_or_zero, money_or_zero
from tidemart.functions.timefmt import datetime_date, datetime_hour
from tidemart.operators.keyed import keep_first

HEADER_ROUTE = "DWD_ORDER_INFO_I_1018"
LINE_ROUTE = "DWD_ORDER_DETAIL_I_1018"
JOIN_WINDOW = dt.timedelta(hours=24)

HEADER_VALUES = [
    "user_id", "province_id", "order_status",
    "total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
    "freight_fee", "freight_fee_reduce",
    "create_time", "operate_time", "expire_time", "refundable_time",
]
LINE_VALUES = [
    "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time",
    "split_total_amount", "split_activity_amount", "split_coupon_amount",
]
ENRICH_COLUMNS = [
    "id", "user_id", "province_id", "create_date", "create_hour", "user_gender", "user_age",
    "province_name", "province_area_code", "province_3166_2_code", "province_iso_code",
]


def decode_headers(facts: DataFrame, route: str = HEADER_ROUTE) -> DataFrame:
    """Typed order headers (plus ``arrived_at``) from the header insert stream.

    Integers accept quoted integers; the six amounts read numbers or numeric text and
    are 0 when absent or not numeric (``feight_fee`` is renamed ``freight_fee``).
    Headers without an integer ``id`` are dropped.
    """
    routed = facts.where(F.col("route") == route).select("seq", "arrived_at", "data")
    d = F.col("row")
    return (
        evaluated_once(routed, row=F.from_json(F.col("data"), schemas.ORDER_INFO_DATA))
        .select(
            "seq", "arrived_at",
            integer_or_null(d["id"]).alias("id"),
            integer_or_null(d["user_id"]).alias("user_id"),
            integer_or_null(d["province_id"]).alias("province_id"),
            d["order_status"].alias("order_status"),
            money_or_zero(d["total_amount"]).alias("total_amount"),
            money_or_zero(d["activity_reduce_amount"]).alias("activity_reduce_amount"),
            money_or_zero(d["coupon_reduce_amount"]).alias("coupon_reduce_amount"),
            money_or_zero(d["original_total_amount"]).alias("original_total_amount"),
            money_or_zero(d["feight_fee"]).alias("freight_fee"),
            money_or_zero(d["feight_fee_reduce"]).alias("freight_fee_reduce"),
            d["create_time"].alias("create_time"),
            d["operate_time"].alias("operate_time"),
            d["expire_time"].alias("expire_time"),
            d["refundable_time"].alias("refundable_time"),
        )
        .where(F.col("id").isNotNull())
    )


def decode_lines(facts: DataFrame, route: str = LINE_ROUTE) -> DataFrame:
    """Typed order lines (plus ``arrived_at``) from the line insert stream.

    ``sku_num`` is 0 when absent or not an integer; amounts are 0 when absent or not
    numeric. Lines without an integer ``id`` are dropped.
    """
    routed = facts.where(F.col("route") == route).select("seq", "arrived_at", "data")
    d = F.col("row")
    return (
        evaluated_once(routed, row=F.from_json(F.col("data"), schemas.ORDER_DETAIL_DATA))
        .select(
            "seq", "arrived_at",
            integer_or_null(d["id"]).alias("id"),
            integer_or_null(d["order_id"]).alias("order_id"),
            integer_or_null(d["sku_id"]).alias("sku_id"),
            d["sku_name"].alias("sku_name"),
            money_or_zero(d["order_price"]).alias("order_price"),
            integer_or_zero(d["sku_num"]).alias("sku_num"),
            d["create_time"].alias("create_time"),
            money_or_zero(d["split_total_amount"]).alias("split_total_amount"),
            money_or_zero(d["split_activity_amount"]).alias("split_activity_amount"),
            money_or_zero(d["split_coupon_amount"]).alias("split_coupon_amount"),
        )
        .where(F.col("id").isNotNull())
    )


def first_copies(rows: DataFrame, values: list[str]) -> DataFrame:
    """One row per ``id``: the copy with the smallest ``seq``, with its ``arrived_at``."""
    return keep_first(rows, ["id"], ["seq"], ["seq", "arrived_at", *values])


def enrich_headers(headers: DataFrame, users: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add creation day and hour, buyer gender and age, and province name and codes.

    ``headers`` holds one row per id. Unknown or null user and province ids leave the
    attributes null.
    """
    u = users.select(F.col("id").alias("_user_key"), F.col("gender").alias("user_gender"), "user_age")
    p = provinces.select(
        F.col("id").alias("_province_key"),
        F.col("name").alias("province_name"),
        F.col("area_code").alias("province_area_code"),
        F.col("iso_3166_2").alias("province_3166_2_code"),
        F.col("iso_code").alias("province_iso_code"),
    )
    dated = headers.withColumns({
        "create_date": datetime_date(F.col("create_time")),
        "create_hour": datetime_hour(F.col("create_time")),
    })
    return (
        dated.join(u, dated["user_id"] == u["_user_key"], "left")
        .join(p, dated["province_id"] == p["_province_key"], "left")
        .drop("_user_key", "_province_key")
    )


def wide_rows(lines: DataFrame, enriched_headers: DataFrame) -> DataFrame:
    """The 30-column wide order rows: each line (one per id) joined to its header."""
    h = enriched_headers.select(
        F.col("id").alias("_header_id"),
        *[c for c in HEADER_VALUES if c != "create_time"],
        "create_date", "create_hour",
        "province_name", "province_area_code", "province_3166_2_code", "province_iso_code",
        "user_gender", "user_age",
    )
    line = lines.select(F.col("id").alias("detail_id"), *LINE_VALUES)
    return line.join(h, line["order_id"] == h["_header_id"], "inner").select(*schemas.ORDER_WIDE_COLUMNS)


def arrival_matched_lines(
    lines: DataFrame, headers: DataFrame, window: dt.timedelta = JOIN_WINDOW
) -> DataFrame:
    """Line ids with some copy arriving within ``window`` of some copy of their header.

    ``lines`` and ``headers`` hold every copy. This is an equi-join on the order id with
    a range condition on arrival, so each order's copies meet only each other.
    """
    seconds = int(window.total_seconds())
    line = lines.select(F.col("id").alias("detail_id"), "order_id", F.col("arrived_at").alias("_line_at"))
    head = headers.select(F.col("id").alias("_header_id"), F.col("arrived_at").alias("_header_at"))
    gap = F.abs(F.unix_micros("_line_at") - F.unix_micros("_header_at"))
    cond = (line["order_id"] == head["_header_id"]) & (gap <= F.lit(seconds * 1_000_000))
    return line.join(head, cond, "inner").select("detail_id").distinct()


def order_match(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order id seen on either side: has_header, distinct line count and status."""
    h = headers.select(F.col("id").alias("order_id")).distinct().withColumn("has_header", F.lit(True))
    per_line = lines.where(F.col("order_id").isNotNull()).select("order_id", "id").distinct()
    line_counts = per_line.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    joined = h.join(line_counts, "order_id", "full_outer")
    has_header = F.coalesce(F.col("has_header"), F.lit(False))
    lines_n = F.coalesce(F.col("lines"), F.lit(0)).cast(T.LongType())
    status = (
        F.when(has_header & (lines_n > 0), "matched").when(has_header, "header_only").otherwise("line_only")
    )
    return joined.select("order_id", has_header.alias("has_header"), lines_n.alias("lines"), status.alias("status"))


def orphan_lines(first_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines whose order id is null or names no header: the wide table never holds them."""
    ids = headers.select(F.col("id").alias("order_id"))
    return first_lines.join(ids, "order_id", "left_anti").select(
        F.col("id").alias("detail_id"), "order_id", "arrived_at"
    )


def late_arrivals(
    first_lines: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
    matched: DataFrame,
) -> DataFrame:
    """Lines with a header that never met it within the join window.

    ``gap_seconds`` is the line's earliest arrival minus its header's earliest arrival,
    in whole seconds toward zero (negative when the line came first).
    """
    line_at = lines.groupBy("id").agg(F.min("arrived_at").alias("_line_at"))
    head_at = headers.groupBy(F.col("id").alias("order_id")).agg(F.min("arrived_at").alias("_header_at"))
    unmatched = first_lines.select(F.col("id").alias("detail_id"), "order_id").join(
        matched, "detail_id", "left_anti"
    )
    gap = (F.unix_micros("_line_at") - F.unix_micros("_header_at")) / F.lit(1_000_000)
    return (
        unmatched.join(head_at, "order_id", "inner")
        .join(line_at, unmatched["detail_id"] == line_at["id"], "inner")
        .select("detail_id", "order_id", F.when(gap >= 0, F.floor(gap)).otherwise(F.ceil(gap)).cast(T.LongType()).alias("gap_seconds"))
    )


def reconcile(headers: DataFrame, wide: DataFrame, late: DataFrame) -> DataFrame:
    """Orders whose lines in the wide order table do not add up to the header's amount.

    ``headers`` holds one enriched row per order and ``late`` the lines that arrived too late to be
    joined (:func:`late_arrivals`). Amounts are without freight. ``gap`` is positive when the table
    lacks money; an order without stored lines lacks all of it.
    """
    exact = lambda amount: amount.cast("decimal(28,2)")
    stored = wide.groupBy("order_id").agg(F.sum("split_total_amount").alias("stored"), F.count(F.lit(1)).alias("stored_lines"))
    missed = late.groupBy("order_id").agg(F.count(F.lit(1)).alias("late_lines"))
    due = exact(F.col("original_total_amount")) - F.col("activity_reduce_amount") - F.col("coupon_reduce_amount")
    orders = headers.select(F.col("id").alias("order_id"), "create_date", exact(due).alias("header_amount"))
    amounts = orders.join(stored, "order_id", "left").join(missed, "order_id", "left").select(
        *orders.columns, exact(F.coalesce("stored", F.lit(0))).alias("stored_amount"),
        *[F.coalesce(c, F.lit(0)).cast(T.LongType()).alias(c) for c in ("stored_lines", "late_lines")],
    )
    gap = exact(F.col("header_amount") - F.col("stored_amount"))
    return amounts.select("order_id", "create_date", "header_amount", "stored_amount", gap.alias("gap"), "stored_lines", "late_lines").where("gap != 0")
