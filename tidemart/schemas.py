"""Declared schemas: raw tables, JSON payloads and output column orders.

Nothing is inferred. JSON payloads are read with string leaves so a number and a quoted
number read alike; :mod:`tidemart.functions.lenient` converts them afterwards.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# ---- raw tables -------------------------------------------------------------------------

APP_LOG = T.StructType([
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("value", S),
])

DB_CHANGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("value", S),
])

TABLE_ROUTES = T.StructType([
    T.StructField("table_name", S),
    T.StructField("kind", S),
    T.StructField("listed_at", T.TimestampType()),
])

REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("endpoint", S),
    T.StructField("td", S),
    T.StructField("item_name", S),
    T.StructField("dim", S),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
])

RAW_TABLES = {
    "app_log": APP_LOG,
    "db_changes": DB_CHANGES,
    "table_routes": TABLE_ROUTES,
    "report_requests": REPORT_REQUESTS,
}

# ---- JSON payloads ----------------------------------------------------------------------



def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


LOG_COMMON = _strings("mid", "uid", "ar", "ch", "is_new", "md", "os", "vc", "ba")
LOG_PAGE = _strings("page_id", "last_page_id", "item", "item_type", "source_type", "during_time")
LOG_DISPLAY = _strings("display_type", "item", "item_type", "order", "pos_id")
LOG_ACTION = _strings("action_id", "item", "item_type", "ts")
LOG_START = _strings("entry", "open_ad_id", "loading_time", "open_ad_ms", "open_ad_skip_ms")

LOG_RECORD = T.StructType([
    T.StructField("common", LOG_COMMON),
    T.StructField("ts", S),
    T.StructField("page", LOG_PAGE),
    # Elements stay JSON text until they are read one by one: an odd one must not spoil the others.
    T.StructField("displays", T.ArrayType(S)),
    T.StructField("actions", T.ArrayType(S)),
    T.StructField("start", LOG_START),
    T.StructField("err", S),
])

# The change envelope; ``data`` stays JSON text until its table is known.
CHANGE_ENVELOPE = T.StructType([
    T.StructField("table", S),
    T.StructField("type", S),
    T.StructField("data", S),
])


def _with_amounts(*amounts: str, texts: tuple[str, ...]) -> T.StructType:
    """Amounts are read as variants: as text, a long one would lose its cents."""
    return T.StructType([*_strings(*texts).fields, *[T.StructField(n, T.VariantType()) for n in amounts]])


ORDER_INFO_DATA = _with_amounts(
    "total_amount", "activity_reduce_amount", "coupon_reduce_amount", "original_total_amount",
    "feight_fee", "feight_fee_reduce",
    texts=("id", "user_id", "province_id", "order_status", "create_time", "operate_time", "expire_time", "refundable_time"),
)

ORDER_DETAIL_DATA = _with_amounts(
    "order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount",
    texts=("id", "order_id", "sku_id", "sku_name", "sku_num", "create_time"),
)

USER_DATA = _strings("gender", "birthday")
PROVINCE_DATA = _strings("name", "area_code", "iso_code", "iso_3166_2")
ID_ONLY = _strings("id")

# ---- output column orders ---------------------------------------------------------------

DEVICE_COLUMNS = [
    "mid", "user_id", "province_id", "channel", "is_new",
    "model", "operate_system", "version_code", "brand",
]
PAGE_COLUMNS = DEVICE_COLUMNS + [
    "page_id", "last_page_id", "page_item", "page_item_type", "during_time", "source_type", "ts",
]
DISPLAY_COLUMNS = PAGE_COLUMNS + [
    "display_type", "display_item", "display_item_type", "display_order", "display_pos_id",
]
ACTION_COLUMNS = PAGE_COLUMNS + ["action_id", "action_item", "action_item_type", "action_ts"]
START_COLUMNS = DEVICE_COLUMNS + [
    "entry", "open_ad_id", "loading_time_ms", "open_ad_ms", "open_ad_skip_ms", "ts",
]
FIRST_VISIT_COLUMNS = [c for c in PAGE_COLUMNS if c != "last_page_id"] + ["dt", "hr"]
DAU_WIDE_COLUMNS = [c for c in PAGE_COLUMNS if c not in ("last_page_id", "ts")] + [
    "user_gender", "user_age",
    "province_name", "province_iso_code", "province_3166_2_code", "province_area_code",
    "dt", "hr", "ts",
]
ORDER_WIDE_COLUMNS = [
    "detail_id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time",
    "split_total_amount", "split_activity_amount", "split_coupon_amount",
    "province_id", "user_id", "order_status", "total_amount", "activity_reduce_amount",
    "coupon_reduce_amount", "original_total_amount", "freight_fee", "freight_fee_reduce",
    "expire_time", "refundable_time", "operate_time",
    "create_date", "create_hour",
    "province_name", "province_area_code", "province_3166_2_code", "province_iso_code",
    "user_gender", "user_age",
]
