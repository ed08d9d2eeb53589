"""How products do, from being shown to being sold.

Impressions, views and cart actions come from the app log, sales from the wide order table.
Each source becomes rows of the same measures, and one aggregation brings them together, so a
product needs to occur in only one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart import schemas
from tidemart.functions.timefmt import utc_date
from tidemart.operators.logs import elements
from tidemart.session import materialize

#: Measures of the app log, in order.
LOG_MEASURES = ["impressions", "views", "cart_adds"]


def app_events(parsed: DataFrame) -> DataFrame:
    """One row per product shown, viewed or put in the cart on a page: day, sku_id and the measures.

    ``parsed`` is the parsed app log. All events of a record come from one pass over it.
    """
    rec, is_sku = F.col("rec"), lambda item: item["item_type"] == "sku_id"

    def event(item: Column, measure: str) -> Column:
        counts = [F.lit(int(name == measure)).cast("bigint").alias(name) for name in LOG_MEASURES]
        return F.struct(item["item"].alias("sku_id"), *counts)

    none = F.array().cast(f"array<struct<sku_id:string,{','.join(f'{name}:bigint' for name in LOG_MEASURES)}>>")
    shown = F.transform(F.filter(elements(rec["displays"], schemas.LOG_DISPLAY), is_sku), lambda d: event(d, "impressions"))
    added = F.filter(elements(rec["actions"], schemas.LOG_ACTION), lambda a: is_sku(a) & (a["action_id"] == "cart_add"))
    viewed = F.when(is_sku(rec["page"]) & (rec["page"]["page_id"] == "good_detail"), F.array(event(rec["page"], "views")))
    events = F.concat(*[F.coalesce(part, none) for part in (shown, viewed, F.transform(added, lambda a: event(a, "cart_adds")))])
    pages = parsed.where((F.col("status") == "ok") & F.col("has_page"))
    return pages.select(utc_date(F.col("ts")).alias("day"), F.inline(events))


def product_days(parsed: DataFrame, wide: DataFrame) -> DataFrame:
    """One row per day and product that was shown, viewed, put in the cart or ordered.

    ``wide`` holds wide order rows; their day is the order's. Product ids are compared as text,
    as sent. Rows without a day or product are left out; repeated log records count each time.
    """
    amount = "decimal(28,2)"
    seen = app_events(parsed).select("*", *[F.lit(0).cast(kind).alias(name) for name, kind in (("order_lines", "bigint"), ("quantity", "bigint"), ("amount", amount))])
    sold = wide.select(
        F.col("create_date").alias("day"), F.col("sku_id").cast("string").alias("sku_id"), *[F.lit(0).cast("bigint").alias(name) for name in LOG_MEASURES],
        F.lit(1).cast("bigint").alias("order_lines"), F.col("sku_num").alias("quantity"), F.col("split_total_amount").cast(amount).alias("amount"),
    )
    measures = seen.unionByName(sold).where(F.col("day").isNotNull() & F.col("sku_id").isNotNull())
    return measures.groupBy("day", "sku_id").agg(
        *[F.sum(name).alias(name) for name in (*LOG_MEASURES, "order_lines", "quantity")], F.sum("amount").cast(amount).alias("amount")
    )


def bought_together(wide: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with ``lift``: how much more often than by chance.

    A product counts once per order, however many lines it has. An order of n products gives
    n(n-1)/2 pairs; they are joined, never gathered, so a very large order is split over tasks.
    """
    baskets = materialize(wide.where(F.col("sku_id").isNotNull()).select("order_id", "sku_id").distinct())
    side = lambda name: baskets.select("order_id", F.col("sku_id").alias(f"sku_{name}"))
    pairs = side("a").join(side("b"), "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))
    sold = baskets.groupBy("sku_id").agg(F.count(F.lit(1)).alias("orders"))
    totals = lambda name: sold.select(F.col("sku_id").alias(f"sku_{name}"), F.col("orders").alias(f"orders_{name}"))
    every = baskets.select("order_id").distinct().count()
    lift = F.col("orders") * F.lit(float(every)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(totals("a"), "sku_a").join(totals("b"), "sku_b").select(
        "sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift")
    )
