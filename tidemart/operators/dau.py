"""Daily active devices (DAU).

A device is active on a UTC day when it opens at least one visit that day: a page view
with no previous page (an *entry page*). Devices are counted by ``mid``, never by user.
Each device's first visit of the day is the entry page with the smallest event time,
ties broken by the raw record text, so the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart import schemas
from tidemart.functions.timefmt import utc_date, utc_hour
from tidemart.operators.keyed import keep_first

_VISIT_VALUES = [c for c in schemas.PAGE_COLUMNS if c not in ("mid", "last_page_id")]


def with_day_hour(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``dt`` (UTC date) and ``hr`` (two-digit UTC hour) of the epoch-ms column ``ts``."""
    return df.withColumns({"dt": utc_date(F.col(ts)), "hr": utc_hour(F.col(ts))})


def entry_pages(pages: DataFrame) -> DataFrame:
    """Page views that open a visit: ``last_page_id`` absent or JSON null (not empty)."""
    return pages.where(F.col("last_page_id").isNull())


def daily_first_visit(entries: DataFrame, extra: tuple[str, ...] = (), per: tuple[str, ...] = ()) -> DataFrame:
    """One row per (dt, mid): the earliest entry by ``ts``, ties by the raw ``value``.

    ``entries`` are entry pages carrying the raw ``value``; ``extra`` names further input
    columns to keep (for example ``arrived_at``), and ``per`` columns that have first visits of
    their own (for example a batch).
    """
    keyed = with_day_hour(entries).drop("hr")
    best = keep_first(keyed, [*per, "dt", "mid"], ["ts", "value"], _VISIT_VALUES + list(extra))
    return best.withColumn("hr", utc_hour(F.col("ts"))).select(
        *schemas.FIRST_VISIT_COLUMNS, *extra, *per
    )


def first_arrival(entries: DataFrame) -> DataFrame:
    """One row per (dt, mid): the entry that arrived first (ties by raw text).

    This is what a plain stream keeps when later arrivals never replace a seen device.
    """
    keyed = with_day_hour(entries).drop("hr")
    best = keep_first(keyed, ["dt", "mid"], ["arrived_at", "value"], ["ts", "page_id", "user_id"])
    return best.withColumn("hr", utc_hour(F.col("ts"))).select("mid", "dt", "hr", "ts", "page_id", "user_id")


def resume_pairs(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """(dt, mid) pairs of ``arriving`` first visits that the stored table does not hold."""
    return arriving.select("dt", "mid").join(stored.select("dt", "mid"), ["dt", "mid"], "left_anti")


def stage_counts(pages: DataFrame) -> DataFrame:
    """Rows at each stage of the DAU job: page views, entry pages, daily first visits.

    One scan: count per (dt, mid) first, then sum; both levels aggregate partially.
    """
    per_device = with_day_hour(pages).groupBy("dt", "mid").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("last_page_id").isNull()).alias("entries"),
    )
    totals = per_device.agg(
        F.sum("pages").alias("pages"),
        F.sum("entries").alias("entries"),
        F.count_if(F.col("entries") > 0).alias("first_visits"),
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("pages").alias("stage"), F.coalesce(F.col("pages"), F.lit(0)).alias("rows")),
                F.struct(F.lit("entries").alias("stage"), F.coalesce(F.col("entries"), F.lit(0)).alias("rows")),
                F.struct(F.lit("first_visits").alias("stage"), F.col("first_visits").alias("rows")),
            )
        ).alias("s")
    ).select("s.stage", F.col("s.rows").cast(T.LongType()).alias("rows"))


def enrich_visits(visits: DataFrame, users: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add user gender and age and province name and codes to first visits.

    ``users`` is the typed user dimension (``id, gender, user_age``) and ``provinces`` the
    typed province dimension. Ids are matched on their decimal text, as the log sends
    them; a missing or unknown id leaves the attributes null and keeps the row.
    """
    u = users.select(
        F.col("id").cast(T.StringType()).alias("_user_key"),
        F.col("gender").alias("user_gender"),
        "user_age",
    )
    p = provinces.select(
        F.col("id").cast(T.StringType()).alias("_province_key"),
        F.col("name").alias("province_name"),
        F.col("iso_code").alias("province_iso_code"),
        F.col("iso_3166_2").alias("province_3166_2_code"),
        F.col("area_code").alias("province_area_code"),
    )
    joined = visits.join(u, visits["user_id"] == u["_user_key"], "left").join(
        p, visits["province_id"] == p["_province_key"], "left"
    )
    return joined.drop("_user_key", "_province_key")


def dau_wide(visits: DataFrame, users: DataFrame, provinces: DataFrame) -> DataFrame:
    """The 23-column DAU row: first visit plus user and province attributes."""
    return enrich_visits(visits, users, provinces).select(*schemas.DAU_WIDE_COLUMNS)
