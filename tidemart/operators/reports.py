"""The warehouse's reports: DAU, keyword sales, paged search and dashboard tiles.

Every report takes DataFrames (first visits, page views, wide orders, report calls), so
it runs the same over tables computed in batch or over the tables the streaming jobs
maintain. Reports that answer many logged calls at once group identical searches
first and join the answers back, rather than running one Spark job per call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.text import highlight, query_tokens, tokens
from tidemart.functions.timefmt import MS_PER_HOUR, date_text, datetime_date
from tidemart.functions.lenient import integer_or_null
from tidemart.operators.dau import with_day_hour
from tidemart.operators.keyed import keep_first
from tidemart.operators.search import match_names
from tidemart.session import materialize

AMOUNT = T.DecimalType(28, 2)

# Report labels shown to users: buyer genders, and the three age bands in their order.
GENDER_LABELS = {"F": "女", "M": "男"}
AGE_BANDS = [(1, "20岁以下", None, 20), (2, "20到29岁", 20, 30), (3, "30岁以上", 30, None)]

# The report API keeps the 100 groups with most lines (and has at most 24 hours).
TOP_GROUPS = 100
DEFAULT_PAGE_SIZE = 20


def _day(day: dt.date) -> Column:
    return F.lit(day).cast(T.DateType())


# ---- DAU ---------------------------------------------------------------------------------


def dau_total(visits: DataFrame, day: dt.date) -> DataFrame:
    """One row: ``dt`` and the number of devices active on it (0 when none)."""
    n = visits.where(F.col("dt") == _day(day)).agg(F.count(F.lit(1)).alias("devices"))
    return n.select(_day(day).alias("dt"), "devices")


def dau_by_hour(visits: DataFrame, day: dt.date) -> DataFrame:
    """Devices active on ``day`` by hour of their first entry; empty hours omitted."""
    return (
        visits.where(F.col("dt") == _day(day))
        .groupBy("hr")
        .agg(F.count(F.lit(1)).alias("devices"))
    )


def dau_hour_series(visits: DataFrame, day: dt.date) -> DataFrame:
    """All 24 hours '00'..'23' of ``day`` with their device counts, 0 when empty."""
    hours = dau_by_hour(visits, day).agg(F.map_from_entries(F.collect_list(F.struct("hr", "devices"))).alias("m"))
    all_hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))
    return hours.select(F.explode(all_hours).alias("hr"), "m").select(
        "hr", F.coalesce(F.col("m")[F.col("hr")], F.lit(0)).cast(T.LongType()).alias("devices")
    )


def dau_realtime(visits: DataFrame, day: dt.date) -> DataFrame:
    """The DAU report: ``dauTotal`` for ``day``, then its hours (``dauTd``) and the previous
    day's hours (``dauYd``). At most 48 hour rows are gathered into one row to attach the
    total, so the total row exists even for a day without data."""
    prev = day - dt.timedelta(days=1)
    hours = (
        visits.where(F.col("dt").isin(_day(day), _day(prev)))
        .groupBy("dt", "hr")
        .agg(F.count(F.lit(1)).alias("devices"))
    )
    gathered = hours.agg(F.collect_list(F.struct("dt", "hr", "devices")).alias("h"))
    today = F.filter("h", lambda x: x["dt"] == _day(day))
    yesterday = F.filter("h", lambda x: x["dt"] == _day(prev))
    total = F.aggregate(today, F.lit(0).cast(T.LongType()), lambda acc, x: acc + x["devices"])
    row = "struct<series:string,hr:string,devices:bigint>"
    rows = F.concat(
        F.array(F.struct(F.lit("dauTotal").alias("series"), F.lit(None).cast("string").alias("hr"), total.alias("devices"))),
        F.transform(today, lambda x: F.struct(F.lit("dauTd").alias("series"), x["hr"].alias("hr"), x["devices"].alias("devices"))),
        F.transform(yesterday, lambda x: F.struct(F.lit("dauYd").alias("series"), x["hr"].alias("hr"), x["devices"].alias("devices"))),
    ).cast(f"array<{row}>")
    return gathered.select(F.explode(rows).alias("r")).select("r.series", "r.hr", "r.devices")


def dau_requests(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """Answer every ``dauRealtime`` call with its day's total and the previous day's.

    A ``td`` that is not a ``yyyy-MM-dd`` date gives null totals.
    """
    per_day = visits.groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
    calls = requests.where(F.col("endpoint") == "dauRealtime").select(
        "request_id", date_text(F.col("td")).alias("day")
    )
    today = per_day.select(F.col("dt").alias("_d1"), F.col("n").alias("_n1"))
    yday = per_day.select(F.col("dt").alias("_d0"), F.col("n").alias("_n0"))
    joined = calls.join(today, calls["day"] == today["_d1"], "left").join(
        yday, F.date_sub(calls["day"], 1) == yday["_d0"], "left"
    )
    valid = F.col("day").isNotNull()
    return joined.select(
        "request_id",
        F.when(valid, F.coalesce("_n1", F.lit(0))).cast(T.LongType()).alias("total"),
        F.when(valid, F.coalesce("_n0", F.lit(0))).cast(T.LongType()).alias("yesterday_total"),
    )


# ---- dashboard tiles ---------------------------------------------------------------------


def pv_by_hour(pages: DataFrame) -> DataFrame:
    """Page views per UTC day and hour, repeated records included."""
    return with_day_hour(pages).groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("page_views"))


def uv_by_hour(pages: DataFrame) -> DataFrame:
    """Distinct devices with page views per UTC day and hour (two-level aggregation)."""
    per_device = with_day_hour(pages).select("dt", "hr", "mid").distinct()
    return per_device.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("devices"))


def visits_by_day(entries: DataFrame) -> DataFrame:
    """Visits (entry page views) and active devices per UTC day."""
    per_device = with_day_hour(entries).groupBy("dt", "mid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("dt").agg(
        F.sum("n").cast(T.LongType()).alias("visits"), F.count(F.lit(1)).alias("devices")
    )


def dau_by_channel(visits: DataFrame) -> DataFrame:
    """Active devices per day and channel of the day's first visit."""
    return visits.groupBy("dt", "channel").agg(F.count(F.lit(1)).alias("devices"))


def new_device_stats(visits: DataFrame) -> DataFrame:
    """Active devices per day, and those whose first visit says ``is_new`` = '1'."""
    return visits.groupBy("dt").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if(F.coalesce(F.col("is_new") == "1", F.lit(False))).alias("new_devices"),
    )


def dau_by_province(dau_rows: DataFrame) -> DataFrame:
    """Active devices per day and province id (as sent), with the province name."""
    return dau_rows.groupBy("dt", "province_id").agg(
        F.max("province_name").alias("province_name"), F.count(F.lit(1)).alias("devices")
    ).select("dt", "province_id", "province_name", "devices")


def approx_distinct_devices(pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices with page views per day.

    With ``rsd`` 0.01 the estimate is within 5% of the exact count with overwhelming
    probability, using a fixed sketch per day whatever the traffic.
    """
    return with_day_hour(pages).groupBy("dt").agg(
        F.approx_count_distinct("mid", rsd).cast(T.DoubleType()).alias("devices_estimate")
    )


def page_path_transitions(pages: DataFrame) -> DataFrame:
    """Page-to-page moves per day: previous page -> page, with counts."""
    moves = pages.where(
        F.col("last_page_id").isNotNull() & (F.col("last_page_id") != "") & F.col("page_id").isNotNull()
    )
    return with_day_hour(moves).groupBy(
        "dt", F.col("last_page_id").alias("from_page"), F.col("page_id").alias("to_page")
    ).agg(F.count(F.lit(1)).alias("moves"))


def device_retention(visits: DataFrame) -> DataFrame:
    """Per day on which devices were first seen: how many were active so many days later."""
    first = F.min("dt").over(Window.partitionBy("mid"))
    days = visits.where(F.col("dt").isNotNull()).select("mid", "dt").withColumn("cohort_day", first)
    return days.groupBy("cohort_day", F.date_diff("dt", "cohort_day").alias("days_later")).agg(F.count(F.lit(1)).alias("devices"))


def visit_summary(pages: DataFrame) -> DataFrame:
    """One row per visit: its pages, the time spent on them and whether it ended after one.

    ``pages`` carry the raw record text as ``value``; records of equal text count once. An entry
    page opens a visit, which lasts until the device's next entry page. The latest entry is
    carried within a device's hour, then from hour to hour, so that a device with very many
    page views is spread over tasks.
    """
    views = pages.select(
        "mid", "ts", "during_time", F.when(F.col("last_page_id").isNull(), F.col("ts")).alias("entry"),
        F.expr(f"ts div {MS_PER_HOUR}").alias("hour"), F.sha2("value", 256).alias("record"),
    ).dropDuplicates(["mid", "ts", "record"])
    so_far = Window.partitionBy("mid", "hour").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("mid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = views.groupBy("mid", "hour").agg(F.max("entry").alias("latest")).select("mid", "hour", F.max("latest").over(earlier).alias("carried"))
    placed = views.withColumn("latest", F.max("entry").over(so_far)).join(hours, ["mid", "hour"])
    visits = placed.withColumn("start_ts", F.coalesce("latest", "carried")).where(F.col("start_ts").isNotNull())
    return visits.groupBy("mid", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("pages"), F.sum(F.col("during_time").cast("decimal(20,0)")).try_cast("bigint").alias("during_ms")
    ).withColumn("bounced", F.col("pages") == 1)


def user_total(parsed_changes: DataFrame) -> DataFrame:
    """New registered users per day of ``create_time``, from user inserts in the change log."""
    d = F.from_json(F.col("data"), "struct<id:string,create_time:string>")
    users = (
        parsed_changes.where((F.col("table_name") == "user_info") & (F.col("type") == "insert"))
        .select(integer_or_null(d["id"]).alias("id"), datetime_date(d["create_time"]).alias("day"))
        .where(F.col("id").isNotNull())
    )
    return users.select("day", "id").distinct().groupBy("day").agg(F.count(F.lit(1)).alias("new_users"))


def order_totals_by_day(wide: DataFrame) -> DataFrame:
    """Orders, order value (each order once), lines and line value per header day."""
    per_order = wide.groupBy("create_date", "order_id").agg(
        F.max("total_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("split_total_amount").alias("line_amount"),
    )
    return per_order.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(AMOUNT).alias("amount"),
        F.sum("lines").cast(T.LongType()).alias("lines"),
        F.sum("line_amount").cast(AMOUNT).alias("line_amount"),
    )


def sales_by_province(wide: DataFrame) -> DataFrame:
    """Line value, lines and distinct orders per header day and province."""
    per_order = wide.groupBy("create_date", "province_id", "order_id").agg(
        F.max("province_name").alias("province_name"),
        F.sum("split_total_amount").alias("amount"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_order.groupBy("create_date", "province_id").agg(
        F.max("province_name").alias("province_name"),
        F.sum("amount").cast(AMOUNT).alias("amount"),
        F.sum("lines").cast(T.LongType()).alias("lines"),
        F.count(F.lit(1)).alias("orders"),
    )


def enrichment_misses(
    dau_rows: DataFrame, wide: DataFrame, users: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Per source and day: rows, and rows whose user or province id matched no dimension row."""
    user_ids = users.select(F.col("id").alias("_uid"), F.lit(True).alias("_user_hit"))
    province_ids = provinces.select(F.col("id").alias("_pid"), F.lit(True).alias("_province_hit"))

    def misses(rows: DataFrame, source: str, day: str, user_key: Column, province_key: Column) -> DataFrame:
        keyed = rows.select(F.col(day).alias("day"), user_key.alias("_u"), province_key.alias("_p"))
        u = user_ids.select(F.col("_uid").cast(keyed.schema["_u"].dataType).alias("_uid"), "_user_hit")
        p = province_ids.select(F.col("_pid").cast(keyed.schema["_p"].dataType).alias("_pid"), "_province_hit")
        hit = keyed.join(u, keyed["_u"] == u["_uid"], "left").join(p, keyed["_p"] == p["_pid"], "left")
        return hit.groupBy("day").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_user_hit").isNull()).alias("no_user"),
            F.count_if(F.col("_province_hit").isNull()).alias("no_province"),
        ).select(F.lit(source).alias("source"), "day", "rows", "no_user", "no_province")

    dau_part = misses(dau_rows, "dau", "dt", F.col("user_id"), F.col("province_id"))
    order_part = misses(wide, "order", "create_date", F.col("user_id"), F.col("province_id"))
    return dau_part.unionByName(order_part)


# ---- keyword sales -----------------------------------------------------------------------


def _top_groups(grouped: DataFrame, key: str) -> DataFrame:
    return grouped.orderBy(F.desc("lines"), F.asc(key)).limit(TOP_GROUPS)


def _gender_label(gender: Column) -> Column:
    label = gender
    for code, text in GENDER_LABELS.items():
        label = F.when(gender == code, text).otherwise(label)
    return label


def sales_by_gender(matches: DataFrame) -> DataFrame:
    """Matching lines' amount and count per buyer gender (null genders form no group);
    the 100 genders with most lines, F and M shown as 女 and 男."""
    grouped = matches.where(F.col("user_gender").isNotNull()).groupBy("user_gender").agg(
        F.sum("split_total_amount").cast(AMOUNT).alias("amount"), F.count(F.lit(1)).alias("lines")
    )
    top = _top_groups(grouped, "user_gender")
    return top.select(_gender_label(F.col("user_gender")).alias("gender"), "amount", "lines")


def sales_by_age(matches: DataFrame) -> DataFrame:
    """Matching lines' amount and count per buyer age; the 100 ages with most lines."""
    grouped = matches.where(F.col("user_age").isNotNull()).groupBy(F.col("user_age").alias("age")).agg(
        F.sum("split_total_amount").cast(AMOUNT).alias("amount"), F.count(F.lit(1)).alias("lines")
    )
    return _top_groups(grouped, "age")


def _in_band(age_of, low: int | None, high: int | None):
    def test(x: Column) -> Column:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age_of(x) >= low)
        if high is not None:
            cond = cond & (age_of(x) < high)
        return cond

    return test


def _band_rows(ages: Column, amount_of, age_of) -> Column:
    """Three (position, band, amount) structs summed over an array of age groups."""
    structs = []
    for position, band, low, high in AGE_BANDS:
        total = F.aggregate(
            F.filter(ages, _in_band(age_of, low, high)),
            F.lit(0).cast(AMOUNT),
            lambda acc, x: (acc + amount_of(x)).cast(AMOUNT),
        )
        structs.append(F.struct(F.lit(position).alias("position"), F.lit(band).alias("band"), total.alias("amount")))
    return F.array(*structs)


def age_bands(ages: DataFrame) -> DataFrame:
    """Re-sum per-age sales into under 20, 20 to 29 and 30 and over; no rows if no ages."""
    gathered = ages.agg(F.collect_list(F.struct("age", "amount")).alias("a"))
    rows = _band_rows(F.col("a"), lambda x: x["amount"], lambda x: x["age"])
    return (
        gathered.where(F.size("a") > 0)
        .select(F.explode(rows).alias("b"))
        .select(F.col("b.position").cast(T.IntegerType()).alias("position"), "b.band", "b.amount")
    )


# ---- answering logged report calls -----------------------------------------------------

# What the keyword reports show or sum of an order line.
_LINE_COLUMNS = [
    "detail_id", "sku_name", "create_time", "order_price", "province_name", "sku_num", "total_amount",
    "user_age", "user_gender", "split_total_amount",
]

# Line ids are numbered in blocks of 2**12: a page is found by counting blocks, then ranking
# only the lines of the blocks it touches.
_BLOCK_BITS = 12


def _qkey(q: Column) -> Column:
    # Tokens never contain spaces, so the joined text identifies the token set.
    return F.array_join(q, " ")


def _searched(requests: DataFrame, wide: DataFrame, endpoints: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The keyword calls of ``endpoints``, the order lines of their days, and the product names
    that match each distinct search (``day, qkey, q, sku_name``).

    Searches run over distinct names, which are as many as the catalogue has, not over lines.
    The days are broadcast, as there are at most a few million dates; so a table stored by
    day is read for those days only.
    """
    calls = requests.where(F.col("endpoint").isin(*endpoints)).select(
        "*", date_text(F.col("td")).alias("day"), query_tokens(F.col("item_name")).alias("q")
    ).withColumn("qkey", _qkey(F.col("q")))
    searches = calls.where(F.col("day").isNotNull() & (F.size("q") > 0)).select("day", "q").distinct()
    days = F.broadcast(searches.select(F.col("day").alias("create_date")).distinct())
    asked = wide.join(days, "create_date", "left_semi")
    lines = materialize(asked.select(F.col("create_date").alias("day"), *_LINE_COLUMNS))
    names = lines.select("day", "sku_name").distinct().withColumn("tokens", tokens(F.col("sku_name")))
    return calls, lines, materialize(match_names(names, searches).withColumn("qkey", _qkey(F.col("q"))))


def _match_counts(calls: DataFrame, lines: DataFrame, matches: DataFrame) -> DataFrame:
    per_name = lines.groupBy("day", "sku_name").agg(F.count(F.lit(1)).alias("n"))
    counts = matches.join(per_name, ["day", "sku_name"]).groupBy("day", "qkey").agg(F.sum("n").alias("n"))
    return calls.select("request_id", "day", "qkey").join(counts, ["day", "qkey"], "left").select(
        "request_id", F.coalesce("n", F.lit(0)).cast(T.LongType()).alias("matches")
    )


def search_request_totals(requests: DataFrame, wide: DataFrame) -> DataFrame:
    """For every keyword call, the number of its day's lines matching its search text."""
    return _match_counts(*_searched(requests, wide, ["detailByItem", "statsByItem"]))


def _sales_answers(calls: DataFrame, lines: DataFrame, matches: DataFrame) -> DataFrame:
    """``request_id, position, label, amount`` of every sales call by gender or age band."""
    sales = lines.groupBy("day", "sku_name", "user_gender", "user_age").agg(
        F.sum("split_total_amount").alias("amount"), F.count(F.lit(1)).alias("lines")
    )
    rows = materialize(matches.join(sales, ["day", "sku_name"]).groupBy("day", "qkey", "user_gender", "user_age").agg(
        F.sum("amount").alias("amount"), F.sum("lines").alias("lines")
    ))
    rank = Window.partitionBy("day", "qkey").orderBy(F.desc("lines"), F.asc("k"))

    def top(key: Column) -> DataFrame:
        grouped = rows.where(key.isNotNull()).groupBy("day", "qkey", key.alias("k")).agg(
            F.sum("amount").cast(AMOUNT).alias("amount"), F.sum("lines").alias("lines")
        )
        return grouped.withColumn("position", F.row_number().over(rank)).where(F.col("position") <= TOP_GROUPS)

    genders = top(F.col("user_gender")).select(
        "day", "qkey", F.lit("gender").alias("dim"), "position", _gender_label(F.col("k")).alias("label"), "amount"
    )
    per_query = top(F.col("user_age")).groupBy("day", "qkey").agg(
        F.collect_list(F.struct(F.col("k").alias("age"), "amount")).alias("a")
    )
    bands = per_query.select(
        "day", "qkey", F.explode(_band_rows(F.col("a"), lambda x: x["amount"], lambda x: x["age"])).alias("b")
    ).select("day", "qkey", F.lit("age").alias("dim"), "b.position", F.col("b.band").alias("label"), "b.amount")
    return calls.select("request_id", "day", "dim", "qkey").join(
        genders.unionByName(bands), ["day", "qkey", "dim"]
    ).select("request_id", "position", "label", "amount")


def stats_requests(requests: DataFrame, wide: DataFrame) -> DataFrame:
    """Answer every ``statsByItem`` call by gender or age band (``label``, ``amount``).

    Any ``dim`` other than exactly 'gender' or 'age' gives no rows.
    """
    wanted = requests.where(F.col("dim").isin("gender", "age"))
    return _sales_answers(*_searched(wanted, wide, ["statsByItem"])).select("request_id", "label", "amount")


def _pages(calls: DataFrame, lines: DataFrame, matches: DataFrame) -> DataFrame:
    """The lines on every paged call's page: ``request_id, row_no`` and the line's columns.

    Matches of a search are numbered by name token count, then ``detail_id``. Counts per block
    of ids tell which blocks a page touches, and only their lines are ranked, each block by
    itself: a deep page never sorts all matches of a search in one task.
    """
    last = F.col("page_no").cast("long") * F.col("page_size")
    spans = calls.select("request_id", "day", "qkey", (last - F.col("page_size")).alias("_first"), last.alias("_last"))
    block = ["day", "qkey", "n_tokens", "block"]
    found = materialize(
        matches.withColumn("n_tokens", F.size(tokens(F.col("sku_name")))).join(lines, ["day", "sku_name"])
        .withColumn("block", F.shiftright("detail_id", _BLOCK_BITS))
    )
    earlier = Window.partitionBy("day", "qkey").orderBy("n_tokens", "block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = found.groupBy(*block).agg(F.count(F.lit(1)).alias("n")).withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    touched = spans.join(sizes, ["day", "qkey"]).where(
        (F.col("before") < F.col("_last")) & (F.col("before") + F.col("n") > F.col("_first"))
    )
    within = F.row_number().over(Window.partitionBy(*block).orderBy("detail_id"))
    ranked = found.join(touched.select(*block, "before").distinct(), block).withColumn("row_no", F.col("before") + within)
    return touched.select("request_id", *block, "_first", "_last").join(ranked, block).where(
        (F.col("row_no") > F.col("_first")) & (F.col("row_no") <= F.col("_last"))
    ).withColumn("sku_name", highlight(F.col("sku_name"), F.col("q"))).select("request_id", "row_no", *_LINE_COLUMNS)


def _with_pages(requests: DataFrame) -> DataFrame:
    """Calls with page number and size, 1 and 20 by default; those below 1 are left out."""
    return requests.withColumns({
        "page_no": F.coalesce("page_no", F.lit(1)), "page_size": F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE)),
    }).where((F.col("page_no") >= 1) & (F.col("page_size") >= 1))


def detail_requests(requests: DataFrame, wide: DataFrame) -> DataFrame:
    """Answer every ``detailByItem`` call with its page of highlighted matches.

    Page number and size default to 1 and 20; a value below 1 gives no rows.
    """
    pages = _pages(*_searched(_with_pages(requests), wide, ["detailByItem"]))
    return pages.select("request_id", "row_no", "detail_id", "sku_name")


def dau_realtime_requests(requests: DataFrame, visits: DataFrame) -> DataFrame:
    """The full DAU report (see :func:`dau_realtime`) for every ``dauRealtime`` call.

    A ``td`` that is not a ``yyyy-MM-dd`` date gives no rows. Only the days asked for are read
    of a table stored by day.
    """
    calls = requests.where(F.col("endpoint") == "dauRealtime").select(
        "request_id", date_text(F.col("td")).alias("day")
    ).where(F.col("day").isNotNull())
    series = F.explode(F.array(
        F.struct(F.lit("dauTd").alias("series"), F.col("day").alias("dt")),
        F.struct(F.lit("dauYd").alias("series"), F.date_sub("day", 1).alias("dt")),
    ))
    asked = calls.select("request_id", series.alias("s")).select("request_id", "s.series", "s.dt")
    read = visits.join(F.broadcast(asked.select("dt").distinct()), "dt", "left_semi")
    hours = read.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("devices"))
    totals = hours.groupBy(F.col("dt").alias("day")).agg(F.sum("devices").alias("devices"))
    total_rows = calls.join(totals, "day", "left").select(
        "request_id", F.lit("dauTotal").alias("series"), F.lit(None).cast("string").alias("hr"),
        F.coalesce("devices", F.lit(0)).cast(T.LongType()).alias("devices"),
    )
    return total_rows.unionByName(asked.join(hours, "dt").select("request_id", "series", "hr", "devices"))


def responses(requests: DataFrame, visits: DataFrame, wide: DataFrame) -> DataFrame:
    """``request_id, response``: the JSON document that answers each report call.

    ``dauRealtime`` gives the day's total and both days' hours, ``statsByItem`` a list of names
    and values, ``detailByItem`` the number of matches and one page of them ({} for a day
    without orders). Calls that cannot be answered get null. Equal calls are answered once.
    ``visits`` and ``wide`` may be tables stored by day; only the days asked for are read.
    """
    parameters = ["endpoint", "td", "item_name", "dim", "page_no", "page_size"]
    calls = materialize(requests.select(*parameters).distinct().withColumn("request_id", F.monotonically_increasing_id()))

    rows = dau_realtime_requests(calls, visits)

    def hours(series: str) -> Column:
        return F.map_from_entries(F.collect_list(F.when(F.col("series") == series, F.struct("hr", "devices")))).alias(series)

    total = F.max(F.when(F.col("series") == "dauTotal", F.col("devices"))).alias("dauTotal")
    active = rows.groupBy("request_id").agg(total, hours("dauTd"), hours("dauYd")).select(
        "request_id", F.to_json(F.struct("dauTotal", "dauTd", "dauYd")).alias("response")
    )

    sales_call = (F.col("endpoint") == "statsByItem") & F.col("dim").isin("gender", "age")
    keyword_calls = _with_pages(calls.where(F.col("endpoint") == "detailByItem")).unionByName(calls.where(sales_call))
    searched, lines, matches = _searched(keyword_calls.where(F.col("item_name").isNotNull()), wide, ["statsByItem", "detailByItem"])
    searched = searched.where(F.col("day").isNotNull())

    stats = searched.where(F.col("endpoint") == "statsByItem")
    labels = _sales_answers(stats, lines, matches).groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("position", F.col("label").alias("name"), F.col("amount").alias("value")))).alias("a")
    )
    named = F.transform("a", lambda x: F.struct(x["name"].alias("name"), x["value"].alias("value")))
    sold = stats.join(labels, "request_id", "left").select("request_id", F.coalesce(F.to_json(named), F.lit("[]")).alias("response"))

    details = searched.where(F.col("endpoint") == "detailByItem")
    shown = [c for c in _LINE_COLUMNS if c not in ("detail_id", "split_total_amount")]
    pages = _pages(details, lines, matches).groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("row_no", F.struct(*shown).alias("line")))).alias("a")
    ).select("request_id", F.transform("a", lambda x: x["line"]).alias("detail"))
    asked_days = F.broadcast(details.select(F.col("day").alias("create_date")).distinct())
    open_days = wide.join(asked_days, "create_date", "left_semi").select(F.col("create_date").alias("day"), F.lit(True).alias("has_orders")).distinct()
    document = F.to_json(F.struct(F.col("matches").alias("total"), F.coalesce("detail", F.array().cast(pages.schema["detail"].dataType)).alias("detail")))
    listed = details.join(_match_counts(details, lines, matches), "request_id").join(pages, "request_id", "left").join(open_days, "day", "left").select(
        "request_id", F.when(F.col("has_orders"), document).otherwise("{}").alias("response")
    )

    answers = calls.join(active.unionByName(sold).unionByName(listed), "request_id").select(*[F.col(c).alias(f"_{c}") for c in parameters], "response")
    same = [requests[c].eqNullSafe(answers[f"_{c}"]) for c in parameters]
    return requests.join(answers, same, "left").select("request_id", "response")


# ---- purpose-built dashboard tiles -------------------------------------------------------

SKU_TABLE = "sku_info"
TRADEMARK_TABLE = "base_trademark"
PAYMENT_ROUTE = "DWD_PAYMENT_INFO_I_1018"
CART_ADD = "cart_add"


def sales_by_catalog_level(wide: DataFrame, dims: DataFrame) -> DataFrame:
    """Line sales per header day at three catalog levels: category3, spu and trademark.

    Each wide row is attributed to its sku's category, product family and trademark (from
    the current ``sku_info`` and ``base_trademark`` dimension rows); a sku missing from the
    dimension counts under a null key. ``name`` is the trademark name for trademarks.
    """
    sku = F.from_json(F.col("data"), "struct<spu_id:string,category3_id:string,tm_id:string>")
    skus = dims.where(F.col("table_name") == SKU_TABLE).select(
        F.col("id").alias("sku_id"),
        integer_or_null(sku["spu_id"]).alias("spu_id"),
        integer_or_null(sku["category3_id"]).alias("category3_id"),
        integer_or_null(sku["tm_id"]).alias("tm_id"),
    )
    marks = dims.where(F.col("table_name") == TRADEMARK_TABLE).select(
        F.col("id").alias("tm_id"), F.from_json(F.col("data"), "struct<tm_name:string>")["tm_name"].alias("tm_name")
    )
    lines = wide.select("create_date", "order_id", "sku_id", "split_total_amount").join(skus, "sku_id", "left")
    lines = lines.join(marks, "tm_id", "left")
    levels = F.array(
        F.struct(F.lit("category3").alias("level"), F.col("category3_id").cast("string").alias("key"), F.lit(None).cast("string").alias("name")),
        F.struct(F.lit("spu").alias("level"), F.col("spu_id").cast("string").alias("key"), F.lit(None).cast("string").alias("name")),
        F.struct(F.lit("trademark").alias("level"), F.col("tm_id").cast("string").alias("key"), F.col("tm_name").alias("name")),
    )
    exploded = lines.select("create_date", "order_id", "split_total_amount", F.explode(levels).alias("l")).select(
        "create_date", "order_id", "split_total_amount", "l.level", "l.key", "l.name"
    )
    per_order = exploded.groupBy("create_date", "level", "key", "order_id").agg(
        F.max("name").alias("name"), F.sum("split_total_amount").alias("amount"), F.count(F.lit(1)).alias("lines")
    )
    return per_order.groupBy("create_date", "level", "key").agg(
        F.max("name").alias("name"),
        F.sum("amount").cast(AMOUNT).alias("amount"),
        F.sum("lines").cast(T.LongType()).alias("lines"),
        F.count(F.lit(1)).alias("orders"),
    )


def payments(facts: DataFrame) -> DataFrame:
    """Payment inserts, one row per payment id (smallest ``seq``): day, user and amount."""
    d = F.from_json(F.col("data"), "struct<id:string,user_id:string,order_id:string,total_amount:string,create_time:string>")
    rows = facts.where(F.col("route") == PAYMENT_ROUTE).select(
        "seq",
        integer_or_null(d["id"]).alias("id"),
        integer_or_null(d["user_id"]).alias("user_id"),
        integer_or_null(d["order_id"]).alias("order_id"),
        F.coalesce(d["total_amount"].try_cast(T.DecimalType(18, 2)), F.lit(0).cast(T.DecimalType(18, 2))).alias("amount"),
        datetime_date(d["create_time"]).alias("day"),
    ).where(F.col("id").isNotNull())
    return keep_first(rows, ["id"], ["seq"], ["user_id", "order_id", "amount", "day"])


def paying_users(facts: DataFrame) -> DataFrame:
    """Distinct paying users, payments and paid amount per day of payment."""
    per_user = payments(facts).groupBy("day", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    return per_user.groupBy("day").agg(
        F.count_if(F.col("user_id").isNotNull()).alias("paying_users"),
        F.sum("n").cast(T.LongType()).alias("payments"),
        F.sum("amount").cast(AMOUNT).alias("amount"),
    )


def action_funnel(visits: DataFrame, actions: DataFrame, headers: DataFrame, paid: DataFrame) -> DataFrame:
    """Per UTC day: active devices, devices that added to cart, users who ordered, users who paid.

    Visits and cart adds count devices (``mid``); orders and payments count buyers
    (``user_id``), by the header's and the payment's creation day.
    """
    visitors = visits.groupBy("dt").agg(F.count(F.lit(1)).alias("visitors"))
    carts = (
        with_day_hour(actions.where(F.col("action_id") == CART_ADD)).select("dt", "mid").distinct()
        .groupBy("dt").agg(F.count(F.lit(1)).alias("cart_devices"))
    )
    buyers = (
        headers.select(datetime_date(F.col("create_time")).alias("dt"), "user_id")
        .where(F.col("user_id").isNotNull()).distinct()
        .groupBy("dt").agg(F.count(F.lit(1)).alias("ordering_users"))
    )
    payers = (
        paid.select(F.col("day").alias("dt"), "user_id").where(F.col("user_id").isNotNull()).distinct()
        .groupBy("dt").agg(F.count(F.lit(1)).alias("paying_users"))
    )
    joined = visitors.join(carts, "dt", "full_outer").join(buyers, "dt", "full_outer").join(payers, "dt", "full_outer")
    return joined.select(
        "dt",
        *[F.coalesce(F.col(c), F.lit(0)).cast(T.LongType()).alias(c)
          for c in ("visitors", "cart_devices", "ordering_users", "paying_users")],
    )
