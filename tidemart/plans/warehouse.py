"""Batch queries over one warehouse folder.

``Warehouse(spark, root)`` reads the raw tables of ``root`` and exposes each stage of
the warehouse as a lazy DataFrame: the parsed log, page views, first visits, routed
changes, dimensions, decoded orders and the wide order table. The functions below it
are the warehouse's queries, one per report or stage, each taking ``(spark, root)``
and the report's parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart import schemas
from tidemart.functions.timefmt import as_date
from tidemart.session import materialize
from tidemart.operators import attribution, cdc, dau, dimensions, issues, logs, orders, products, reports, search
from tidemart.sources import tables

# Defaults of report parameters: the report day, the date ages are computed at, the
# search text, and the moment of the change log used for as-of dimension views.
REPORT_DAY = dt.date(2024, 1, 15)
AGES_AS_OF = dt.date(2024, 2, 1)
SEARCH_TEXT = "red"
SNAPSHOT_MOMENT = dt.datetime(2024, 1, 15, tzinfo=dt.timezone.utc)


class Warehouse:
    """The stages of the warehouse over the raw tables of ``root``, built on first use."""

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date = AGES_AS_OF):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self._cache: dict[str, DataFrame] = {}

    def _once(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    # -- app log ------------------------------------------------------------------------

    @property
    def parsed_log(self) -> DataFrame:
        return self._once("parsed_log", lambda: logs.parse_log(tables.app_log(self.spark, self.root)))

    @property
    def pages(self) -> DataFrame:
        """Page views with the raw record text and arrival time kept for tie-breaks."""
        return self._once("pages", lambda: logs.log_pages(self.parsed_log, keep=("value", "arrived_at")))

    @property
    def entries(self) -> DataFrame:
        return self._once("entries", lambda: dau.entry_pages(self.pages))

    @property
    def first_visits(self) -> DataFrame:
        return self._once("first_visits", lambda: dau.daily_first_visit(self.entries))

    # -- change log ---------------------------------------------------------------------

    @property
    def parsed_changes(self) -> DataFrame:
        return self._once("parsed_changes", lambda: cdc.parse_changes(tables.db_changes(self.spark, self.root)))

    @property
    def normalized_changes(self) -> DataFrame:
        return self._once("normalized", lambda: cdc.normalize(self.parsed_changes))

    @property
    def routes(self) -> DataFrame:
        return tables.table_routes(self.spark, self.root)

    @property
    def routed(self) -> DataFrame:
        return self._once("routed", lambda: cdc.route(self.normalized_changes, self.routes))

    @property
    def facts(self) -> DataFrame:
        return self._once("facts", lambda: cdc.facts(self.routed))

    def dimensions(self, apply_deletes: bool = False, moment: dt.datetime | None = None) -> DataFrame:
        changes = self.normalized_changes if moment is None else cdc.as_of(self.normalized_changes, moment)
        routed = cdc.route(changes, self.routes)
        return cdc.dimensions(cdc.dimension_changes(routed), apply_deletes=apply_deletes)

    @property
    def current_dimensions(self) -> DataFrame:
        """Current dimension rows, written once by table: each lookup reads only its table."""
        return self._once("dims", lambda: materialize(self.dimensions(), partition_by="table_name"))

    @property
    def dimension_versions(self) -> DataFrame:
        return self._once(
            "versions", lambda: cdc.dimension_versions(cdc.dimension_changes(self.routed))
        )

    @property
    def users(self) -> DataFrame:
        return self._once("users", lambda: dimensions.user_dim(self.current_dimensions, self.as_of))

    @property
    def provinces(self) -> DataFrame:
        return self._once("provinces", lambda: dimensions.province_dim(self.current_dimensions))

    # -- orders -------------------------------------------------------------------------

    @property
    def header_copies(self) -> DataFrame:
        return self._once("header_copies", lambda: orders.decode_headers(self.facts))

    @property
    def line_copies(self) -> DataFrame:
        return self._once("line_copies", lambda: orders.decode_lines(self.facts))

    @property
    def headers(self) -> DataFrame:
        return self._once("headers", lambda: orders.first_copies(self.header_copies, orders.HEADER_VALUES))

    @property
    def lines(self) -> DataFrame:
        return self._once("lines", lambda: orders.first_copies(self.line_copies, orders.LINE_VALUES))

    @property
    def enriched_headers(self) -> DataFrame:
        return self._once(
            "enriched_headers", lambda: orders.enrich_headers(self.headers, self.users, self.provinces)
        )

    @property
    def matched_line_ids(self) -> DataFrame:
        return self._once(
            "matched", lambda: orders.arrival_matched_lines(self.line_copies, self.header_copies)
        )

    @property
    def wide_batch(self) -> DataFrame:
        """Every line joined to its header, with no arrival limit."""
        return self._once("wide_batch", lambda: orders.wide_rows(self.lines, self.enriched_headers))

    @property
    def wide(self) -> DataFrame:
        """The wide order table as the live join fills it: sides within 24 hours of arrival."""
        def build() -> DataFrame:
            joined = self.lines.join(
                self.matched_line_ids.withColumnRenamed("detail_id", "id"), "id", "left_semi"
            )
            return orders.wide_rows(joined, self.enriched_headers)

        return self._once("wide", build)

    # -- DAU ------------------------------------------------------------------------------

    @property
    def dau_rows(self) -> DataFrame:
        return self._once("dau_rows", lambda: dau.dau_wide(self.first_visits, self.users, self.provinces))

    @property
    def requests(self) -> DataFrame:
        return tables.report_requests(self.spark, self.root)


# ---- queries: app log ------------------------------------------------------------------


def log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every raw app log record with its status: ok, error, reject or bad."""
    return logs.log_parse(Warehouse(spark, root).parsed_log)


def log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot be split, quarantined with their raw text and reason."""
    return logs.log_rejects(Warehouse(spark, root).parsed_log)


def log_errors(spark: SparkSession, root: str) -> DataFrame:
    """Records carrying an error object, passed on whole."""
    return logs.log_errors(Warehouse(spark, root).parsed_log)


def log_common(spark: SparkSession, root: str) -> DataFrame:
    """Flattened device block and event time of every splittable record."""
    return logs.log_common(Warehouse(spark, root).parsed_log)


def log_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page output of the log split."""
    return logs.log_pages(Warehouse(spark, root).parsed_log)


def log_displays(spark: SparkSession, root: str) -> DataFrame:
    """Display output of the log split."""
    return logs.log_displays(Warehouse(spark, root).parsed_log)


def log_actions(spark: SparkSession, root: str) -> DataFrame:
    """Action output of the log split."""
    return logs.log_actions(Warehouse(spark, root).parsed_log)


def log_starts(spark: SparkSession, root: str) -> DataFrame:
    """Start output of the log split."""
    return logs.log_starts(Warehouse(spark, root).parsed_log)


def entry_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page views that open a visit."""
    return Warehouse(spark, root).entries.select(*schemas.PAGE_COLUMNS)


def daily_first_visit(spark: SparkSession, root: str) -> DataFrame:
    """Each device's earliest entry page per UTC day."""
    return Warehouse(spark, root).first_visits


def dau_first_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Each device's first-arriving entry page per UTC day (what a plain stream keeps)."""
    return dau.first_arrival(Warehouse(spark, root).entries)


def dau_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows at each stage of the DAU job."""
    return dau.stage_counts(Warehouse(spark, root).pages)


def dau_resume(spark: SparkSession, root: str, cutoff: dt.datetime = SNAPSHOT_MOMENT) -> DataFrame:
    """After a restart at ``cutoff``: first-visit pairs the stored table does not hold yet."""
    w = Warehouse(spark, root)
    before = w.entries.where(F.col("arrived_at") < F.lit(cutoff))
    after = w.entries.where(F.col("arrived_at") >= F.lit(cutoff))
    return dau.resume_pairs(dau.daily_first_visit(before), dau.daily_first_visit(after))


def dau_wide(spark: SparkSession, root: str, as_of: dt.date = AGES_AS_OF) -> DataFrame:
    """First visits enriched with user and province attributes."""
    return Warehouse(spark, root, as_of).dau_rows


def dau_wide_as_arrived(spark: SparkSession, root: str, as_of: dt.date = AGES_AS_OF) -> DataFrame:
    """First visits enriched with user and province rows as they stood when each record arrived."""
    w = Warehouse(spark, root, as_of)
    visits = dau.daily_first_visit(w.entries, extra=("arrived_at",))
    users = dimensions.user_versions(w.dimension_versions, as_of).select(
        F.col("id").cast("string").alias("_uid"), F.col("valid_from").alias("_uf"), F.col("valid_to").alias("_ut"),
        F.col("gender").alias("user_gender"), "user_age",
    )
    provinces = dimensions.province_versions(w.dimension_versions).select(
        F.col("id").cast("string").alias("_pid"), F.col("valid_from").alias("_pf"), F.col("valid_to").alias("_pt"),
        F.col("name").alias("province_name"), F.col("area_code").alias("province_area_code"),
    )
    at = visits["arrived_at"]
    joined = visits.join(
        users, (visits["user_id"] == users["_uid"]) & cdc.current_at(users["_uf"], users["_ut"], at), "left"
    ).join(
        provinces, (visits["province_id"] == provinces["_pid"]) & cdc.current_at(provinces["_pf"], provinces["_pt"], at), "left"
    )
    return joined.select(
        "dt", "mid", "user_id", "user_gender", "user_age", "province_id", "province_name", "province_area_code"
    )


# ---- queries: DAU reports ------------------------------------------------------------------


def dau_total(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Active devices on ``day``."""
    return reports.dau_total(Warehouse(spark, root).first_visits, as_date(day))


def dau_by_hour(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Active devices on ``day`` by hour of first entry."""
    return reports.dau_by_hour(Warehouse(spark, root).first_visits, as_date(day))


def dau_hour_series(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Active devices on ``day`` for all 24 hours."""
    return reports.dau_hour_series(Warehouse(spark, root).first_visits, as_date(day))


def dau_realtime_report(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """The DAU report: total, hours of ``day`` and hours of the day before."""
    return reports.dau_realtime(Warehouse(spark, root).first_visits, as_date(day))


def dau_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Totals for every logged DAU report call."""
    w = Warehouse(spark, root)
    return reports.dau_requests(w.requests, w.first_visits)


def dau_realtime_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """The full DAU report for every logged call."""
    w = Warehouse(spark, root)
    return reports.dau_realtime_requests(w.requests, w.first_visits)


def report_service_job(spark: SparkSession, root: str) -> DataFrame:
    """Store active devices and wide orders by day, then answer every logged call from these tables."""
    w = Warehouse(spark, root)
    visits = materialize(w.first_visits.select("dt", "mid", "hr"), partition_by="dt")
    return reports.responses(w.requests, visits, materialize(w.wide, partition_by="create_date"))


# ---- queries: dashboard tiles -------------------------------------------------------------


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """Devices by the day they were first seen and the days until they were active again."""
    return reports.device_retention(Warehouse(spark, root).first_visits)


def visit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Length and time of every visit, for bounce rate and visit length."""
    return reports.visit_summary(Warehouse(spark, root).pages)


def pv_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Page views per UTC day and hour."""
    return reports.pv_by_hour(Warehouse(spark, root).pages)


def uv_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices with page views per UTC day and hour."""
    return reports.uv_by_hour(Warehouse(spark, root).pages)


def visits_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Visits and active devices per UTC day."""
    return reports.visits_by_day(Warehouse(spark, root).entries)


def dau_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Active devices per day and channel."""
    return reports.dau_by_channel(Warehouse(spark, root).first_visits)


def new_device_stats(spark: SparkSession, root: str) -> DataFrame:
    """Active and new devices per day."""
    return reports.new_device_stats(Warehouse(spark, root).first_visits)


def dau_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Active devices per day and province."""
    return reports.dau_by_province(Warehouse(spark, root).dau_rows)


def approx_distinct_devices(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices with page views per day."""
    return reports.approx_distinct_devices(Warehouse(spark, root).pages)


def page_path_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Page-to-page moves per day."""
    return reports.page_path_transitions(Warehouse(spark, root).pages)


def user_total(spark: SparkSession, root: str) -> DataFrame:
    """New registered users per day."""
    return reports.user_total(Warehouse(spark, root).parsed_changes)


def order_totals_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders and order value per header day."""
    return reports.order_totals_by_day(Warehouse(spark, root).wide)


def sales_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Sales per header day and province."""
    return reports.sales_by_province(Warehouse(spark, root).wide)


def enrichment_miss_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day, DAU and wide order rows without a user or province match."""
    w = Warehouse(spark, root)
    return reports.enrichment_misses(w.dau_rows, w.wide, w.users, w.provinces)


# ---- queries: change log --------------------------------------------------------------------


def cdc_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every change envelope parsed into table, type and raw data."""
    return Warehouse(spark, root).parsed_changes


def cdc_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Changes of a known type, with operation I, U or D."""
    return Warehouse(spark, root).normalized_changes


def cdc_route(spark: SparkSession, root: str) -> DataFrame:
    """Each normalised change paired with the kinds its table is routed as."""
    return Warehouse(spark, root).routed.select("seq", "kind", "table_name", "op")


def cdc_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact changes' data delivered to a folder per table and operation, and read back from there."""
    return materialize(Warehouse(spark, root).facts.select("seq", "route", "data"), partition_by="route")


def cdc_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Latest row per dimension table and id; deletes kept as rows."""
    return Warehouse(spark, root).current_dimensions


def cdc_dimensions_apply_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Latest row per dimension table and id; ids whose last change is a delete removed."""
    return Warehouse(spark, root).dimensions(apply_deletes=True)


def cdc_dimensions_as_of(spark: SparkSession, root: str, moment: dt.datetime = SNAPSHOT_MOMENT) -> DataFrame:
    """Dimension rows as they stood at ``moment`` of the change log."""
    return Warehouse(spark, root).dimensions(moment=moment)


def user_dim(spark: SparkSession, root: str, as_of: dt.date = AGES_AS_OF) -> DataFrame:
    """Typed current users with age at ``as_of``."""
    return Warehouse(spark, root, as_of).users


def province_dim(spark: SparkSession, root: str) -> DataFrame:
    """Typed current provinces."""
    return Warehouse(spark, root).provinces


def sku_info_dim(spark: SparkSession, root: str) -> DataFrame:
    """Typed current products, deleted ones included."""
    return dimensions.sku_dim(Warehouse(spark, root).current_dimensions)


# ---- queries: orders ------------------------------------------------------------------------


def order_info_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed order headers from the header insert stream, one row per copy."""
    return Warehouse(spark, root).header_copies.drop("arrived_at")


def order_detail_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed order lines from the line insert stream, one row per copy."""
    return Warehouse(spark, root).line_copies.drop("arrived_at")


def order_enrich(spark: SparkSession, root: str, as_of: dt.date = AGES_AS_OF) -> DataFrame:
    """Order headers with creation day and hour and buyer and province attributes."""
    return Warehouse(spark, root, as_of).enriched_headers.select(*orders.ENRICH_COLUMNS)


def order_enrich_as_arrived(spark: SparkSession, root: str, as_of: dt.date = AGES_AS_OF) -> DataFrame:
    """Order headers enriched with dimension rows as they stood when each header arrived."""
    w = Warehouse(spark, root, as_of)
    h = w.headers
    users = dimensions.user_versions(w.dimension_versions, as_of).select(
        F.col("id").alias("_uid"), F.col("valid_from").alias("_uf"), F.col("valid_to").alias("_ut"),
        F.col("gender").alias("user_gender"), "user_age",
    )
    provinces = dimensions.province_versions(w.dimension_versions).select(
        F.col("id").alias("_pid"), F.col("valid_from").alias("_pf"), F.col("valid_to").alias("_pt"),
        F.col("name").alias("province_name"), F.col("iso_code").alias("province_iso_code"),
    )
    at = h["arrived_at"]
    joined = h.join(
        users, (h["user_id"] == users["_uid"]) & cdc.current_at(users["_uf"], users["_ut"], at), "left"
    ).join(
        provinces, (h["province_id"] == provinces["_pid"]) & cdc.current_at(provinces["_pf"], provinces["_pt"], at), "left"
    )
    return joined.select("id", "user_gender", "user_age", "province_name", "province_iso_code")


def order_match(spark: SparkSession, root: str) -> DataFrame:
    """Every order id classified as matched, header only or lines only."""
    w = Warehouse(spark, root)
    return orders.order_match(w.header_copies, w.line_copies)


def order_wide_batch(spark: SparkSession, root: str, as_of: dt.date = AGES_AS_OF) -> DataFrame:
    """Every order line joined to its header, with no arrival limit, enriched."""
    return Warehouse(spark, root, as_of).wide_batch


def order_stream_join(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows whose line and header arrived within 24 hours of each other."""
    return Warehouse(spark, root).wide.select(
        "detail_id", "order_id", "create_date", "create_time", "split_total_amount", "user_gender"
    )


def order_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Lines with a header that expire unmatched, with the arrival gap in seconds."""
    w = Warehouse(spark, root)
    return orders.late_arrivals(w.lines, w.line_copies, w.header_copies, w.matched_line_ids)


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose order header never arrives."""
    w = Warehouse(spark, root)
    return orders.orphan_lines(w.lines, w.header_copies)


# ---- queries: keyword search and sales ----------------------------------------------------


def sku_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every distinct product name in the wide order table."""
    return search.sku_tokens(Warehouse(spark, root).wide)


def keyword_match(spark: SparkSession, root: str, day: dt.date = REPORT_DAY, query: str | None = SEARCH_TEXT) -> DataFrame:
    """Lines of ``day`` whose name holds every token of ``query``."""
    return search.keyword_match(Warehouse(spark, root).wide, as_date(day), query).select("detail_id", "sku_name")


def item_match_count(spark: SparkSession, root: str, day: dt.date = REPORT_DAY, query: str | None = SEARCH_TEXT) -> DataFrame:
    """Number of lines of ``day`` matching ``query``."""
    m = search.keyword_match(Warehouse(spark, root).wide, as_date(day), query)
    return m.agg(F.count(F.lit(1)).alias("total"))


def item_highlight(spark: SparkSession, root: str, day: dt.date = REPORT_DAY, query: str | None = SEARCH_TEXT) -> DataFrame:
    """Matching lines with the matched words of their names marked."""
    m = search.keyword_match(Warehouse(spark, root).wide, as_date(day), query)
    return search.with_highlight(m, query).select("detail_id", "highlighted")


def item_detail_report(
    spark: SparkSession,
    root: str,
    day: dt.date = REPORT_DAY,
    query: str | None = SEARCH_TEXT,
    page_no: int = 1,
    page_size: int = reports.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """One page of a keyword search, with highlighted names."""
    m = search.keyword_match(Warehouse(spark, root).wide, as_date(day), query)
    page = search.page_of_matches(m, page_no, page_size)
    return search.with_highlight(page, query).select(
        "row_no", "detail_id", "create_time", "order_price", "province_name",
        F.col("highlighted").alias("sku_name"), "sku_num", "total_amount", "user_age", "user_gender",
    )


def sales_by_gender_report(spark: SparkSession, root: str, day: dt.date = REPORT_DAY, query: str | None = SEARCH_TEXT) -> DataFrame:
    """Keyword sales by buyer gender."""
    return reports.sales_by_gender(search.keyword_match(Warehouse(spark, root).wide, as_date(day), query))


def sales_by_age(spark: SparkSession, root: str, day: dt.date = REPORT_DAY, query: str | None = SEARCH_TEXT) -> DataFrame:
    """Keyword sales by buyer age (100 ages with most lines)."""
    return reports.sales_by_age(search.keyword_match(Warehouse(spark, root).wide, as_date(day), query))


def sales_by_age_band_report(spark: SparkSession, root: str, day: dt.date = REPORT_DAY, query: str | None = SEARCH_TEXT) -> DataFrame:
    """Keyword sales by buyer age band."""
    ages = reports.sales_by_age(search.keyword_match(Warehouse(spark, root).wide, as_date(day), query))
    return reports.age_bands(ages)


def search_request_totals(spark: SparkSession, root: str) -> DataFrame:
    """Match counts for every logged keyword report call."""
    w = Warehouse(spark, root)
    return reports.search_request_totals(w.requests, w.wide)


def stats_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answers to every logged keyword sales call."""
    w = Warehouse(spark, root)
    return reports.stats_requests(w.requests, w.wide)


def detail_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """Pages for every logged paged search call."""
    w = Warehouse(spark, root)
    return reports.detail_requests(w.requests, w.wide)


# ---- queries: purpose-built dashboard tiles ------------------------------------------------


def sales_by_catalog_level(spark: SparkSession, root: str) -> DataFrame:
    """Line sales per day by product category, product family and trademark."""
    w = Warehouse(spark, root)
    return reports.sales_by_catalog_level(w.wide, w.current_dimensions)


def paying_users(spark: SparkSession, root: str) -> DataFrame:
    """Paying users, payments and paid amount per day."""
    return reports.paying_users(Warehouse(spark, root).facts)


def action_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Visit to cart to order to payment, per day."""
    w = Warehouse(spark, root)
    actions = logs.log_actions(w.parsed_log)
    return reports.action_funnel(w.first_visits, actions, w.headers, reports.payments(w.facts))


def sku_performance_job(spark: SparkSession, root: str) -> DataFrame:
    """Every product from impression to sale, per day."""
    w = Warehouse(spark, root)
    return products.product_days(w.parsed_log, w.wide)


def order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every order with the channel and device of its buyer's last page view before it."""
    w = Warehouse(spark, root)
    return attribution.credited_orders(w.headers, w.pages)


def order_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored lines do not add up to the header's amount."""
    w = Warehouse(spark, root)
    late = orders.late_arrivals(w.lines, w.line_copies, w.header_copies, w.matched_line_ids)
    return orders.reconcile(w.enriched_headers, w.wide, late)


def app_error_issues(spark: SparkSession, root: str) -> DataFrame:
    """Issues of the app per version, with the devices they hit."""
    return issues.error_issues(Warehouse(spark, root).parsed_log)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Products that are bought in the same order, and how much more often than by chance."""
    return products.bought_together(Warehouse(spark, root).wide)
