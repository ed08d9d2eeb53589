"""DAU cases: first visits per device and UTC day, reports, and the streaming table."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.helpers import ROUTES, at, change, log, ms, write_folder
from tidemart.plans import warehouse
from tidemart.streaming import jobs
from tidemart.streaming.sinks import append_batch, compact, read_merged

DAY = dt.date(2024, 1, 15)


def visit(mid, user, when, last_page=None, arrived=None, page="home"):
    common = {"mid": mid, "ar": "1", "ch": "web", "is_new": "0"}
    if user is not None:
        common["uid"] = user
    page_doc = {"page_id": page, "during_time": 10}
    if last_page is not None:
        page_doc["last_page_id"] = last_page
    return log(arrived or when, {"common": common, "ts": ms(when), "page": page_doc})


# Made-up visits: (mid, user, time, last page).
VISITS = [
    visit("a", "1", "2024-01-14 23:59:59"),
    visit("a", "1", "2024-01-15 00:00:00"),
    visit("a", "2", "2024-01-15 09:00:00"),
    visit("b", "1", "2024-01-15 09:30:00"),
    visit("c", "3", "2024-01-15 10:00:00", last_page="home"),
    visit("d", "3", "2024-01-15 10:00:00", last_page=""),
    visit("e", "404", "2024-01-15 09:45:00"),
]
CHANGES = [
    change(1, "2024-01-01 00:00:00", "user_info", "insert", {"id": 1, "gender": "F", "birthday": "2000-02-29"}),
    change(2, "2024-01-01 00:00:01", "user_info", "insert", {"id": 2, "gender": "M", "birthday": "1990/01/01"}),
    change(3, "2024-01-01 00:00:02", "base_province", "insert", {"id": 1, "name": "North", "iso_code": "N-1"}),
]


def test_report_for_a_day(spark, scratch):
    root = write_folder(spark, f"{scratch}/wh", app_log=VISITS, db_changes=CHANGES, table_routes=ROUTES)
    report = {(r.series, r.hr): r.devices for r in warehouse.dau_realtime_report(spark, root, DAY).collect()}
    assert report == {("dauTotal", None): 3, ("dauTd", "00"): 1, ("dauTd", "09"): 2, ("dauYd", "23"): 1}
    kept = {(r.dt, r.mid): r.user_id for r in warehouse.daily_first_visit(spark, root).collect()}
    assert kept == {(DAY - dt.timedelta(days=1), "a"): "1", (DAY, "a"): "1", (DAY, "b"): "1", (DAY, "e"): "404"}
    series = [r.devices for r in warehouse.dau_hour_series(spark, root, DAY).orderBy("hr").collect()]
    assert len(series) == 24 and series[0] == 1 and series[9] == 2 and sum(series) == 3


def test_empty_day_reports_zero(spark, scratch):
    root = write_folder(spark, f"{scratch}/wh", app_log=VISITS, db_changes=CHANGES, table_routes=ROUTES)
    rows = warehouse.dau_realtime_report(spark, root, dt.date(2023, 1, 1)).collect()
    assert [(r.series, r.hr, r.devices) for r in rows] == [("dauTotal", None, 0)]
    assert warehouse.dau_total(spark, root, dt.date(2023, 1, 1)).collect()[0].devices == 0


def test_enrichment_keeps_unknown_users(spark, scratch):
    root = write_folder(spark, f"{scratch}/wh", app_log=VISITS, db_changes=CHANGES, table_routes=ROUTES)
    rows = {(r.dt, r.mid): r for r in warehouse.dau_wide(spark, root).collect()}
    a = rows[(DAY, "a")]
    assert a.user_gender == "F" and a.user_age == 23 and a.province_name == "North"
    e = rows[(DAY, "e")]
    assert e.user_gender is None and e.user_age is None and e.province_name == "North"


def test_replayed_batch_changes_nothing(spark, scratch):
    table = f"{scratch}/dau"
    rows = [visit("a", "1", "2024-01-15 00:00:00")]
    batch = spark.createDataFrame(rows, "arrived_at timestamp, topic_partition int, value string")
    visits = jobs.batch_first_visits(batch).select("dt", "mid", "ts", "value")
    for _ in range(2):
        append_batch(visits, table, "dt", 7)
    assert spark.read.parquet(table).count() == 1


def test_batches_and_compaction_keep_the_earliest_row(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "dt date, mid string, ts long")
    read = lambda path: {tuple(r) for r in read_merged(spark, path, rows().schema, ["dt", "mid"], ["ts"]).collect()}
    append_batch(rows((DAY, "a", 5), (DAY, "b", 5)), f"{scratch}/t", "dt", 0)
    append_batch(rows((DAY, "a", 3)), f"{scratch}/t", "dt", 1)
    # A crash inside batch 2 leaves none or part of its own folder; the re-run replaces only that.
    append_batch(rows((DAY, "b", 9)), f"{scratch}/t", "dt", 2)
    append_batch(rows((DAY, "b", 4)), f"{scratch}/t", "dt", 2)
    expected = {(DAY, "a", 3), (DAY, "b", 4)}
    assert read(f"{scratch}/t") == expected
    compact(read_merged(spark, f"{scratch}/t", rows().schema, ["dt", "mid"], ["ts"]), f"{scratch}/new", "dt")
    append_batch(rows((DAY, "b", 8)), f"{scratch}/new", "dt", 3)
    assert read(f"{scratch}/new") == expected


def test_clocks_far_off_do_not_stop_the_count(spark, scratch):
    docs = [json.loads(visit(f"m{i}", "1", "2024-01-15 00:00:00")[2]) | {"ts": ts} for i, ts in enumerate([1705276800000000000, -5, 2**63 - 1, -(2**63), 1705276800000])]
    log_rows = [(at("2024-01-15 00:00:00"), 0, json.dumps(d)) for d in docs]
    root = write_folder(spark, f"{scratch}/wh", app_log=log_rows, db_changes=CHANGES, table_routes=ROUTES)
    days = {r.mid: r.dt for r in warehouse.daily_first_visit(spark, root).collect()}
    assert days == {"m0": None, "m1": dt.date(1969, 12, 31), "m2": None, "m3": None, "m4": DAY}
    assert jobs.dau_job(spark, root).count() == 5


def test_day_scan_missing_day_gives_no_rows(spark, scratch):
    assert jobs.scan_day(spark, f"{scratch}/nothing", "mid string, dt date", DAY).count() == 0


def test_compaction_bounds_the_files_of_a_day(spark, scratch):
    rows = spark.range(1000).selectExpr("id AS mid", "CASE WHEN id < 900 THEN 'hot' WHEN id < 990 THEN 'calm' END AS dt").repartition(8)
    compact(rows, f"{scratch}/merged", "dt", rows_per_file=100)
    stored = spark.read.parquet(f"{scratch}/merged").selectExpr("dt", "mid", "_metadata.file_path AS file")
    found = {r.dt: (r.n, r.files) for r in stored.groupBy("dt").agg(F.count_distinct("mid").alias("n"), F.count_distinct("file").alias("files")).collect()}
    assert stored.count() == 1000 and {dt: n for dt, (n, _) in found.items()} == {"hot": 900, "calm": 90, None: 10}
    assert found["hot"][1] <= 9 and found["calm"][1] == found[None][1] == 1
