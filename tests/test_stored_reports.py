"""Reports over tables stored by day, answers to logged calls, and the topic reader's columns."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import ROUTES, change, write_folder
from tidemart.operators import reports
from tidemart.plans import warehouse
from tidemart.session import materialize

DAY = dt.date(2024, 1, 15)
CALL = "request_id long, endpoint string, td string, item_name string, dim string, page_no int, page_size int"


@pytest.fixture
def orders(spark):
    """Made-up wide orders, stored by day: 1100 red rings and 5000 blue ones, and a day before them."""
    rows = spark.range(1, 6101).select(
        F.col("id").alias("detail_id"),
        F.when(F.col("id") % 61 < 11, "red ring").otherwise("blue ring").alias("sku_name"),
        F.lit(DAY).alias("create_date"), F.lit("2024-01-15 10:00:00").alias("create_time"),
        F.lit(2).cast("decimal(18,2)").alias("order_price"), F.lit("North").alias("province_name"),
        F.lit(1).cast("long").alias("sku_num"), F.lit(3).cast("decimal(18,2)").alias("total_amount"),
        F.col("id").cast("int").alias("user_age"), F.lit("F").alias("user_gender"),
        F.lit(2).cast("decimal(18,2)").alias("split_total_amount"),
    )
    before = rows.limit(5).withColumn("create_date", F.date_sub("create_date", 1))
    return materialize(rows.unionByName(before), partition_by="create_date")


@pytest.fixture
def visits(spark):
    rows = [(DAY, "a", "09"), (DAY, "b", "09"), (DAY, "c", "23"), (dt.date(2024, 1, 14), "a", "08"), (None, "d", "00")]
    return materialize(spark.createDataFrame(rows, "dt date, mid string, hr string"), partition_by="dt")


def test_deep_pages_beside_the_first(spark, orders):
    calls = [(1, "detailByItem", "2024-01-15", "RED", None, 51, 20), (2, "detailByItem", "2024-01-15", "red", None, None, None),
             (3, "detailByItem", "2024-01-15", "red", None, 56, 20), (4, "detailByItem", "2024-01-15", "red", None, 0, 20)]
    rows = reports.detail_requests(spark.createDataFrame(calls, CALL), orders).orderBy("request_id", "row_no").collect()
    red = [i for i in range(1, 6101) if i % 61 < 11]
    assert [(r.request_id, r.row_no, r.detail_id) for r in rows] == [
        *[(1, n, red[n - 1]) for n in range(1001, 1021)], *[(2, n, red[n - 1]) for n in range(1, 21)]]
    assert {r.sku_name for r in rows} == {"<em>red</em> ring"}


def test_only_the_100_ages_with_most_lines_count(spark, orders):
    calls = spark.createDataFrame([(1, "statsByItem", "2024-01-15", "ring", "age", None, None)], CALL)
    answer = {r.label: r.amount for r in reports.stats_requests(calls, orders).collect()}
    assert answer == {"20岁以下": 38, "20到29岁": 20, "30岁以上": 142}


def test_responses(spark, orders, visits):
    calls = [
        (1, "dauRealtime", "2024-01-15", None, None, None, None), (2, "dauRealtime", "2024-01-15", None, None, None, None),
        (3, "dauRealtime", "2023-01-01", None, None, None, None), (4, "dauRealtime", "15.1.2024", None, None, None, None),
        (5, "statsByItem", "2024-01-15", "red", "gender", None, None), (6, "statsByItem", "2024-01-15", "green", "age", None, None),
        (7, "statsByItem", "2024-01-15", "red", "city", None, None), (8, "detailByItem", "2024-01-15", "red", None, 1, 1),
        (9, "detailByItem", "2024-01-15", " ", None, 1, 1), (10, "detailByItem", "2023-01-01", "red", None, 1, 1),
        (11, "detailByItem", "2024-01-15", None, None, 1, 1), (12, "detailByItem", "2024-01-15", "red", None, 1, 0), (13, "other", None, None, None, None, None),
    ]
    rows = reports.responses(spark.createDataFrame(calls, CALL), visits, orders).collect()
    got = {r.request_id: r.response and json.loads(r.response) for r in rows}
    active = {"dauTotal": 3, "dauTd": {"09": 2, "23": 1}, "dauYd": {"08": 1}}
    line = {"sku_name": "<em>red</em> ring", "create_time": "2024-01-15 10:00:00", "order_price": 2, "province_name": "North",
            "sku_num": 1, "total_amount": 3, "user_age": 1, "user_gender": "F"}
    assert len(rows) == 13 and got == {
        1: active, 2: active, 3: {"dauTotal": 0, "dauTd": {}, "dauYd": {}}, 4: None,
        5: [{"name": "女", "value": 2200}], 6: [], 7: None, 8: {"total": 1100, "detail": [line]}, 9: {"total": 0, "detail": []},
        10: {}, 11: None, 12: None, 13: None,
    }


def test_stored_tables_are_read_for_the_asked_days_only(spark, visits, capsys):
    reports.dau_total(visits, DAY).explain("formatted")
    assert "PartitionFilters: [isnotnull(dt" in capsys.readouterr().out
    calls = spark.createDataFrame([(1, "dauRealtime", "2024-01-15", None, None, None, None)], CALL)
    reports.dau_realtime_requests(calls, visits).explain("formatted")
    assert "dynamicpruning" in capsys.readouterr().out


def test_headers_see_the_user_as_of_their_arrival(spark, scratch):
    # Made-up changes: the user is edited between two orders; the later edit arrives out of step.
    user = lambda seq, arrived, gender: change(seq, arrived, "user_info", "update", {"id": 1, "gender": gender})
    order = lambda seq, arrived, i: change(seq, arrived, "order_info", "insert", {"id": i, "user_id": 1})
    rows = [user(1, "2024-01-10 00:00:00", "F"), order(2, "2024-01-10 01:00:00", 1), user(3, "2024-01-10 03:00:00", "M"),
            user(4, "2024-01-10 02:00:00", "X"), order(5, "2024-01-10 02:30:00", 2), order(6, "2024-01-09 00:00:00", 3)]
    root = write_folder(spark, f"{scratch}/wh", db_changes=rows, table_routes=ROUTES)
    assert {r.id: r.user_gender for r in warehouse.order_enrich_as_arrived(spark, root).collect()} == {1: "F", 2: "X", 3: None}
