"""Expired orders, intake counts and dimension versions over several batches, with restarts.

All records are made up for the tests.
"""

from __future__ import annotations

import pytest

from tests.helpers import change, log, ms, write_folder
from tidemart.streaming import dau_intake, dimension_history
from tidemart.streaming.jobs import finish


def header(seq, arrived, i):
    return change(seq, arrived, "order_info", "insert", {"id": i, "total_amount": 5})


def line(seq, arrived, i, order_id):
    return change(seq, arrived, "order_detail", "insert", {"id": i, "order_id": order_id})


ORDER_BATCHES = [
    [header(1, "2024-01-10 08:00:00", 1), line(2, "2024-01-10 08:00:05", 11, 1), header(3, "2024-01-10 09:00:00", 2),
     line(4, "2024-01-10 09:00:00", 31, 3), line(5, "2024-01-10 09:30:00", 12, None), header(6, "2024-01-10 10:00:00", 12)],
    # Too late for header 2; header 3 still finds its line, 24 hours later to the second.
    [header(7, "2024-01-11 09:00:00", 3), line(8, "2024-01-11 09:00:01", 21, 2)],
    # A copy of header 12 starts its wait anew. Another table moves time on.
    [header(9, "2024-01-12 11:00:00", 12), change(10, "2024-01-12 12:00:00", "user_info", "insert", {"id": 1})],
    # A copy of header 2 and a line of order 4 still wait when the log ends.
    [header(11, "2024-01-13 12:00:00", 2), line(12, "2024-01-13 12:00:00", 41, 4), change(13, "2024-01-13 12:30:00", "user_info", "insert", {"id": 2})],
]
EXPIRED = [
    {("line", 12, None, "2024-01-11 09:30:00"), ("header", 12, 12, "2024-01-11 10:00:00"), ("header", 2, 2, "2024-01-11 09:00:00"), ("line", 21, 2, "2024-01-12 09:00:01")},
    {("line", 12, None, "2024-01-11 09:30:00"), ("header", 12, 12, "2024-01-13 11:00:00"), ("line", 21, 2, "2024-01-12 09:00:01")},
]


def add(spark, path, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def entry(arrived, mid, time, last_page=None):
    return log(arrived, {"common": {"mid": mid}, "ts": ms(time), "page": {"page_id": "home", "last_page_id": last_page}})


LOG_BATCHES = [
    [entry("2024-01-10 08:00:00", "a", "2024-01-10 07:59:00"), entry("2024-01-10 08:10:00", "a", "2024-01-10 08:00:00"),
     entry("2024-01-10 09:00:00", "b", "2024-01-10 09:00:00", "cart"), entry("2024-01-10 09:05:00", "f", "2024-03-01 00:00:00"), log("2024-01-10 09:06:00", "ping")],
    # Seen in the first batch; then in time for the 10th to the last second.
    [entry("2024-01-11 10:00:00", "a", "2024-01-10 23:00:00"), entry("2024-01-11 23:59:59", "c", "2024-01-10 12:00:00")],
    # Too late for the 10th, known or not; a day in the future is still remembered.
    [entry("2024-01-12 00:00:00", "a", "2024-01-10 08:00:00"), entry("2024-01-12 00:00:01", "d", "2024-01-10 08:00:00"), entry("2024-01-12 00:30:00", "f", "2024-03-01 01:00:00")],
]
INTAKE = {
    ("2024-01-10 08:00:00", 2, 2, 2, 1, 0), ("2024-01-10 09:00:00", 3, 2, 1, 1, 0), ("2024-01-11 10:00:00", 1, 1, 1, 0, 0),
    ("2024-01-11 23:00:00", 1, 1, 1, 1, 0), ("2024-01-12 00:00:00", 3, 3, 3, 0, 2),
}


def province(seq, arrived, name, kind="update"):
    return change(seq, arrived, "base_province", kind, {"id": 7, "name": name})


DIMENSION_BATCHES = [
    [province(1, "2024-01-10 00:00:00", "old"), province(2, "2024-01-11 00:00:00", "old")],
    # Change 4 comes after change 5 and is never current; change 3 returns to the earlier name.
    [province(3, "2024-01-12 00:00:00", "new"), province(5, "2024-01-13 00:00:00", "old"), province(4, "2024-01-14 00:00:00", "late")],
    [province(6, "2024-01-15 00:00:00", "old", "delete"), change(7, "2024-01-15 00:00:00", "base_province", "insert", {"name": "old", "id": 7})],
    [province(8, "2024-01-16 00:00:00", "old", "delete")],
]
VERSIONS = [("2024-01-10", "2024-01-12", False, "old"), ("2024-01-12", "2024-01-13", False, "new"), ("2024-01-13", "2024-01-16", False, "old"), ("2024-01-16", None, True, "old")]


@pytest.mark.parametrize("job", [dau_intake.dau_intake_job, dimension_history.dimension_history_job])
def test_empty_tables_give_no_rows(spark, scratch, job):
    assert job(spark, write_folder(spark, scratch)).count() == 0
