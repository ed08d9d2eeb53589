"""Order join cases: either arrival order, the 24-hour window, header day and hour."""

from __future__ import annotations

import datetime as dt

from tests.helpers import ROUTES, change, write_folder
from tidemart.plans import warehouse


def header(seq, arrived, oid, created):
    return change(seq, arrived, "order_info", "insert",
                  {"id": oid, "user_id": 1, "province_id": 1, "total_amount": "10.5", "create_time": created})


def line(seq, arrived, lid, oid, created, amount=1.25):
    return change(seq, arrived, "order_detail", "insert",
                  {"id": lid, "order_id": oid, "sku_name": "red ring", "sku_num": "2",
                   "split_total_amount": amount, "create_time": created})


# Made-up batches of order changes.
BATCH1 = [header(1, "2024-01-15 10:00:00", 1, "2024-01-15 23:59:59"),
          line(2, "2024-01-15 10:00:01", 11, 1, "2024-01-16 00:00:01"),
          line(3, "2024-01-15 10:00:02", 21, 2, "2024-01-15 10:00:00")]
BATCH2 = [header(4, "2024-01-15 11:00:00", 2, "2024-01-15 11:00:00"),
          line(5, "2024-01-15 11:00:01", 12, 1, "2024-01-15 11:00:00"),
          line(6, "2024-01-15 11:00:02", 91, 9, "2024-01-15 11:00:00"),
          line(7, "2024-01-15 11:00:03", 12, 1, "2024-01-15 11:00:00")]
BATCH3 = [line(8, "2024-01-16 10:00:01", 13, 1, "2024-01-16 10:00:00")]


def test_batch_stream_join_rules(spark, scratch):
    root = write_folder(spark, f"{scratch}/wh", db_changes=BATCH1 + BATCH2 + BATCH3, table_routes=ROUTES)
    rows = {r.detail_id: r for r in warehouse.order_stream_join(spark, root).collect()}
    assert sorted(rows) == [11, 12, 21]
    assert rows[11].create_time == "2024-01-16 00:00:01" and rows[11].create_date == dt.date(2024, 1, 15)
    wide = {r.detail_id: r for r in warehouse.order_wide_batch(spark, root).collect()}
    assert sorted(wide) == [11, 12, 13, 21] and wide[11].create_hour == "23" and wide[11].sku_num == 2
    late = {r.detail_id: r.gap_seconds for r in warehouse.order_late_arrivals(spark, root).collect()}
    assert late == {13: 86401}
    orphans = {r.detail_id for r in warehouse.orphan_order_lines(spark, root).collect()}
    assert orphans == {91}
    status = {r.order_id: (r.status, r.lines) for r in warehouse.order_match(spark, root).collect()}
    assert status == {1: ("matched", 3), 2: ("matched", 1), 9: ("line_only", 1)}
