"""Credited page views, unreconciled orders, joint purchases and app issues on made-up rows."""

from __future__ import annotations

from decimal import Decimal

from tests.helpers import ROUTES, change, log, ms, write_folder
from tidemart.plans import warehouse

PLACED = "2024-01-10 12:00:00"


def view(mid, uid, time, channel="web"):
    return log("2024-01-20 00:00:00", {"common": {"mid": mid, "uid": uid, "ch": channel}, "ts": ms(time), "page": {"page_id": "home"}})


def order(seq, i, user, created=PLACED, amount=10):
    return change(seq, PLACED, "order_info", "insert", {"id": i, "user_id": user, "create_time": created, "total_amount": amount, "original_total_amount": amount})


def line(seq, i, order_id, sku, amount, arrived=PLACED):
    return change(seq, arrived, "order_detail", "insert", {"id": i, "order_id": order_id, "sku_id": sku, "split_total_amount": amount})


def test_orders_are_credited_to_the_last_view_before_them(spark, scratch):
    views = [
        view("b", "1", PLACED), view("a", "1", PLACED), view("c", "1", "2024-01-10 12:00:01"), view("a", "1", PLACED),
        view("d", "2", "2023-12-01 00:00:00"), view("e", "2", "2023-11-01 00:00:00"), view("f", "2", "2024-01-10 13:00:00"),
        view("g", "03", "2024-01-10 11:00:00"), view("h", None, "2024-01-10 11:00:00"),
    ]
    placed = [order(1, 1, 1), order(2, 2, 2), order(3, 3, 3), order(4, 4, None), order(5, 5, 2, "soon"), order(6, 6, 2, "2024-01-10 12:30:00"), order(7, 6, 2)]
    folder = write_folder(spark, scratch, views, placed, ROUTES)
    assert {r.order_id: r.mid for r in warehouse.order_attribution(spark, folder).collect()} == {1: "a", 2: "d", 3: None, 4: None, 5: None, 6: "d"}


def test_orders_that_lack_money_are_found(spark, scratch):
    rows = [
        order(1, 1, 1), line(2, 1, 1, 5, 4), line(3, 2, 1, 6, 6), order(4, 2, 1), line(5, 3, 2, 5, 4), line(6, 4, 2, 5, 6, "2024-01-12 12:00:00"),
        order(7, 3, 1, amount=0), order(8, 4, 1), order(9, 5, 1), line(10, 5, 5, 5, 11), line(11, 5, 5, 5, 11),
    ]
    found = warehouse.order_reconciliation(spark, write_folder(spark, scratch, (), rows, ROUTES)).collect()
    assert {r.order_id: (r.gap, r.stored_lines, r.late_lines) for r in found} == {2: (Decimal(6), 1, 1), 4: (Decimal(10), 0, 0), 5: (Decimal(-1), 1, 0)}


def test_products_count_once_per_order(spark, scratch):
    rows = [order(i, i, 1) for i in (1, 2, 3)]
    bought = [(1, 7), (1, 7), (1, 8), (2, 7), (2, 8), (2, 9), (3, 9), (3, None)]
    rows += [line(10 + i, i, order_id, sku, 1) for i, (order_id, sku) in enumerate(bought)]
    found = warehouse.bought_together(spark, write_folder(spark, scratch, (), rows, ROUTES)).collect()
    assert {tuple(r) for r in found} == {(7, 8, 2, 2, 2, 1.5), (7, 9, 1, 2, 2, 0.75), (8, 9, 1, 2, 2, 0.75)}


def test_messages_that_differ_in_numbers_are_one_issue(spark, scratch):
    def failed(mid, message, version="1.0"):
        return log(PLACED, {"common": {"mid": mid, "vc": version}, "ts": 5, "err": {"error_code": 1, "msg": message}})

    records = [
        failed("a", "view 12 detached\nat X:7\nat Y"), failed("b", "view 907 detached\nat X:15\nat Z"), failed("", "view 1 detached\nat X:1"),
        failed("a", 5, None), log(PLACED, {"common": {"mid": "c", "vc": "1.0"}, "ts": 1, "page": {"page_id": "home"}}), log(PLACED, {"err": "broken"}),
    ]
    found = warehouse.app_error_issues(spark, write_folder(spark, scratch, records)).collect()
    assert {tuple(r)[:5] for r in found} == {("view # detached\nat X:#", "1.0", 3, 2, 3), (None, None, 2, 1, 1)}
