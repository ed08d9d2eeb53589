"""Dashboard tiles without reference SQL, checked against hand-computed answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.helpers import ROUTES, change, log, ms, write_folder
from tidemart.plans import warehouse

DAY = dt.date(2024, 1, 15)


def _page(mid, when, actions=()):
    doc = {"common": {"mid": mid, "uid": "1"}, "ts": ms(when), "page": {"page_id": "home"},
           "actions": [{"action_id": a, "ts": ms(when)} for a in actions]}
    return log(when, doc)


def _folder(spark, root):
    # Made-up log and change rows for one day.
    app = [_page("a", "2024-01-15 08:00:00", ["cart_add"]), _page("a", "2024-01-15 09:00:00", ["cart_add"]),
           _page("b", "2024-01-15 10:00:00", ["favor_add"]), _page("c", "2024-01-15 11:00:00")]
    routes = ROUTES + [("payment_info", "fact", None), ("sku_info", "dim", None), ("base_trademark", "dim", None)]
    changes = [
        change(1, "2024-01-15 10:00:00", "order_info", "insert", {"id": 1, "user_id": 7, "create_time": "2024-01-15 10:00:00"}),
        change(2, "2024-01-15 10:00:01", "order_detail", "insert", {"id": 11, "order_id": 1, "sku_id": 5, "split_total_amount": 3.5, "create_time": "2024-01-15 10:00:00"}),
        change(3, "2024-01-15 10:00:02", "order_detail", "insert", {"id": 12, "order_id": 1, "sku_id": 6, "split_total_amount": 1.5, "create_time": "2024-01-15 10:00:00"}),
        change(4, "2024-01-15 10:00:03", "order_info", "insert", {"id": 2, "user_id": 8, "create_time": "2024-01-15 12:00:00"}),
        change(5, "2024-01-15 10:05:00", "payment_info", "insert", {"id": 100, "user_id": 7, "order_id": 1, "total_amount": "5.00", "create_time": "2024-01-15 10:05:00"}),
        change(6, "2024-01-15 10:05:01", "payment_info", "insert", {"id": 100, "user_id": 7, "order_id": 1, "total_amount": "5.00", "create_time": "2024-01-15 10:05:00"}),
        change(7, "2024-01-01 00:00:00", "sku_info", "insert", {"id": 5, "spu_id": 50, "category3_id": 500, "tm_id": 9}),
        change(8, "2024-01-01 00:00:00", "sku_info", "insert", {"id": 6, "spu_id": 50, "category3_id": 600, "tm_id": 9}),
        change(9, "2024-01-01 00:00:00", "base_trademark", "insert", {"id": 9, "tm_name": "Lumo"}),
    ]
    return write_folder(spark, root, app_log=app, db_changes=changes, table_routes=routes)


def test_paying_users_counts_each_payment_once(spark, scratch):
    rows = warehouse.paying_users(spark, _folder(spark, f"{scratch}/wh")).collect()
    assert [(r.day, r.paying_users, r.payments, r.amount) for r in rows] == [(DAY, 1, 1, Decimal("5.00"))]


def test_action_funnel(spark, scratch):
    rows = warehouse.action_funnel(spark, _folder(spark, f"{scratch}/wh")).collect()
    assert [(r.dt, r.visitors, r.cart_devices, r.ordering_users, r.paying_users) for r in rows] == [(DAY, 3, 1, 2, 1)]


def test_sales_by_catalog_level(spark, scratch):
    rows = warehouse.sales_by_catalog_level(spark, _folder(spark, f"{scratch}/wh")).collect()
    got = {(r.level, r.key): (r.name, r.amount, r.lines, r.orders) for r in rows}
    assert got == {
        ("category3", "500"): (None, Decimal("3.50"), 1, 1),
        ("category3", "600"): (None, Decimal("1.50"), 1, 1),
        ("spu", "50"): (None, Decimal("5.00"), 2, 1),
        ("trademark", "9"): ("Lumo", Decimal("5.00"), 2, 1),
    }
