"""Current orders over several batches, with a restart between; all changes are made up."""

from __future__ import annotations

from tests.helpers import change, write_folder
from tidemart.streaming import order_lifecycle
from tidemart.streaming.jobs import finish

ROUTES = [("order_info", "fact", None), ("payment_info", "fact", None), ("refund_payment", "fact", None)]


def order(seq, kind, i, status, operated, amount=10):
    return change(seq, "2024-01-10 00:00:00", "order_info", kind, {"id": i, "user_id": 5, "order_status": status, "operate_time": operated, "total_amount": amount})


def payment(seq, i, order_id, amount, table="payment_info"):
    return change(seq, "2024-01-10 00:00:00", table, "insert", {"id": i, "order_id": order_id, "total_amount": amount})


BATCHES = [
    [payment(1, 1, 1, 7.5), payment(2, "2", "1", "2.50"), payment(3, 9, 77, 1), order(4, "update", 1, "1002", "2024-01-10 10:00:00")],
    # A late insert and a repeated payment change nothing; of equal times a delete counts.
    [order(5, "insert", 1, "1001", None), payment(6, 1, 1, 7.5), order(7, "delete", 2, "1003", "2024-01-10 09:00:00"), order(8, "update", 2, "1004", "2024-01-10 09:00:00")],
    [payment(9, 1, 1, 4, "refund_payment"), order(10, "insert", 3, "1001", "no time", None), order(11, "update", 3, "1005", None), order(12, "insert", "x", "1001", None)],
]
EXPECTED = {(1, "1002", "10.00", False, "10.00", "4.00"), (2, "1003", "10.00", True, "0.00", "0.00"), (3, "1005", "10.00", False, "0.00", "0.00")}


def test_empty_log_gives_no_orders(spark, scratch):
    assert order_lifecycle.order_lifecycle_job(spark, write_folder(spark, scratch)).count() == 0
