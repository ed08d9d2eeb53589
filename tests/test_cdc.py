"""Change routing cases: normalisation, routing lists, latest dimension rows."""

from __future__ import annotations

from tests.helpers import ROUTES, at, change, write_folder
from tidemart.plans import warehouse


def _folder(spark, root):
    # Made-up change-log rows covering each routing case.
    changes = [
        change(1, "2024-01-10 00:00:01", "order_info", "insert", {"id": 1, "user_id": 1}),
        change(2, "2024-01-10 00:00:02", "order_info", "bootstrap-insert", {"id": 2}),
        change(3, "2024-01-10 00:00:03", "order_info", "update", {"id": 1, "user_id": 2}),
        change(4, "2024-01-10 00:00:04", "order_info", "bootstrap-start", {}),
        change(5, "2024-01-10 00:00:05", "order_info", "INSERT", {"id": 3}),
        change(6, "2024-01-10 00:00:06", "cart_info", "insert", {"id": 9}),
        change(7, "2024-01-10 00:00:07", "user_info", "insert", {"id": 1, "gender": "F"}),
        change(8, "2024-01-10 00:00:08", "user_info", "update", {"id": 1, "gender": "M"}),
        change(9, "2024-01-10 00:00:09", "user_info", "insert", {"id": "2", "gender": "F"}),
        change(10, "2024-01-10 00:00:10", "user_info", "delete", {"id": 2, "gender": "F"}),
        change(11, "2024-01-10 00:00:11", "base_trademark", "insert", {"id": 5, "tm_name": "Lumo"}),
        change(12, "2024-01-10 00:00:12", "refund_payment", "insert", {"id": 1}),
        change(13, "2024-01-16 00:00:00", "refund_payment", "insert", {"id": 2}),
    ]
    routes = ROUTES + [("base_trademark", "fact", None), ("base_trademark", "dim", None),
                      ("base_trademark", "dim", None), ("refund_payment", "fact", at("2024-01-15 12:00:00"))]
    return write_folder(spark, root, db_changes=changes, table_routes=routes)


def test_normalize_drops_unknown_types(spark, scratch):
    root = _folder(spark, f"{scratch}/wh")
    ops = {r.seq: r.op for r in warehouse.cdc_normalize(spark, root).collect()}
    assert ops[1] == "I" and ops[2] == "I" and ops[3] == "U" and ops[10] == "D"
    assert 4 not in ops and 5 not in ops


def test_routing_lists(spark, scratch):
    root = _folder(spark, f"{scratch}/wh")
    routed = sorted((r.seq, r.kind) for r in warehouse.cdc_route(spark, root).collect())
    assert (6, "fact") not in routed and (6, "dim") not in routed
    assert (11, "fact") in routed and (11, "dim") in routed
    assert routed.count((11, "dim")) == 1
    assert (12, "fact") not in routed and (13, "fact") in routed
    facts = {r.seq: r.route for r in warehouse.cdc_facts(spark, root).collect()}
    assert facts[1] == "DWD_ORDER_INFO_I_1018" and facts[2] == "DWD_ORDER_INFO_I_1018"
    assert facts[3] == "DWD_ORDER_INFO_U_1018"


def test_latest_dimension_rows_and_deletes(spark, scratch):
    root = _folder(spark, f"{scratch}/wh")
    dims = {(r.table_name, r.id): r for r in warehouse.cdc_dimensions(spark, root).collect()}
    assert dims[("user_info", 1)].op == "U" and '"M"' in dims[("user_info", 1)].data
    assert dims[("user_info", 2)].op == "D"
    applied = {(r.table_name, r.id) for r in warehouse.cdc_dimensions_apply_deletes(spark, root).collect()}
    assert ("user_info", 2) not in applied and ("user_info", 1) in applied
    users = {r.id: r.gender for r in warehouse.user_dim(spark, root).collect()}
    assert users == {1: "M", 2: "F"}


def test_dimensions_as_of_a_moment(spark, scratch):
    root = _folder(spark, f"{scratch}/wh")
    before = warehouse.cdc_dimensions_as_of(spark, root, at("2024-01-10 00:00:07"))
    rows = {(r.table_name, r.id): r.op for r in before.collect()}
    assert rows == {("user_info", 1): "I"}


def test_data_keeps_digits_and_quotes(spark, scratch):
    """Made-up envelopes: text, a number of many digits, null, and a long amount that an order must keep."""
    texts = ['{"table":"t","type":"insert","data":"abc"}', '{"table":"t","type":"insert","data":{"x":1234567890123456.78}}',
             '{"table":"t","type":"insert","data":null}', '{"table":"t","type":"insert","data":"12"}', '{"table":"t","data":{"x":0.0}}']
    order = change(6, "2024-01-10 00:00:00", "order_info", "insert", {"id": "7\n", "total_amount": 1})
    long = (7, at("2024-01-10 00:00:00"), 0, '{"table":"order_info","type":"insert","data":{"id":8,"total_amount":1234567890123456.78,"feight_fee":true}}')
    rows = [(i, at("2024-01-10 00:00:00"), 0, t) for i, t in enumerate(texts)]
    root = write_folder(spark, scratch, db_changes=[*rows, order, long], table_routes=ROUTES)
    data = {r.seq: r.data for r in warehouse.cdc_parse(spark, root).collect()}
    assert [data[i] for i in range(5)] == ['"abc"', '{"x":1234567890123456.78}', None, '"12"', '{"x":0.0}']
    headers = warehouse.order_info_decode(spark, root).collect()
    assert [(h.id, str(h.total_amount), str(h.freight_fee)) for h in headers] == [(8, "1234567890123456.78", "0.00")]
