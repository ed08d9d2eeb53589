"""Log split cases: which outputs each kind of record feeds."""

from __future__ import annotations

import json

import pytest

from tests.helpers import log, ms, write_folder
from tidemart.operators import logs
from tidemart.plans import warehouse
from tidemart.streaming import jobs
from tidemart.streaming.sinks import read_topics, write_topics

COMMON = {"mid": "m1", "uid": "7", "ar": "3", "ch": "web", "is_new": "1", "md": "X1", "os": "iOS", "vc": "v1", "ba": "B"}
TS = ms("2024-01-15 10:00:00")
PAGE = {"page_id": "home", "during_time": 100}

# Made-up app log records, one per case.
CASES = {
    "page_displays_action": {"common": COMMON, "ts": TS, "page": PAGE,
                             "displays": [{"display_type": "query", "item": "1", "item_type": "sku_id", "order": 1, "pos_id": 2},
                                          {"display_type": "promotion", "item": "2", "item_type": "sku_id", "order": 2, "pos_id": 3}],
                             "actions": [{"action_id": "cart_add", "item": "1", "item_type": "sku_id", "ts": TS + 5}]},
    "same_with_err": {"common": COMMON, "ts": TS, "page": PAGE, "displays": [{"item": "1"}, {"item": "2"}],
                      "actions": [{"action_id": "x", "ts": TS}], "err": {"error_code": 1, "msg": "boom"}},
    "err_without_common": {"err": {}},
    "page_empty_displays": {"common": COMMON, "ts": TS, "page": PAGE, "displays": []},
    "page_and_start": {"common": COMMON, "ts": TS, "page": PAGE, "start": {"entry": "icon", "loading_time": "300"}},
    "displays_without_page": {"common": COMMON, "ts": TS, "displays": [{"item": "1"}], "actions": [{"action_id": "x"}]},
    "page_without_common": {"ts": TS, "page": PAGE},
}
EXPECTED = {  # error, page, display, action, start, reject
    "page_displays_action": (0, 1, 2, 1, 0, 0),
    "same_with_err": (1, 0, 0, 0, 0, 0),
    "err_without_common": (1, 0, 0, 0, 0, 0),
    "page_empty_displays": (0, 1, 0, 0, 0, 0),
    "page_and_start": (0, 1, 0, 0, 1, 0),
    "displays_without_page": (0, 0, 0, 0, 0, 0),
    "page_without_common": (0, 0, 0, 0, 0, 1),
    "malformed": (0, 0, 0, 0, 0, 1),
}
OUTPUTS = ["error", "page", "display", "action", "start", "reject"]


def _counts(spark, parsed):
    return {
        "error": logs.log_errors(parsed).count(),
        "page": logs.log_pages(parsed).count(),
        "display": logs.log_displays(parsed).count(),
        "action": logs.log_actions(parsed).count(),
        "start": logs.log_starts(parsed).count(),
        "reject": logs.log_rejects(parsed).count(),
    }


@pytest.mark.parametrize("case", sorted(EXPECTED))
def test_record_feeds_expected_outputs(spark, case):
    value = '{"common":{"mid":"m1"},"ts":12' if case == "malformed" else json.dumps(CASES[case])
    raw = spark.createDataFrame([log("2024-01-15 10:00:01", value)], "arrived_at timestamp, topic_partition int, value string")
    counts = _counts(spark, logs.parse_log(raw))
    assert tuple(counts[o] for o in OUTPUTS) == EXPECTED[case]


def test_statuses_of_unreadable_and_odd_records(spark):
    # Made-up raw records covering each classification.
    values = ["", "ping", "null", "[]", '{"common":', None,
              json.dumps({"common": "x", "ts": TS}),
              json.dumps({"common": {"mid": ""}, "ts": TS}),
              json.dumps({"common": {"mid": "m"}, "ts": "1.5"}),
              json.dumps({"common": {"mid": "m"}, "ts": str(TS)}),
              json.dumps({"common": {"mid": 7}, "ts": TS, "err": None})]
    raw = spark.createDataFrame([log("2024-01-15 10:00:00", v) for v in values],
                                "arrived_at timestamp, topic_partition int, value string")
    got = [(r.value, r.status, r.mid, r.ts) for r in logs.log_parse(logs.parse_log(raw)).collect()]
    status = {v: s for v, s, _, _ in got}
    for bad in ["", "ping", "null", "[]", '{"common":', None]:
        assert status[bad] == "bad"
    assert status[values[6]] == "reject"
    assert status[values[7]] == "reject"
    assert status[values[8]] == "reject"
    assert status[values[9]] == "ok"
    ok_numeric_mid = [g for g in got if g[0] == values[10]][0]
    assert ok_numeric_mid[1:] == ("ok", "7", TS)


def test_lenient_page_fields(spark):
    doc = {"common": COMMON, "ts": TS, "page": {"page_id": "p", "last_page_id": "", "during_time": "250"}}
    doc2 = {"common": COMMON, "ts": TS, "page": {"page_id": "q", "last_page_id": None, "during_time": 1.5}}
    raw = spark.createDataFrame([log("2024-01-15 10:00:00", doc), log("2024-01-15 10:00:00", doc2)],
                                "arrived_at timestamp, topic_partition int, value string")
    rows = {r.page_id: r for r in logs.log_pages(logs.parse_log(raw)).collect()}
    assert rows["p"].last_page_id == "" and rows["p"].during_time == 250
    assert rows["q"].last_page_id is None and rows["q"].during_time == 0


def test_fanout_json_omits_nulls_and_keeps_error_text(spark):
    err_doc = json.dumps(CASES["same_with_err"])
    raw = spark.createDataFrame([log("2024-01-15 10:00:00", CASES["page_displays_action"]),
                                 log("2024-01-15 10:00:00", err_doc)],
                                "arrived_at timestamp, topic_partition int, value string")
    records = logs.split_records(logs.parse_log(raw)).collect()
    by_topic = {}
    for r in records:
        by_topic.setdefault(r.topic, []).append(r.value)
    assert by_topic[logs.ERROR_TOPIC] == [err_doc]
    page = json.loads(by_topic[logs.PAGE_TOPIC][0])
    assert "last_page_id" not in page and page["mid"] == "m1" and page["during_time"] == 100
    assert len(by_topic[logs.DISPLAY_TOPIC]) == 2 and len(by_topic[logs.ACTION_TOPIC]) == 1


def test_split_job_counts_survive_restart_and_match_batch(spark, scratch):
    rows = [log("2024-01-15 10:00:0%d" % i, CASES[c]) for i, c in enumerate(sorted(CASES))]
    rows.append(log("2024-01-15 10:00:09", "not json"))
    root = write_folder(spark, f"{scratch}/wh", app_log=rows)
    out, ckpt = f"{scratch}/topics", f"{scratch}/ckpt"
    # First run sees the whole table; a second run on the same checkpoint adds nothing.
    jobs.finish(jobs.split_log(jobs.streams.table_stream(spark, root, "app_log"), out, ckpt))
    jobs.finish(jobs.split_log(jobs.streams.table_stream(spark, root, "app_log"), out, ckpt))
    counts = {r.output: r.rows for r in jobs.split_counts(spark, out).collect()}
    expected = {o: sum(EXPECTED[c][i] for c in CASES) for i, o in enumerate(OUTPUTS)}
    expected["reject"] += 1
    assert counts == expected
    assert warehouse.log_parse(spark, root).count() == len(rows)


def write_plans(spark):
    """Plans of the session's writes so far, the latest last."""
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size())]
    return [plan for plan in plans if "InsertIntoHadoopFsRelationCommand" in plan]


def test_delivered_records_are_not_sorted(spark, scratch):
    records = spark.createDataFrame([(f"t{i % 20}", str(i)) for i in range(100)], "topic string, value string")
    write_topics(records, f"{scratch}/topics", 0)
    assert "Sort" not in write_plans(spark)[-1]
    assert sorted((r.topic, r.value) for r in read_topics(spark, f"{scratch}/topics").collect()) == sorted(map(tuple, records.collect()))


def test_split_job_does_not_sort_its_records(spark, scratch):
    root = write_folder(spark, f"{scratch}/wh", app_log=[log("2024-01-15 10:00:00", CASES[c]) for c in sorted(CASES)])
    jobs.finish(jobs.split_log(jobs.streams.table_stream(spark, root, "app_log"), f"{scratch}/topics", f"{scratch}/ckpt"))
    assert "Sort" not in write_plans(spark)[-1]


def test_only_single_json_objects_are_read(spark, scratch):
    # Made-up records: text around or after an object, other quotes, and an indented error record.
    error = json.dumps({"err": {"error_code": 1, "msg": "a\nb"}}, indent=2)
    values = ['{"ts":1} trailing', '{"ts":1}{"ts":2}', '{"ts":1},{"ts":2}', '{"ts":1}]', "{'ts':1}", "[]", "null", "", "ping"]
    rows = [log("2024-01-15 10:00:01", v) for v in [*values, '{"common":"x","ts":1}', error]]
    raw = spark.createDataFrame(rows, "arrived_at timestamp, topic_partition int, value string")
    status = {r.value: r.status for r in logs.parse_log(raw).select("value", "status").collect()}
    assert status == {v: "bad" for v in values} | {'{"common":"x","ts":1}': "reject", error: "error"}
    write_topics(logs.split_records(logs.parse_log(raw)), f"{scratch}/topics", 0)
    assert [r.value for r in read_topics(spark, f"{scratch}/topics").collect()] == [error]
