"""Splitting the raw app log into typed event outputs.

A raw record is one JSON document holding a device block (``common``), an event time
(``ts``) and one or more of ``page``, ``displays``, ``actions``, ``start`` and ``err``.
:func:`parse_log` reads each record once; every output below is a projection or an
``explode`` of that one parse, so the split is a single narrow stage.

Classification of a record (``status``):

* ``bad``    - not a JSON object (cut off, ``ping``, ``[]``, ``null``, empty).
* ``error``  - carries a non-null ``err``; it goes whole to the error output and nowhere else.
* ``reject`` - ``common`` is not an object, ``common.mid`` is absent or empty, or ``ts`` is
  not an integer.
* ``ok``     - feeds the page, display, action and start outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart import schemas
from tidemart.functions.lenient import evaluated_once, integer_or_null, integer_or_zero, json_object

# Downstream topic of each output.
ERROR_TOPIC = "DWD_ERROR_LOG_TOPIC"
START_TOPIC = "DWD_START_LOG_TOPIC"
PAGE_TOPIC = "DWD_PAGE_LOG_TOPIC"
DISPLAY_TOPIC = "DWD_PAGE_DISPLAY_TOPIC"
ACTION_TOPIC = "DWD_PAGE_ACTION_TOPIC"
REJECT_TOPIC = "DWD_REJECT_LOG_TOPIC"

OUTPUT_TOPICS = {
    "error": ERROR_TOPIC,
    "start": START_TOPIC,
    "page": PAGE_TOPIC,
    "display": DISPLAY_TOPIC,
    "action": ACTION_TOPIC,
    "reject": REJECT_TOPIC,
}


def _rec() -> Column:
    return F.col("rec")


def parse_log(raw: DataFrame) -> DataFrame:
    """Parse each raw record once and classify it.

    Keeps the input columns and adds ``rec`` (the parsed document, null for bad records),
    ``status``, ``mid``, ``ts`` (integer event time) and ``has_page``/``has_start``.
    """
    with_rec = evaluated_once(raw, rec=json_object(F.col("value"), schemas.LOG_RECORD))
    mid = _rec()["common"]["mid"]
    ts = integer_or_null(_rec()["ts"])
    status = (
        F.when(_rec().isNull(), "bad")
        .when(_rec()["err"].isNotNull(), "error")
        .when(_rec()["common"].isNull() | mid.isNull() | (mid == "") | ts.isNull(), "reject")
        .otherwise("ok")
    )
    return with_rec.select(
        *raw.columns,
        "rec",
        status.alias("status"),
        mid.alias("mid"),
        ts.alias("ts"),
        F.coalesce(_rec()["page"].isNotNull(), F.lit(False)).alias("has_page"),
        F.coalesce(_rec()["start"].isNotNull(), F.lit(False)).alias("has_start"),
    )


def log_parse(parsed: DataFrame) -> DataFrame:
    """Every record with its classification and raw text."""
    return parsed.select(
        "arrived_at", "topic_partition", "value", "status", "mid", "ts", "has_page", "has_start"
    )


def log_rejects(parsed: DataFrame) -> DataFrame:
    """Quarantine: records that cannot be split, with the reason ('bad' or 'reject')."""
    return parsed.where(F.col("status").isin("bad", "reject")).select(
        "arrived_at", "topic_partition", "value", F.col("status").alias("reason")
    )


def log_errors(parsed: DataFrame) -> DataFrame:
    """Error output: records with an ``err`` object, passed on whole."""
    return parsed.where(F.col("status") == "error").select("arrived_at", "value")


# ---- flattened columns --------------------------------------------------------------------


def device_columns() -> list[Column]:
    """The renamed device block: uid->user_id, ar->province_id, ch->channel, md->model,
    os->operate_system, vc->version_code, ba->brand."""
    c = _rec()["common"]
    return [
        c["mid"].alias("mid"),
        c["uid"].alias("user_id"),
        c["ar"].alias("province_id"),
        c["ch"].alias("channel"),
        c["is_new"].alias("is_new"),
        c["md"].alias("model"),
        c["os"].alias("operate_system"),
        c["vc"].alias("version_code"),
        c["ba"].alias("brand"),
    ]


def page_columns() -> list[Column]:
    """Device block, page fields (item->page_item, item_type->page_item_type) and ts."""
    p = _rec()["page"]
    return device_columns() + [
        p["page_id"].alias("page_id"),
        p["last_page_id"].alias("last_page_id"),
        p["item"].alias("page_item"),
        p["item_type"].alias("page_item_type"),
        integer_or_zero(p["during_time"]).alias("during_time"),
        p["source_type"].alias("source_type"),
        F.col("ts"),
    ]


def start_columns() -> list[Column]:
    s = _rec()["start"]
    return device_columns() + [
        s["entry"].alias("entry"),
        s["open_ad_id"].alias("open_ad_id"),
        integer_or_zero(s["loading_time"]).alias("loading_time_ms"),
        integer_or_zero(s["open_ad_ms"]).alias("open_ad_ms"),
        integer_or_zero(s["open_ad_skip_ms"]).alias("open_ad_skip_ms"),
        F.col("ts"),
    ]


def _display_columns(d: Column) -> list[Column]:
    return [
        d["display_type"].alias("display_type"),
        d["item"].alias("display_item"),
        d["item_type"].alias("display_item_type"),
        d["order"].alias("display_order"),
        d["pos_id"].alias("display_pos_id"),
    ]


def _action_columns(a: Column) -> list[Column]:
    return [
        a["action_id"].alias("action_id"),
        a["item"].alias("action_item"),
        a["item_type"].alias("action_item_type"),
        integer_or_null(a["ts"]).alias("action_ts"),
    ]



def elements(texts: Column, schema: T.StructType) -> Column:
    """The non-null elements of an array of JSON texts; one that is not an object has null fields."""
    read = lambda text: F.coalesce(F.from_json(text, schema), F.from_json(F.lit("{}"), schema))
    return F.transform(F.filter(texts, lambda text: text.isNotNull()), read)


def _ok() -> Column:
    return F.col("status") == "ok"


def log_common(parsed: DataFrame) -> DataFrame:
    """Device block and event time of every splittable record."""
    return parsed.where(_ok()).select(*device_columns(), "ts")


def log_pages(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Page output: one row per page view of a splittable record.

    ``keep`` carries extra input columns (for example ``value`` or ``arrived_at``) for
    steps that break ties on them.
    """
    return parsed.where(_ok() & F.col("has_page")).select(*page_columns(), *keep)


def log_displays(parsed: DataFrame) -> DataFrame:
    """Display output: one row per non-null impression of a page view, with page context."""
    return (
        parsed.where(_ok() & F.col("has_page"))
        .select(*page_columns(), F.explode(elements(_rec()["displays"], schemas.LOG_DISPLAY)).alias("_d"))
        .select(*schemas.PAGE_COLUMNS, *_display_columns(F.col("_d")))
    )


def log_actions(parsed: DataFrame) -> DataFrame:
    """Action output: one row per non-null action on a page view, with page context."""
    return (
        parsed.where(_ok() & F.col("has_page"))
        .select(*page_columns(), F.explode(elements(_rec()["actions"], schemas.LOG_ACTION)).alias("_a"))
        .select(*schemas.PAGE_COLUMNS, *_action_columns(F.col("_a")))
    )


def log_starts(parsed: DataFrame) -> DataFrame:
    """Start output: one row per app launch, whether or not it also has a page."""
    return parsed.where(_ok() & F.col("has_start")).select(*start_columns())


# ---- one-pass fan-out --------------------------------------------------------------------

_ENTRY = "struct<topic:string,value:string>"


def _entries(condition: Column, entries: Column) -> Column:
    return F.when(condition, entries).otherwise(F.array().cast(f"array<{_ENTRY}>"))


def _entry(topic: str, value: Column) -> Column:
    return F.struct(F.lit(topic).alias("topic"), value.alias("value"))


def split_records(parsed: DataFrame, with_rejects: bool = False) -> DataFrame:
    """All outputs of the split as ``(topic, value)`` rows, from one pass over the records.

    Errors keep their raw text; the other outputs are JSON objects of their columns with
    null columns left out. With ``with_rejects`` the quarantined records are included under
    :data:`REJECT_TOPIC`, as JSON with their arrival metadata and reason.
    """
    ok = _ok()
    page = F.struct(*page_columns())
    page_fields = [page[c].alias(c) for c in schemas.PAGE_COLUMNS]
    displays = F.transform(
        elements(_rec()["displays"], schemas.LOG_DISPLAY),
        lambda d: _entry(DISPLAY_TOPIC, F.to_json(F.struct(*page_fields, *_display_columns(d)))),
    )
    actions = F.transform(
        elements(_rec()["actions"], schemas.LOG_ACTION),
        lambda a: _entry(ACTION_TOPIC, F.to_json(F.struct(*page_fields, *_action_columns(a)))),
    )
    parts = [
        _entries(F.col("status") == "error", F.array(_entry(ERROR_TOPIC, F.col("value")))),
        _entries(ok & F.col("has_start"), F.array(_entry(START_TOPIC, F.to_json(F.struct(*start_columns()))))),
        _entries(ok & F.col("has_page"), F.array(_entry(PAGE_TOPIC, F.to_json(page)))),
        _entries(ok & F.col("has_page"), F.coalesce(displays, F.array().cast(f"array<{_ENTRY}>"))),
        _entries(ok & F.col("has_page"), F.coalesce(actions, F.array().cast(f"array<{_ENTRY}>"))),
    ]
    if with_rejects:
        reject = F.to_json(F.struct("arrived_at", "topic_partition", "value", F.col("status").alias("reason")))
        parts.append(_entries(F.col("status").isin("bad", "reject"), F.array(_entry(REJECT_TOPIC, reject))))
    return parsed.select(F.explode(F.concat(*parts)).alias("_e")).select("_e.topic", "_e.value")
