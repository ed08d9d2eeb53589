"""Reference SQL (DuckDB dialect) for the warehouse's queries.

Each constant states, independently of the Spark code, what one query returns when the
raw tables are registered as views under their names (``app_log``, ``db_changes``,
``table_routes``, ``report_requests``). They use the same default parameters as
:mod:`tidemart.plans.warehouse`: report day 2024-01-15, ages as of 2024-02-01, search
text 'red' and snapshot moment 2024-01-15 00:00:00 UTC. Tests compare the Spark queries
with them row for row.
"""

from __future__ import annotations

# ---- shared steps (CTE bodies) ----------------------------------------------------------

_INT = "CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _int(x: str) -> str:
    return _INT.format(x=x)


def _int0(x: str) -> str:
    return f"COALESCE({_int(x)}, 0)"


def _money0(x: str) -> str:
    return f"COALESCE(TRY_CAST({x} AS DECIMAL(18,2)), 0)"


def _utc_date(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({ts} / 86400000.0) AS INTEGER))"


def _utc_hour(ts: str) -> str:
    return f"lpad(CAST(CAST(floor((({ts} % 86400000) + 86400000) % 86400000 / 3600000.0) AS INTEGER) AS VARCHAR), 2, '0')"


def _dt_date(t: str) -> str:
    ok = f"(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND TRY_STRPTIME({t}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
    return f"CASE WHEN {ok} THEN CAST(substr({t}, 1, 10) AS DATE) END"


def _dt_hour(t: str) -> str:
    ok = f"(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND TRY_STRPTIME({t}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
    return f"CASE WHEN {ok} THEN substr({t}, 12, 2) END"


def _date(t: str) -> str:
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END"


def _tokens(t: str) -> str:
    return f"regexp_extract_all(regexp_replace(lower({t}), '(\\p{{Han}})', ' \\1 ', 'g'), '[\\p{{L}}\\p{{N}}]+')"


def _with(ctes: list[tuple[str, str]], body: str) -> str:
    return "WITH " + ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes) + "\n" + body


_LOG = [
    ("log_json", """
SELECT arrived_at, topic_partition, value,
       CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
FROM app_log"""),
    ("log_class", f"""
SELECT *,
  CASE WHEN j IS NULL THEN 'bad'
       WHEN json_type(j, '$.err') IS NOT NULL AND json_type(j, '$.err') <> 'NULL' THEN 'error'
       WHEN json_type(j, '$.common') IS DISTINCT FROM 'OBJECT' OR (j->>'$.common.mid') IS NULL
            OR (j->>'$.common.mid') = '' OR {_int("(j->>'$.ts')")} IS NULL THEN 'reject'
       ELSE 'ok' END AS status,
  j->>'$.common.mid' AS mid,
  {_int("(j->>'$.ts')")} AS ts,
  COALESCE(json_type(j, '$.page') = 'OBJECT', false) AS has_page,
  COALESCE(json_type(j, '$.start') = 'OBJECT', false) AS has_start
FROM log_json"""),
    ("log_pages", f"""
SELECT j->>'$.common.mid' AS mid, j->>'$.common.uid' AS user_id, j->>'$.common.ar' AS province_id,
       j->>'$.common.ch' AS channel, j->>'$.common.is_new' AS is_new, j->>'$.common.md' AS model,
       j->>'$.common.os' AS operate_system, j->>'$.common.vc' AS version_code, j->>'$.common.ba' AS brand,
       j->>'$.page.page_id' AS page_id, j->>'$.page.last_page_id' AS last_page_id,
       j->>'$.page.item' AS page_item, j->>'$.page.item_type' AS page_item_type,
       {_int0("(j->>'$.page.during_time')")} AS during_time, j->>'$.page.source_type' AS source_type, ts,
       value, arrived_at, j
FROM log_class WHERE status = 'ok' AND has_page"""),
    ("entry_pages", "SELECT * FROM log_pages WHERE last_page_id IS NULL"),
    ("first_visit", f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, {_utc_date('ts')} AS dt, {_utc_hour('ts')} AS hr,
         row_number() OVER (PARTITION BY {_utc_date('ts')}, mid ORDER BY ts, value) AS rn
  FROM entry_pages) WHERE rn = 1"""),
]

_PAGE_COLS = ("mid, user_id, province_id, channel, is_new, model, operate_system, version_code, brand, "
              "page_id, last_page_id, page_item, page_item_type, during_time, source_type, ts")
_VISIT_COLS = ("mid, user_id, province_id, channel, is_new, model, operate_system, version_code, brand, "
               "page_id, page_item, page_item_type, during_time, source_type, ts, dt, hr")

_CHANGES = [
    ("chg_json", """
SELECT seq, arrived_at, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
FROM db_changes"""),
    ("cdc_parse", """
SELECT seq, arrived_at, j IS NOT NULL AS valid, j->>'$.table' AS table_name, j->>'$.type' AS type,
       CASE WHEN json_type(j, '$.data') IS NOT NULL AND json_type(j, '$.data') <> 'NULL'
            THEN CAST(json_extract(j, '$.data') AS VARCHAR) END AS data
FROM chg_json"""),
    ("cdc_normalize", """
SELECT seq, arrived_at, table_name,
       CASE type WHEN 'insert' THEN 'I' WHEN 'bootstrap-insert' THEN 'I' WHEN 'update' THEN 'U' WHEN 'delete' THEN 'D' END AS op,
       data
FROM cdc_parse WHERE valid AND type IN ('insert', 'bootstrap-insert', 'update', 'delete')"""),
    ("eff_routes", """
SELECT table_name, kind,
       CASE WHEN count(*) FILTER (WHERE listed_at IS NULL) > 0 THEN NULL ELSE min(listed_at) END AS listed_at
FROM table_routes GROUP BY table_name, kind"""),
    ("cdc_route", """
SELECT c.seq, c.arrived_at, r.kind, c.table_name, c.op, c.data
FROM cdc_normalize c JOIN eff_routes r
  ON c.table_name = r.table_name AND (r.listed_at IS NULL OR r.listed_at <= c.arrived_at)"""),
    ("cdc_facts", """
SELECT seq, arrived_at, 'DWD_' || upper(table_name) || '_' || op || '_1018' AS route, data
FROM cdc_route WHERE kind = 'fact'"""),
    ("dim_changes", f"""
SELECT seq, arrived_at, table_name, op, data, {_int("(data::JSON->>'$.id')")} AS id
FROM cdc_route WHERE kind = 'dim' AND {_int("(data::JSON->>'$.id')")} IS NOT NULL"""),
    ("cdc_dimensions", """
SELECT table_name, id, seq, op, data FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC) AS rn FROM dim_changes) WHERE rn = 1"""),
    ("user_dim", f"""
SELECT id, data::JSON->>'$.gender' AS gender, {_date("(data::JSON->>'$.birthday')")} AS birthday,
       CAST(year(DATE '2024-02-01') - year({_date("(data::JSON->>'$.birthday')")})
         - CASE WHEN 2 * 100 + 1 < month({_date("(data::JSON->>'$.birthday')")}) * 100 + day({_date("(data::JSON->>'$.birthday')")}) THEN 1 ELSE 0 END AS INTEGER) AS user_age
FROM cdc_dimensions WHERE table_name = 'user_info'"""),
    ("province_dim", """
SELECT id, data::JSON->>'$.name' AS name, data::JSON->>'$.area_code' AS area_code,
       data::JSON->>'$.iso_code' AS iso_code, data::JSON->>'$.iso_3166_2' AS iso_3166_2
FROM cdc_dimensions WHERE table_name = 'base_province'"""),
    ("header_copies", f"""
SELECT seq, arrived_at,
  {_int("(data::JSON->>'$.id')")} AS id, {_int("(data::JSON->>'$.user_id')")} AS user_id,
  {_int("(data::JSON->>'$.province_id')")} AS province_id, data::JSON->>'$.order_status' AS order_status,
  {_money0("(data::JSON->>'$.total_amount')")} AS total_amount,
  {_money0("(data::JSON->>'$.activity_reduce_amount')")} AS activity_reduce_amount,
  {_money0("(data::JSON->>'$.coupon_reduce_amount')")} AS coupon_reduce_amount,
  {_money0("(data::JSON->>'$.original_total_amount')")} AS original_total_amount,
  {_money0("(data::JSON->>'$.feight_fee')")} AS freight_fee,
  {_money0("(data::JSON->>'$.feight_fee_reduce')")} AS freight_fee_reduce,
  data::JSON->>'$.create_time' AS create_time, data::JSON->>'$.operate_time' AS operate_time,
  data::JSON->>'$.expire_time' AS expire_time, data::JSON->>'$.refundable_time' AS refundable_time
FROM cdc_facts WHERE route = 'DWD_ORDER_INFO_I_1018' AND {_int("(data::JSON->>'$.id')")} IS NOT NULL"""),
    ("line_copies", f"""
SELECT seq, arrived_at,
  {_int("(data::JSON->>'$.id')")} AS id, {_int("(data::JSON->>'$.order_id')")} AS order_id,
  {_int("(data::JSON->>'$.sku_id')")} AS sku_id, data::JSON->>'$.sku_name' AS sku_name,
  {_money0("(data::JSON->>'$.order_price')")} AS order_price, {_int0("(data::JSON->>'$.sku_num')")} AS sku_num,
  data::JSON->>'$.create_time' AS create_time,
  {_money0("(data::JSON->>'$.split_total_amount')")} AS split_total_amount,
  {_money0("(data::JSON->>'$.split_activity_amount')")} AS split_activity_amount,
  {_money0("(data::JSON->>'$.split_coupon_amount')")} AS split_coupon_amount
FROM cdc_facts WHERE route = 'DWD_ORDER_DETAIL_I_1018' AND {_int("(data::JSON->>'$.id')")} IS NOT NULL"""),
    ("headers", "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM header_copies) WHERE rn = 1"),
    ("lines", "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM line_copies) WHERE rn = 1"),
    ("order_enrich", f"""
SELECT h.*, {_dt_date('h.create_time')} AS create_date, {_dt_hour('h.create_time')} AS create_hour,
       u.gender AS user_gender, u.user_age, p.name AS province_name, p.area_code AS province_area_code,
       p.iso_3166_2 AS province_3166_2_code, p.iso_code AS province_iso_code
FROM headers h LEFT JOIN user_dim u ON h.user_id = u.id LEFT JOIN province_dim p ON h.province_id = p.id"""),
    ("wide_batch", """
SELECT l.id AS detail_id, l.order_id, l.sku_id, l.sku_name, l.order_price, l.sku_num, l.create_time,
       l.split_total_amount, l.split_activity_amount, l.split_coupon_amount,
       h.province_id, h.user_id, h.order_status, h.total_amount, h.activity_reduce_amount,
       h.coupon_reduce_amount, h.original_total_amount, h.freight_fee, h.freight_fee_reduce,
       h.expire_time, h.refundable_time, h.operate_time, h.create_date, h.create_hour,
       h.province_name, h.province_area_code, h.province_3166_2_code, h.province_iso_code,
       h.user_gender, h.user_age
FROM lines l JOIN order_enrich h ON l.order_id = h.id"""),
    ("matched_lines", """
SELECT DISTINCT l.id AS detail_id FROM line_copies l JOIN header_copies h
  ON l.order_id = h.id AND abs(epoch_us(l.arrived_at) - epoch_us(h.arrived_at)) <= 86400000000"""),
    ("wide", "SELECT * FROM wide_batch WHERE detail_id IN (SELECT detail_id FROM matched_lines)"),
]


def _dau_wide_body(cols: str) -> str:
    return f"""
SELECT {cols} FROM (
  SELECT v.mid, v.user_id, v.province_id, v.channel, v.is_new, v.model, v.operate_system, v.version_code, v.brand,
         v.page_id, v.page_item, v.page_item_type, v.during_time, v.source_type,
         u.gender AS user_gender, u.user_age, p.name AS province_name, p.iso_code AS province_iso_code,
         p.iso_3166_2 AS province_3166_2_code, p.area_code AS province_area_code, v.dt, v.hr, v.ts
  FROM first_visit v
  LEFT JOIN user_dim u ON v.user_id = CAST(u.id AS VARCHAR)
  LEFT JOIN province_dim p ON v.province_id = CAST(p.id AS VARCHAR))"""


_DAU_WIDE_COLS = ("mid, user_id, province_id, channel, is_new, model, operate_system, version_code, brand, page_id, "
                  "page_item, page_item_type, during_time, source_type, user_gender, user_age, province_name, "
                  "province_iso_code, province_3166_2_code, province_area_code, dt, hr, ts")

_SEARCH = [
    ("matches", f"""
SELECT * FROM wide WHERE create_date = DATE '2024-01-15'
  AND len({_tokens("'red'")}) > 0
  AND list_has_all({_tokens('sku_name')}, {_tokens("'red'")})"""),
]

_WIDE_COLS = ("detail_id, order_id, sku_id, sku_name, order_price, sku_num, create_time, split_total_amount, "
              "split_activity_amount, split_coupon_amount, province_id, user_id, order_status, total_amount, "
              "activity_reduce_amount, coupon_reduce_amount, original_total_amount, freight_fee, freight_fee_reduce, "
              "expire_time, refundable_time, operate_time, create_date, create_hour, province_name, "
              "province_area_code, province_3166_2_code, province_iso_code, user_gender, user_age")

_AGES = """
SELECT user_age AS age, CAST(sum(split_total_amount) AS DECIMAL(28,2)) AS amount, count(*) AS lines
FROM matches WHERE user_age IS NOT NULL GROUP BY user_age ORDER BY lines DESC, age LIMIT 100"""

_REQUEST_SEARCHES = [
    ("calls", f"""
SELECT *, {_date('td')} AS day,
       list_sort(list_distinct(COALESCE({_tokens('item_name')}, []))) AS q
FROM report_requests"""),
    ("search_keys", "SELECT DISTINCT day, q FROM calls WHERE day IS NOT NULL AND len(q) > 0"),
    ("request_matches", f"""
SELECT k.day, k.q, w.detail_id, w.user_gender, w.user_age, w.split_total_amount, w.sku_name
FROM search_keys k JOIN wide w ON w.create_date = k.day
WHERE list_has_all({_tokens('w.sku_name')}, k.q)"""),
]

# ---- queries ------------------------------------------------------------------------------

LOG_PARSE = _with(_LOG[:2], "SELECT arrived_at, topic_partition, value, status, mid, ts, has_page, has_start FROM log_class")
LOG_REJECTS = _with(_LOG[:2], "SELECT arrived_at, topic_partition, value, status AS reason FROM log_class WHERE status IN ('bad', 'reject')")
LOG_ERRORS = _with(_LOG[:2], "SELECT arrived_at, value FROM log_class WHERE status = 'error'")
LOG_COMMON = _with(_LOG[:2], """
SELECT j->>'$.common.mid' AS mid, j->>'$.common.uid' AS user_id, j->>'$.common.ar' AS province_id,
       j->>'$.common.ch' AS channel, j->>'$.common.is_new' AS is_new, j->>'$.common.md' AS model,
       j->>'$.common.os' AS operate_system, j->>'$.common.vc' AS version_code, j->>'$.common.ba' AS brand, ts
FROM log_class WHERE status = 'ok'""")
LOG_PAGES = _with(_LOG[:3], f"SELECT {_PAGE_COLS} FROM log_pages")
LOG_DISPLAYS = _with(_LOG[:3], f"""
SELECT {_PAGE_COLS}, d->>'$.display_type' AS display_type, d->>'$.item' AS display_item,
       d->>'$.item_type' AS display_item_type, d->>'$.order' AS display_order, d->>'$.pos_id' AS display_pos_id
FROM (SELECT *, unnest(json_extract(j, '$.displays[*]')) AS d FROM log_pages) WHERE json_type(d) = 'OBJECT'""")
LOG_ACTIONS = _with(_LOG[:3], f"""
SELECT {_PAGE_COLS}, a->>'$.action_id' AS action_id, a->>'$.item' AS action_item,
       a->>'$.item_type' AS action_item_type, {_int("(a->>'$.ts')")} AS action_ts
FROM (SELECT *, unnest(json_extract(j, '$.actions[*]')) AS a FROM log_pages) WHERE json_type(a) = 'OBJECT'""")
LOG_STARTS = _with(_LOG[:2], f"""
SELECT j->>'$.common.mid' AS mid, j->>'$.common.uid' AS user_id, j->>'$.common.ar' AS province_id,
       j->>'$.common.ch' AS channel, j->>'$.common.is_new' AS is_new, j->>'$.common.md' AS model,
       j->>'$.common.os' AS operate_system, j->>'$.common.vc' AS version_code, j->>'$.common.ba' AS brand,
       j->>'$.start.entry' AS entry, j->>'$.start.open_ad_id' AS open_ad_id,
       {_int0("(j->>'$.start.loading_time')")} AS loading_time_ms, {_int0("(j->>'$.start.open_ad_ms')")} AS open_ad_ms,
       {_int0("(j->>'$.start.open_ad_skip_ms')")} AS open_ad_skip_ms, ts
FROM log_class WHERE status = 'ok' AND has_start""")
LOG_SPLIT_JOB = _with(_LOG[:3], """
SELECT 'error' AS output, count(*) FILTER (WHERE status = 'error') AS rows FROM log_class
UNION ALL SELECT 'reject', count(*) FILTER (WHERE status IN ('bad', 'reject')) FROM log_class
UNION ALL SELECT 'start', count(*) FILTER (WHERE status = 'ok' AND has_start) FROM log_class
UNION ALL SELECT 'page', count(*) FROM log_pages
UNION ALL SELECT 'display', count(*) FROM (SELECT unnest(json_extract(j, '$.displays[*]')) AS d FROM log_pages) WHERE json_type(d) = 'OBJECT'
UNION ALL SELECT 'action', count(*) FROM (SELECT unnest(json_extract(j, '$.actions[*]')) AS a FROM log_pages) WHERE json_type(a) = 'OBJECT'""")
ENTRY_PAGES = _with(_LOG[:4], f"SELECT {_PAGE_COLS} FROM entry_pages")
DAILY_FIRST_VISIT = _with(_LOG, f"SELECT {_VISIT_COLS} FROM first_visit")
DAU_STAGE_COUNTS = _with(_LOG, """
SELECT 'pages' AS stage, (SELECT count(*) FROM log_pages) AS rows
UNION ALL SELECT 'entries', (SELECT count(*) FROM entry_pages)
UNION ALL SELECT 'first_visits', (SELECT count(*) FROM first_visit)""")
DAU_TOTAL = _with(_LOG, "SELECT DATE '2024-01-15' AS dt, count(*) AS devices FROM first_visit WHERE dt = DATE '2024-01-15'")
DAU_BY_HOUR = _with(_LOG, "SELECT hr, count(*) AS devices FROM first_visit WHERE dt = DATE '2024-01-15' GROUP BY hr")
DAU_HOUR_SERIES = _with(_LOG, """
SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hr, COALESCE(n, 0) AS devices
FROM range(24) t(h) LEFT JOIN (SELECT hr, count(*) AS n FROM first_visit WHERE dt = DATE '2024-01-15' GROUP BY hr) c
  ON c.hr = lpad(CAST(h AS VARCHAR), 2, '0')""")
DAU_REALTIME_REPORT = _with(_LOG, """
SELECT 'dauTotal' AS series, NULL AS hr, count(*) AS devices FROM first_visit WHERE dt = DATE '2024-01-15'
UNION ALL SELECT 'dauTd', hr, count(*) FROM first_visit WHERE dt = DATE '2024-01-15' GROUP BY hr
UNION ALL SELECT 'dauYd', hr, count(*) FROM first_visit WHERE dt = DATE '2024-01-14' GROUP BY hr""")
DAU_REPORT_REQUESTS = _with(_LOG, f"""
SELECT r.request_id,
       CASE WHEN {_date('r.td')} IS NOT NULL THEN (SELECT count(*) FROM first_visit WHERE dt = {_date('r.td')}) END AS total,
       CASE WHEN {_date('r.td')} IS NOT NULL THEN (SELECT count(*) FROM first_visit WHERE dt = {_date('r.td')} - 1) END AS yesterday_total
FROM report_requests r WHERE r.endpoint = 'dauRealtime'""")
DAU_FIRST_ARRIVAL = _with(_LOG, f"""
SELECT mid, dt, hr, ts, page_id, user_id FROM (
  SELECT *, {_utc_date('ts')} AS dt, {_utc_hour('ts')} AS hr,
         row_number() OVER (PARTITION BY {_utc_date('ts')}, mid ORDER BY arrived_at, value) AS rn
  FROM entry_pages) WHERE rn = 1""")
DAU_RESUME = _with(_LOG[:4], f"""
SELECT DISTINCT {_utc_date('ts')} AS dt, mid FROM entry_pages WHERE arrived_at >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
EXCEPT
SELECT DISTINCT {_utc_date('ts')} AS dt, mid FROM entry_pages WHERE arrived_at < TIMESTAMPTZ '2024-01-15 00:00:00+00'""")
DAY_SCAN = _with(_LOG, "SELECT mid FROM first_visit WHERE dt = DATE '2024-01-15'")
DAU_HOUR_COUNTS_STREAM = _with(_LOG, "SELECT dt, hr, count(*) AS devices FROM first_visit GROUP BY dt, hr")
PV_BY_HOUR = _with(_LOG[:3], f"SELECT {_utc_date('ts')} AS dt, {_utc_hour('ts')} AS hr, count(*) AS page_views FROM log_pages GROUP BY ALL")
UV_BY_HOUR = _with(_LOG[:3], f"SELECT {_utc_date('ts')} AS dt, {_utc_hour('ts')} AS hr, count(DISTINCT mid) AS devices FROM log_pages GROUP BY ALL")
VISITS_BY_DAY = _with(_LOG, f"""
SELECT e.dt, e.visits, f.devices FROM
  (SELECT {_utc_date('ts')} AS dt, count(*) AS visits FROM entry_pages GROUP BY ALL) e
  JOIN (SELECT dt, count(*) AS devices FROM first_visit GROUP BY dt) f ON e.dt = f.dt""")
DAU_BY_CHANNEL = _with(_LOG, "SELECT dt, channel, count(*) AS devices FROM first_visit GROUP BY dt, channel")
NEW_DEVICE_STATS = _with(_LOG, "SELECT dt, count(*) AS devices, count(*) FILTER (WHERE is_new = '1') AS new_devices FROM first_visit GROUP BY dt")
PAGE_PATH_TRANSITIONS = _with(_LOG[:3], f"""
SELECT {_utc_date('ts')} AS dt, last_page_id AS from_page, page_id AS to_page, count(*) AS moves
FROM log_pages WHERE last_page_id IS NOT NULL AND last_page_id <> '' AND page_id IS NOT NULL GROUP BY ALL""")

CDC_PARSE = _with(_CHANGES[:2], "SELECT seq, arrived_at, valid, table_name, type, data FROM cdc_parse")
CDC_NORMALIZE = _with(_CHANGES[:3], "SELECT seq, arrived_at, table_name, op, data FROM cdc_normalize")
CDC_ROUTE = _with(_CHANGES[:5], "SELECT seq, kind, table_name, op FROM cdc_route")
CDC_FACTS = _with(_CHANGES[:6], "SELECT seq, route, data FROM cdc_facts")
CDC_DIMENSIONS = _with(_CHANGES[:8], "SELECT * FROM cdc_dimensions")
CDC_DIMENSIONS_APPLY_DELETES = _with(_CHANGES[:8], "SELECT * FROM cdc_dimensions WHERE op <> 'D'")
CDC_DIMENSIONS_AS_OF = _with(_CHANGES[:7], """
SELECT table_name, id, seq, op, data FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY seq DESC) AS rn FROM dim_changes
  WHERE arrived_at <= TIMESTAMPTZ '2024-01-15 00:00:00+00') WHERE rn = 1""")
CDC_ROUTE_JOB = _with(_CHANGES[:8], """
SELECT route, count(*) AS rows FROM cdc_facts GROUP BY route
UNION ALL SELECT 'DIM:' || upper(table_name), count(*) FROM cdc_dimensions GROUP BY table_name""")
USER_DIM = _with(_CHANGES[:9], "SELECT * FROM user_dim")
PROVINCE_DIM = _with(_CHANGES[:10], "SELECT * FROM province_dim")
USER_TOTAL = _with(_CHANGES[:2], f"""
SELECT {_dt_date("(data::JSON->>'$.create_time')")} AS day, count(DISTINCT {_int("(data::JSON->>'$.id')")}) AS new_users
FROM cdc_parse WHERE table_name = 'user_info' AND type = 'insert' AND {_int("(data::JSON->>'$.id')")} IS NOT NULL GROUP BY ALL""")
ORDER_INFO_DECODE = _with(_CHANGES[:11], "SELECT * EXCLUDE (arrived_at) FROM header_copies")
ORDER_DETAIL_DECODE = _with(_CHANGES[:12], "SELECT * EXCLUDE (arrived_at) FROM line_copies")
ORDER_ENRICH = _with(_CHANGES[:15], """
SELECT id, user_id, province_id, create_date, create_hour, user_gender, user_age, province_name,
       province_area_code, province_3166_2_code, province_iso_code FROM order_enrich""")
ORDER_MATCH = _with(_CHANGES[:12], """
SELECT COALESCE(h.id, l.order_id) AS order_id, h.id IS NOT NULL AS has_header, COALESCE(l.n, 0) AS lines,
       CASE WHEN h.id IS NOT NULL AND l.n > 0 THEN 'matched' WHEN h.id IS NOT NULL THEN 'header_only' ELSE 'line_only' END AS status
FROM (SELECT DISTINCT id FROM header_copies) h
FULL OUTER JOIN (SELECT order_id, count(DISTINCT id) AS n FROM line_copies WHERE order_id IS NOT NULL GROUP BY order_id) l
  ON h.id = l.order_id""")
ORDER_WIDE_BATCH = _with(_CHANGES[:16], f"SELECT {_WIDE_COLS} FROM wide_batch")
ORDER_STREAM_JOIN = _with(_CHANGES, "SELECT detail_id, order_id, create_date, create_time, split_total_amount, user_gender FROM wide")
ORDER_WIDE_JOB = _with(_CHANGES, f"SELECT {_WIDE_COLS} FROM wide")
ORDER_TABLE_WRITE = _with(_CHANGES, "SELECT detail_id, create_date, order_id, split_total_amount FROM wide")
ORDER_LATE_ARRIVALS = _with(_CHANGES, """
SELECT b.detail_id, b.order_id,
       CAST(trunc((epoch_us(la.t) - epoch_us(ha.t)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM wide_batch b
JOIN (SELECT id, min(arrived_at) AS t FROM line_copies GROUP BY id) la ON la.id = b.detail_id
JOIN (SELECT id, min(arrived_at) AS t FROM header_copies GROUP BY id) ha ON ha.id = b.order_id
WHERE b.detail_id NOT IN (SELECT detail_id FROM wide)""")
ORPHAN_ORDER_LINES = _with(_CHANGES[:14], """
SELECT id AS detail_id, order_id, arrived_at FROM lines
WHERE order_id IS NULL OR order_id NOT IN (SELECT id FROM header_copies)""")
ORDER_TOTALS_BY_DAY = _with(_CHANGES, """
SELECT create_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(28,2)) AS amount,
       CAST(sum(n) AS BIGINT) AS lines, CAST(sum(line_amount) AS DECIMAL(28,2)) AS line_amount
FROM (SELECT create_date, order_id, max(total_amount) AS total_amount, count(*) AS n,
             sum(split_total_amount) AS line_amount FROM wide GROUP BY create_date, order_id)
GROUP BY create_date""")
SALES_BY_PROVINCE = _with(_CHANGES, """
SELECT create_date, province_id, max(province_name) AS province_name,
       CAST(sum(split_total_amount) AS DECIMAL(28,2)) AS amount, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM wide GROUP BY create_date, province_id""")

DAU_WIDE = _with(_LOG + _CHANGES[:10], _dau_wide_body(_DAU_WIDE_COLS))
DAU_JOB = DAU_WIDE
DAU_TABLE_WRITE = _with(_LOG + _CHANGES[:10], _dau_wide_body("mid, dt, ts, page_id, user_gender, province_name"))
DAU_BY_PROVINCE = _with(_LOG + _CHANGES[:10] + [("dau_rows", _dau_wide_body("*"))], """
SELECT dt, province_id, max(province_name) AS province_name, count(*) AS devices FROM dau_rows GROUP BY dt, province_id""")
ENRICHMENT_MISS_COUNTS = _with(_LOG + _CHANGES + [("dau_rows", _dau_wide_body("*"))], """
SELECT 'dau' AS source, dt AS day, count(*) AS rows,
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT CAST(id AS VARCHAR) FROM user_dim)) AS no_user,
       count(*) FILTER (WHERE province_id IS NULL OR province_id NOT IN (SELECT CAST(id AS VARCHAR) FROM province_dim)) AS no_province
FROM dau_rows GROUP BY dt
UNION ALL
SELECT 'order', create_date, count(*),
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN (SELECT id FROM user_dim)),
       count(*) FILTER (WHERE province_id IS NULL OR province_id NOT IN (SELECT id FROM province_dim))
FROM wide GROUP BY create_date""")

SKU_TOKENS = _with(_CHANGES, f"""
SELECT sku_name, {_tokens('sku_name')} AS tokens, CAST(len({_tokens('sku_name')}) AS INTEGER) AS n_tokens
FROM (SELECT DISTINCT sku_name FROM wide)""")
KEYWORD_MATCH = _with(_CHANGES + _SEARCH, "SELECT detail_id, sku_name FROM matches")
ITEM_MATCH_COUNT = _with(_CHANGES + _SEARCH, "SELECT count(*) AS total FROM matches")
SALES_BY_GENDER_REPORT = _with(_CHANGES + _SEARCH, """
SELECT CASE user_gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' ELSE user_gender END AS gender, amount, lines FROM (
  SELECT user_gender, CAST(sum(split_total_amount) AS DECIMAL(28,2)) AS amount, count(*) AS lines
  FROM matches WHERE user_gender IS NOT NULL GROUP BY user_gender ORDER BY lines DESC, user_gender LIMIT 100)""")
SALES_BY_AGE = _with(_CHANGES + _SEARCH, _AGES)
SALES_BY_AGE_BAND_REPORT = _with(_CHANGES + _SEARCH + [("ages", _AGES)], """
SELECT position, band, amount FROM (
  SELECT 1 AS position, '20岁以下' AS band, CAST(COALESCE(sum(amount) FILTER (WHERE age < 20), 0) AS DECIMAL(28,2)) AS amount, count(*) AS n FROM ages
  UNION ALL SELECT 2, '20到29岁', CAST(COALESCE(sum(amount) FILTER (WHERE age >= 20 AND age < 30), 0) AS DECIMAL(28,2)), count(*) FROM ages
  UNION ALL SELECT 3, '30岁以上', CAST(COALESCE(sum(amount) FILTER (WHERE age >= 30), 0) AS DECIMAL(28,2)), count(*) FROM ages)
WHERE n > 0""")
SEARCH_REQUEST_TOTALS = _with(_CHANGES + _REQUEST_SEARCHES, """
SELECT c.request_id, COALESCE(m.n, 0) AS matches
FROM calls c LEFT JOIN (SELECT day, q, count(*) AS n FROM request_matches GROUP BY day, q) m
  ON c.day = m.day AND c.q = m.q
WHERE c.endpoint IN ('detailByItem', 'statsByItem')""")
STATS_REPORT_REQUESTS = _with(_CHANGES + _REQUEST_SEARCHES + [
    ("genders", """
SELECT day, q, CASE k WHEN 'F' THEN '女' WHEN 'M' THEN '男' ELSE k END AS label, amount FROM (
  SELECT day, q, user_gender AS k, CAST(sum(split_total_amount) AS DECIMAL(28,2)) AS amount, count(*) AS lines,
         row_number() OVER (PARTITION BY day, q ORDER BY count(*) DESC, user_gender) AS rk
  FROM request_matches WHERE user_gender IS NOT NULL GROUP BY day, q, user_gender) WHERE rk <= 100"""),
    ("ages", """
SELECT * FROM (
  SELECT day, q, user_age AS age, sum(split_total_amount) AS amount,
         row_number() OVER (PARTITION BY day, q ORDER BY count(*) DESC, user_age) AS rk
  FROM request_matches WHERE user_age IS NOT NULL GROUP BY day, q, user_age) WHERE rk <= 100"""),
    ("bands", """
SELECT day, q, '20岁以下' AS label, CAST(COALESCE(sum(amount) FILTER (WHERE age < 20), 0) AS DECIMAL(28,2)) AS amount FROM ages GROUP BY day, q
UNION ALL SELECT day, q, '20到29岁', CAST(COALESCE(sum(amount) FILTER (WHERE age >= 20 AND age < 30), 0) AS DECIMAL(28,2)) FROM ages GROUP BY day, q
UNION ALL SELECT day, q, '30岁以上', CAST(COALESCE(sum(amount) FILTER (WHERE age >= 30), 0) AS DECIMAL(28,2)) FROM ages GROUP BY day, q"""),
], """
SELECT c.request_id, g.label, g.amount FROM calls c JOIN genders g ON c.day = g.day AND c.q = g.q
WHERE c.endpoint = 'statsByItem' AND c.dim = 'gender'
UNION ALL
SELECT c.request_id, b.label, b.amount FROM calls c JOIN bands b ON c.day = b.day AND c.q = b.q
WHERE c.endpoint = 'statsByItem' AND c.dim = 'age'""")
DAU_REALTIME_REPORT_REQUESTS = _with(_LOG + [
    ("calls", f"SELECT request_id, {_date('td')} AS day FROM report_requests WHERE endpoint = 'dauRealtime'"),
    ("hours", "SELECT dt, hr, count(*) AS devices FROM first_visit GROUP BY dt, hr"),
    ("totals", "SELECT dt, CAST(sum(devices) AS BIGINT) AS devices FROM hours GROUP BY dt"),
], """
SELECT request_id, 'dauTotal' AS series, NULL AS hr, COALESCE(devices, 0) AS devices
FROM calls LEFT JOIN totals ON dt = day WHERE day IS NOT NULL
UNION ALL SELECT request_id, 'dauTd', hr, devices FROM calls JOIN hours ON dt = day
UNION ALL SELECT request_id, 'dauYd', hr, devices FROM calls JOIN hours ON dt = day - 1""")
DEVICE_RETENTION = _with(_LOG + [
    ("seen", "SELECT dt, min(dt) OVER (PARTITION BY mid) AS cohort_day FROM first_visit WHERE dt IS NOT NULL"),
], "SELECT cohort_day, CAST(dt - cohort_day AS INTEGER) AS days_later, count(*) AS devices FROM seen GROUP BY ALL")
VISIT_SUMMARY = _with(_LOG + [
    ("views", "SELECT DISTINCT mid, ts, during_time, last_page_id, value FROM log_pages"),
    ("entries", "SELECT DISTINCT mid, ts AS start_ts FROM views WHERE last_page_id IS NULL"),
    ("placed", "SELECT v.*, e.start_ts FROM views v ASOF JOIN entries e ON v.mid = e.mid AND v.ts >= e.start_ts"),
], """
SELECT mid, start_ts, max(ts) AS end_ts, count(*) AS pages, CAST(sum(during_time) AS BIGINT) AS during_ms, count(*) = 1 AS bounced
FROM placed GROUP BY mid, start_ts""")
SKU_INFO_DIM = _with(_CHANGES, f"""
SELECT id, {_int("(data::JSON->>'$.spu_id')")} AS spu_id, {_int("(data::JSON->>'$.category3_id')")} AS category3_id,
       {_int("(data::JSON->>'$.tm_id')")} AS tm_id, TRY_CAST(data::JSON->>'$.price' AS DECIMAL(18,2)) AS price,
       data::JSON->>'$.sku_name' AS sku_name
FROM cdc_dimensions WHERE table_name = 'sku_info'""")
ORDER_LIFECYCLE_JOB = _with(_CHANGES[:6] + [
    ("rows", f"""
SELECT route, seq, {_int("(data::JSON->>'$.id')")} AS id, {_int("(data::JSON->>'$.order_id')")} AS order_id,
       {_int("(data::JSON->>'$.user_id')")} AS user_id, data::JSON->>'$.order_status' AS order_status,
       {_money0("(data::JSON->>'$.total_amount')")} AS total_amount,
       CASE WHEN {_dt_date("(data::JSON->>'$.operate_time')")} IS NOT NULL THEN data::JSON->>'$.operate_time' ELSE '' END AS changed_at
FROM cdc_facts WHERE {_int("(data::JSON->>'$.id')")} IS NOT NULL"""),
    ("current_orders", """
SELECT * FROM (SELECT *, route LIKE '%\\_D\\_1018' ESCAPE '\\' AS deleted FROM rows WHERE route LIKE 'DWD_ORDER_INFO_%')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, deleted DESC, seq DESC) = 1"""),
    ("money", """
SELECT * FROM rows WHERE route IN ('DWD_PAYMENT_INFO_I_1018', 'DWD_REFUND_PAYMENT_I_1018')
QUALIFY row_number() OVER (PARTITION BY route, id ORDER BY seq) = 1"""),
    ("sums", """
SELECT order_id, sum(total_amount) FILTER (WHERE route LIKE '%PAYMENT_INFO%') AS paid,
       sum(total_amount) FILTER (WHERE route LIKE '%REFUND%') AS refunded FROM money GROUP BY order_id"""),
], """
SELECT o.id AS order_id, o.user_id, o.order_status, o.total_amount, o.deleted,
       CAST(COALESCE(paid, 0) AS DECIMAL(28,2)) AS paid_amount, CAST(COALESCE(refunded, 0) AS DECIMAL(28,2)) AS refunded_amount
FROM current_orders o LEFT JOIN sums s ON o.id = s.order_id""")
SKU_PERFORMANCE_JOB = _with(_LOG[:3] + _CHANGES + [
    ("shown", "SELECT ts, unnest(CAST(j->'$.displays' AS JSON[])) AS d FROM log_pages WHERE json_type(j, '$.displays') = 'ARRAY'"),
    ("done", "SELECT ts, unnest(CAST(j->'$.actions' AS JSON[])) AS a FROM log_pages WHERE json_type(j, '$.actions') = 'ARRAY'"),
    ("events", f"""
SELECT {_utc_date('ts')} AS day, d->>'$.item' AS sku_id, 1 AS i, 0 AS v, 0 AS c, 0 AS l, 0 AS q, 0 AS m FROM shown WHERE d->>'$.item_type' = 'sku_id'
UNION ALL SELECT {_utc_date('ts')}, page_item, 0, 1, 0, 0, 0, 0 FROM log_pages WHERE page_id = 'good_detail' AND page_item_type = 'sku_id'
UNION ALL SELECT {_utc_date('ts')}, a->>'$.item', 0, 0, 1, 0, 0, 0 FROM done WHERE a->>'$.action_id' = 'cart_add' AND a->>'$.item_type' = 'sku_id'
UNION ALL SELECT create_date, CAST(sku_id AS VARCHAR), 0, 0, 0, 1, sku_num, split_total_amount FROM wide"""),
], """
SELECT day, sku_id, CAST(sum(i) AS BIGINT) AS impressions, CAST(sum(v) AS BIGINT) AS views, CAST(sum(c) AS BIGINT) AS cart_adds,
       CAST(sum(l) AS BIGINT) AS order_lines, CAST(sum(q) AS BIGINT) AS quantity, CAST(sum(m) AS DECIMAL(28,2)) AS amount
FROM events WHERE day IS NOT NULL AND sku_id IS NOT NULL GROUP BY day, sku_id""")

ORDER_EXPIRY_JOB = _with(_CHANGES + [
    ("waiting", """
SELECT 'header' AS side, h.id, h.id AS order_id, (SELECT max(arrived_at) FROM header_copies c WHERE c.id = h.id) AS seen_at,
       h.id IN (SELECT order_id FROM wide) AS matched FROM headers h
UNION ALL SELECT 'line', l.id, l.order_id, (SELECT max(arrived_at) FROM line_copies c WHERE c.id = l.id),
       l.id IN (SELECT detail_id FROM wide) FROM lines l"""),
], """
SELECT side, id, order_id, seen_at + INTERVAL 24 HOUR AS expired_at FROM waiting
WHERE NOT matched AND seen_at + INTERVAL 24 HOUR < (SELECT max(arrived_at) FROM db_changes)""")
DAU_INTAKE_JOB = _with(_LOG[:4] + [
    ("timed_entries", f"SELECT mid, arrived_at, {_utc_date('ts')} AS dt FROM entry_pages"),
    ("firsts", "SELECT min(arrived_at) AS arrived_at FROM timed_entries WHERE arrived_at < dt + INTERVAL 2 DAY GROUP BY dt, mid"),
    ("counts", """
SELECT arrived_at, 1 AS r, CAST(status = 'ok' AND has_page AS INTEGER) AS p, 0 AS e, 0 AS f, 0 AS l FROM log_class
UNION ALL SELECT arrived_at, 0, 0, 1, 0, CAST(arrived_at >= dt + INTERVAL 2 DAY AS INTEGER) FROM timed_entries
UNION ALL SELECT arrived_at, 0, 0, 0, 1, 0 FROM firsts"""),
], """
SELECT date_trunc('hour', arrived_at) AS arrival_hour, CAST(sum(r) AS BIGINT) AS records, CAST(sum(p) AS BIGINT) AS page_views,
       CAST(sum(e) AS BIGINT) AS entries, CAST(sum(f) AS BIGINT) AS first_visits, CAST(sum(l) AS BIGINT) AS too_late
FROM counts GROUP BY 1""")
DIMENSION_HISTORY_JOB = _with(_CHANGES[:7] + [
    ("counted", """
SELECT *, op = 'D' AS deleted FROM dim_changes
QUALIFY COALESCE(arrived_at < min(arrived_at) OVER (PARTITION BY table_name, id ORDER BY seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)"""),
    ("begun", """
SELECT * FROM counted WINDOW w AS (PARTITION BY table_name, id ORDER BY seq)
QUALIFY lag(data) OVER w IS NULL OR lag(data) OVER w <> data OR lag(deleted) OVER w <> deleted"""),
], """
SELECT table_name, id, arrived_at AS valid_from, lead(arrived_at) OVER (PARTITION BY table_name, id ORDER BY seq) AS valid_to, deleted, data FROM begun""")
TABLE_COMPACTION_JOB = _with(_LOG + _CHANGES + [
    ("stored", "SELECT 'dau' AS table_name, dt AS day FROM first_visit UNION ALL SELECT 'order_wide', create_date FROM wide"),
], "SELECT table_name, day, count(*) AS rows, CAST(ceil(count(*) / 1000000.0) AS BIGINT) AS files FROM stored GROUP BY table_name, day")
ORDER_ATTRIBUTION = _with(_LOG[:3] + _CHANGES + [
    ("placed", f"""
SELECT id, user_id, total_amount, CASE WHEN {_dt_date('create_time')} IS NOT NULL
       THEN epoch_ms(TRY_STRPTIME(create_time, '%Y-%m-%d %H:%M:%S')) END AS at FROM headers"""),
], """
SELECT o.id AS order_id, o.user_id, o.total_amount, p.mid, p.channel, p.ts AS page_ts
FROM placed o LEFT JOIN log_pages p ON p.user_id = CAST(o.user_id AS VARCHAR) AND p.ts <= o.at
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY p.ts DESC NULLS LAST, p.value) = 1""")
ORDER_RECONCILIATION = _with(_CHANGES + [
    ("late", "SELECT l.order_id FROM lines l JOIN headers h ON l.order_id = h.id WHERE l.id NOT IN (SELECT detail_id FROM matched_lines)"),
    ("sums", """
SELECT id AS order_id, create_date, CAST(original_total_amount - activity_reduce_amount - coupon_reduce_amount AS DECIMAL(28,2)) AS header_amount,
       CAST(COALESCE((SELECT sum(split_total_amount) FROM wide w WHERE w.order_id = e.id), 0) AS DECIMAL(28,2)) AS stored_amount,
       (SELECT count(*) FROM wide w WHERE w.order_id = e.id) AS stored_lines, (SELECT count(*) FROM late WHERE late.order_id = e.id) AS late_lines
FROM order_enrich e"""),
], """
SELECT order_id, create_date, header_amount, stored_amount, header_amount - stored_amount AS gap, stored_lines, late_lines
FROM sums WHERE header_amount <> stored_amount""")
APP_ERROR_ISSUES = _with(_LOG[:2] + [
    ("devices", "SELECT *, j->>'$.common.vc' AS version_code, nullif(mid, '') AS device FROM log_class WHERE status IN ('ok', 'error')"),
    ("issues", """
SELECT *, CASE WHEN json_type(j, '$.err.msg') = 'VARCHAR' THEN regexp_replace(
         array_to_string(string_split(j->>'$.err.msg', chr(10))[1:2], chr(10)), '[0-9]+', '#', 'g') END AS issue
FROM devices WHERE status = 'error'"""),
], """
SELECT issue, version_code, count(*) AS errors, count(DISTINCT device) AS devices,
       (SELECT count(DISTINCT device) FROM devices d WHERE d.version_code IS NOT DISTINCT FROM i.version_code) AS version_devices,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM issues i GROUP BY issue, version_code""")
BOUGHT_TOGETHER = _with(_CHANGES + [
    ("baskets", "SELECT DISTINCT order_id, sku_id FROM wide WHERE sku_id IS NOT NULL"),
    ("sold", "SELECT sku_id, count(*) AS n FROM baskets GROUP BY sku_id"),
    ("pairs", """
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY 1, 2"""),
], """
SELECT sku_a, sku_b, orders, a.n AS orders_a, b.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sold a ON a.sku_id = sku_a JOIN sold b ON b.sku_id = sku_b""")

QUERIES = {
    "dau_intake_job": DAU_INTAKE_JOB,
    "dimension_history_job": DIMENSION_HISTORY_JOB,
    "table_compaction_job": TABLE_COMPACTION_JOB,
    "order_attribution": ORDER_ATTRIBUTION,
    "order_reconciliation": ORDER_RECONCILIATION,
    "app_error_issues": APP_ERROR_ISSUES,
    "bought_together": BOUGHT_TOGETHER,
    "order_lifecycle_job": ORDER_LIFECYCLE_JOB,
    "sku_performance_job": SKU_PERFORMANCE_JOB,
    "dau_realtime_report_requests": DAU_REALTIME_REPORT_REQUESTS,
    "device_retention": DEVICE_RETENTION,
    "visit_summary": VISIT_SUMMARY,
    "sku_info_dim": SKU_INFO_DIM,
    "log_parse": LOG_PARSE,
    "log_rejects": LOG_REJECTS,
    "log_errors": LOG_ERRORS,
    "log_common": LOG_COMMON,
    "log_pages": LOG_PAGES,
    "log_displays": LOG_DISPLAYS,
    "log_actions": LOG_ACTIONS,
    "log_starts": LOG_STARTS,
    "log_split_job": LOG_SPLIT_JOB,
    "entry_pages": ENTRY_PAGES,
    "daily_first_visit": DAILY_FIRST_VISIT,
    "dau_first_arrival": DAU_FIRST_ARRIVAL,
    "dau_stage_counts": DAU_STAGE_COUNTS,
    "dau_resume": DAU_RESUME,
    "dau_wide": DAU_WIDE,
    "dau_job": DAU_JOB,
    "dau_table_write": DAU_TABLE_WRITE,
    "day_scan": DAY_SCAN,
    "dau_hour_counts_stream": DAU_HOUR_COUNTS_STREAM,
    "dau_total": DAU_TOTAL,
    "dau_by_hour": DAU_BY_HOUR,
    "dau_hour_series": DAU_HOUR_SERIES,
    "dau_realtime_report": DAU_REALTIME_REPORT,
    "dau_report_requests": DAU_REPORT_REQUESTS,
    "pv_by_hour": PV_BY_HOUR,
    "uv_by_hour": UV_BY_HOUR,
    "visits_by_day": VISITS_BY_DAY,
    "dau_by_channel": DAU_BY_CHANNEL,
    "new_device_stats": NEW_DEVICE_STATS,
    "dau_by_province": DAU_BY_PROVINCE,
    "page_path_transitions": PAGE_PATH_TRANSITIONS,
    "user_total": USER_TOTAL,
    "cdc_parse": CDC_PARSE,
    "cdc_normalize": CDC_NORMALIZE,
    "cdc_route": CDC_ROUTE,
    "cdc_facts": CDC_FACTS,
    "cdc_dimensions": CDC_DIMENSIONS,
    "cdc_dimensions_apply_deletes": CDC_DIMENSIONS_APPLY_DELETES,
    "cdc_dimensions_as_of": CDC_DIMENSIONS_AS_OF,
    "cdc_route_job": CDC_ROUTE_JOB,
    "user_dim": USER_DIM,
    "province_dim": PROVINCE_DIM,
    "order_info_decode": ORDER_INFO_DECODE,
    "order_detail_decode": ORDER_DETAIL_DECODE,
    "order_enrich": ORDER_ENRICH,
    "order_match": ORDER_MATCH,
    "order_wide_batch": ORDER_WIDE_BATCH,
    "order_stream_join": ORDER_STREAM_JOIN,
    "order_wide_job": ORDER_WIDE_JOB,
    "order_table_write": ORDER_TABLE_WRITE,
    "order_late_arrivals": ORDER_LATE_ARRIVALS,
    "orphan_order_lines": ORPHAN_ORDER_LINES,
    "order_totals_by_day": ORDER_TOTALS_BY_DAY,
    "sales_by_province": SALES_BY_PROVINCE,
    "enrichment_miss_counts": ENRICHMENT_MISS_COUNTS,
    "sku_tokens": SKU_TOKENS,
    "keyword_match": KEYWORD_MATCH,
    "item_match_count": ITEM_MATCH_COUNT,
    "sales_by_gender_report": SALES_BY_GENDER_REPORT,
    "sales_by_age": SALES_BY_AGE,
    "sales_by_age_band_report": SALES_BY_AGE_BAND_REPORT,
    "search_request_totals": SEARCH_REQUEST_TOTALS,
    "stats_report_requests": STATS_REPORT_REQUESTS,
}
