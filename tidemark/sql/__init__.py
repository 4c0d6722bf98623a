"""Reference SQL for DuckDB that states what some queries return.

Each statement runs over the raw tables registered as views under their own
names (``app_log``, ``db_changes``, ``route_rules``, ``dim_*``) and follows
the job's definition directly, with whole-table windows instead of the
skew-safe plans the Spark jobs use. The tests compare the Spark queries with
these statements.
"""

from __future__ import annotations

# Shop clock offset in milliseconds, and a window label on that clock.
_OFFSET_MS = "28800000::BIGINT"


def _label(ms: str) -> str:
    return f"strftime(make_timestamp(({ms} + {_OFFSET_MS}) * 1000), '%Y-%m-%d %H:%M:%S')"


def _shop_date(ms: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(({ms} + {_OFFSET_MS}) / 86400000) AS INTEGER))"


def _text_ms(text: str) -> str:
    return (f"(epoch_ms(try_strptime({text}, '%Y-%m-%d %H:%M:%S')) - {_OFFSET_MS})")


def _window(ms: str, size: int = 10000) -> str:
    return f"({ms} - ((({ms}) % {size}) + {size}) % {size})"


# Valid log events, one per seq, with the fields the jobs read.
LOG_EVENTS = f"""
msg AS (
  SELECT seq, any_value(line) AS line FROM app_log GROUP BY seq
),
parsed AS (
  SELECT seq, line, CASE WHEN json_valid(line) THEN line END AS j FROM msg
),
ev AS (
  SELECT seq, line,
    json_extract_string(j, '$.common.mid') AS mid,
    CAST(json_extract(j, '$.ts') AS BIGINT) AS ts,
    json_extract_string(j, '$.common.uid') AS uid,
    json_extract_string(j, '$.common.is_new') AS is_new,
    json_extract_string(j, '$.common.vc') AS vc,
    json_extract_string(j, '$.common.ch') AS ch,
    json_extract_string(j, '$.common.ar') AS ar,
    coalesce(json_type(j, '$.start') = 'OBJECT'
             AND len(json_keys(j, '$.start')) > 0, false) AS is_start,
    json_extract_string(j, '$.start.entry') AS entry,
    CAST(json_extract(j, '$.start.loading_time') AS BIGINT) AS loading_time,
    json_extract_string(j, '$.page.page_id') AS page_id,
    json_extract_string(j, '$.page.last_page_id') AS last_page_id,
    CAST(json_extract(j, '$.page.during_time') AS BIGINT) AS during_time,
    j
  FROM parsed
  WHERE json_type(j) = 'OBJECT'
    AND json_type(j, '$.common.mid') = 'VARCHAR'
    AND length(json_extract_string(j, '$.common.mid')) > 0
    AND json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT')
),
first_claim AS (
  SELECT seq FROM (
    SELECT seq, row_number() OVER (PARTITION BY mid ORDER BY ts, seq) AS rn
    FROM ev WHERE is_new = '1') WHERE rn = 1
),
fixed AS (
  SELECT ev.* REPLACE (
    CASE WHEN is_new = '1' AND seq NOT IN (SELECT seq FROM first_claim) THEN '0'
         ELSE is_new END AS is_new),
    is_new AS claimed
  FROM ev
),
pages AS (
  SELECT *, coalesce(last_page_id, '') = '' AS is_entry FROM fixed WHERE NOT is_start
),
visits AS (
  SELECT * FROM (
    SELECT *, {_shop_date('ts')} AS visit_date,
      row_number() OVER (PARTITION BY mid, {_shop_date('ts')} ORDER BY ts, seq) AS rn
    FROM pages WHERE is_entry) WHERE rn = 1
),
nexts AS (
  SELECT *,
    lead(ts) OVER (PARTITION BY mid ORDER BY ts, seq) AS next_ts,
    lead(is_entry) OVER (PARTITION BY mid ORDER BY ts, seq) AS next_entry
  FROM pages
),
jumps AS (
  SELECT * FROM nexts
  WHERE is_entry AND (next_ts IS NULL OR next_entry OR next_ts - ts >= 10000)
),
measures AS (
  SELECT seq, 'page' AS source, vc, ch, ar, is_new, 0 AS uv_ct, 1 AS pv_ct,
         CASE WHEN is_entry THEN 1 ELSE 0 END AS sv_ct, 0 AS uj_ct,
         coalesce(during_time, 0) AS dur_sum, ts FROM pages
  UNION ALL
  SELECT seq, 'uv', vc, ch, ar, is_new, 1, 0, 0, 0, 0, ts FROM visits
  UNION ALL
  SELECT seq, 'uj', vc, ch, ar, is_new, 0, 0, 0, 1, 0, ts FROM jumps
)
"""

PARSED_LOG_EVENTS = f"""WITH {LOG_EVENTS}
SELECT seq, mid, ts, uid, page_id, is_start AS has_start FROM ev
"""

DIRTY_LOG_LINES = f"""WITH {LOG_EVENTS}
SELECT seq, line FROM msg WHERE seq NOT IN (SELECT seq FROM ev)
"""

REPAIRED_NEW_VISITOR_CLAIMS = f"""WITH {LOG_EVENTS}
SELECT seq, mid, ts, is_new FROM fixed WHERE claimed = '1'
"""

START_LOGS = f"""WITH {LOG_EVENTS}
SELECT seq, mid, ts, is_new, entry, loading_time FROM fixed WHERE is_start
"""

PAGE_LOGS = f"""WITH {LOG_EVENTS}
SELECT seq, mid, ts, is_new, page_id, last_page_id, during_time FROM pages
"""

SPLIT_EVENT_KINDS = f"""WITH {LOG_EVENTS}
SELECT seq, CASE WHEN is_start THEN 'start' ELSE 'page' END AS kind, mid, ts, is_new
FROM fixed
"""

DISPLAYED_ITEMS = f"""WITH {LOG_EVENTS},
d AS (
  SELECT seq, page_id, unnest(range(CAST(json_array_length(j, '$.displays') AS BIGINT))) AS i, j
  FROM pages WHERE json_type(j, '$.displays') = 'ARRAY'
)
SELECT seq, CAST(i + 1 AS INTEGER) AS position, page_id,
  json_extract_string(j, '$.displays[' || i || '].display_type') AS display_type,
  json_extract_string(j, '$.displays[' || i || '].item') AS item,
  json_extract_string(j, '$.displays[' || i || '].item_type') AS item_type,
  CAST(json_extract(j, '$.displays[' || i || '].order') AS INTEGER) AS display_order,
  CAST(json_extract(j, '$.displays[' || i || '].pos_id') AS INTEGER) AS pos_id
FROM d
"""

PAGE_WINDOWS = f"""WITH {LOG_EVENTS}
SELECT seq, ts, {_label(_window('ts'))} AS stt, {_label(_window('ts') + ' + 10000')} AS edt
FROM pages
"""

DAILY_FIRST_VISITS = f"""WITH {LOG_EVENTS}
SELECT seq, mid, visit_date, ts, page_id FROM visits
"""

BOUNCES = f"""WITH {LOG_EVENTS}
SELECT seq, mid, ts FROM jumps
"""

VISITOR_MEASURES = f"""WITH {LOG_EVENTS}
SELECT * FROM measures
"""

VISITOR_STATS = f"""WITH {LOG_EVENTS}
SELECT {_label(_window('ts'))} AS stt, {_label(_window('ts') + ' + 10000')} AS edt,
  vc, ch, ar, is_new,
  sum(uv_ct) AS uv_ct, sum(pv_ct) AS pv_ct, sum(sv_ct) AS sv_ct, sum(uj_ct) AS uj_ct,
  sum(dur_sum) AS dur_sum, min(ts) AS ts
FROM measures
GROUP BY {_window('ts')}, vc, ch, ar, is_new
"""

DAILY_VISITOR_TOTALS = f"""WITH {LOG_EVENTS}
SELECT {_shop_date('ts')} AS dt, sum(uv_ct) AS uv_ct, sum(pv_ct) AS pv_ct,
  sum(sv_ct) AS sv_ct, sum(uj_ct) AS uj_ct, sum(dur_sum) AS dur_sum
FROM measures GROUP BY 1
"""

ARCHIVE_DAYS = f"""
SELECT strftime(make_timestamp(epoch_us(arrived_at) + {_OFFSET_MS} * 1000), '%Y-%m-%d') AS dt,
  count(*) AS lines, sum(length(line)) AS chars
FROM (SELECT seq, any_value(line) AS line, any_value(arrived_at) AS arrived_at
      FROM app_log GROUP BY seq)
GROUP BY 1
"""

# Parsed change records, one per seq.
CHANGES = """
chg AS (
  SELECT seq, any_value(topic) AS topic, any_value(value) AS value FROM db_changes GROUP BY seq
),
parsed_chg AS (
  SELECT seq, topic, value, split_part(topic, '.', 2) AS database,
    split_part(topic, '.', 3) AS table_name,
    json_extract_string(value, '$.op') AS op
  FROM chg WHERE json_valid(value)
),
typed_chg AS (
  SELECT *, CASE WHEN lower(op) IN ('c', 'r') THEN 'insert' WHEN lower(op) = 'u' THEN 'update'
                 WHEN lower(op) = 'd' THEN 'delete' ELSE lower(op) END AS type
  FROM parsed_chg
),
rules_now AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_table, operate_type
                                 ORDER BY rule_seq DESC) AS rn FROM route_rules)
  WHERE rn = 1 AND op IS DISTINCT FROM 'd'
)
"""

NON_DELETE_CHANGES = f"""WITH {CHANGES}
SELECT seq, table_name, type FROM typed_chg WHERE type IS DISTINCT FROM 'delete'
"""

LATEST_ORDER_CHANGES = f"""WITH {CHANGES}
SELECT seq, table_name, type, value FROM typed_chg
WHERE database = 'shop' AND table_name IN ('order_info', 'order_detail', 'payment_info')
  AND lower(op) IS DISTINCT FROM 'r'
"""

CURRENT_RULES = f"""WITH {CHANGES}
SELECT source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk, sink_extend
FROM rules_now
"""

DIM_TABLE_SPECS = f"""WITH {CHANGES}
SELECT sink_table AS table_name, arg_min(string_split(sink_columns, ','), rule_seq) AS columns,
  arg_min(CASE WHEN coalesce(sink_pk, '') = '' THEN 'id' ELSE sink_pk END, rule_seq) AS pk,
  arg_min(coalesce(sink_extend, ''), rule_seq) AS extend
FROM rules_now WHERE sink_type = 'hbase' GROUP BY sink_table
"""


def _inserts(table: str, fields: dict[str, str]) -> str:
    cols = ",\n    ".join(
        f"TRY_CAST(json_extract{'_string' if t == 'VARCHAR' else ''}(value, '$.after.{n}') "
        f"AS {t}) AS {n}" for n, t in fields.items())
    return f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM (
      SELECT seq,
    {cols}
      FROM typed_chg
      WHERE database = 'shop' AND table_name = '{table}' AND type = 'insert'))
  WHERE rn = 1 AND id IS NOT NULL
"""


_M = "DECIMAL(16,2)"
_ORDERS = {"id": "BIGINT", "province_id": "BIGINT", "user_id": "BIGINT",
           "order_status": "VARCHAR", "total_amount": _M, "activity_reduce_amount": _M,
           "coupon_reduce_amount": _M, "original_total_amount": _M, "feight_fee": _M,
           "expire_time": "VARCHAR", "create_time": "VARCHAR", "operate_time": "VARCHAR"}
_LINES = {"id": "BIGINT", "order_id": "BIGINT", "sku_id": "BIGINT", "sku_name": "VARCHAR",
          "order_price": _M, "sku_num": "BIGINT", "split_total_amount": _M,
          "split_activity_amount": _M, "split_coupon_amount": _M, "create_time": "VARCHAR"}
_PAYMENTS = {"id": "BIGINT", "order_id": "BIGINT", "user_id": "BIGINT", "total_amount": _M,
             "subject": "VARCHAR", "payment_type": "VARCHAR", "create_time": "VARCHAR",
             "callback_time": "VARCHAR"}

DECODED_ORDERS = f"""WITH {CHANGES}, o AS ({_inserts('order_info', _ORDERS)})
SELECT *, strftime(make_timestamp(({_text_ms('create_time')} + {_OFFSET_MS}) * 1000), '%Y-%m-%d')
    AS create_date,
  strftime(make_timestamp(({_text_ms('create_time')} + {_OFFSET_MS}) * 1000), '%H') AS create_hour,
  {_text_ms('create_time')} AS create_ts
FROM o
"""

DECODED_ORDER_LINES = f"""WITH {CHANGES}, l AS ({_inserts('order_detail', _LINES)})
SELECT *, {_text_ms('create_time')} AS create_ts FROM l
"""

DECODED_PAYMENTS = f"""WITH {CHANGES}, p AS ({_inserts('payment_info', _PAYMENTS)})
SELECT *, {_text_ms('create_time')} AS create_ts FROM p
"""

ORDER_WIDE = f"""
o AS (SELECT *, {_text_ms('create_time')} AS create_ts FROM ({_inserts('order_info', _ORDERS)})),
l AS (SELECT *, {_text_ms('create_time')} AS create_ts FROM ({_inserts('order_detail', _LINES)})),
p AS (SELECT *, {_text_ms('create_time')} AS create_ts FROM ({_inserts('payment_info', _PAYMENTS)})),
sku AS (SELECT id, sku_name, TRY_CAST(price AS DECIMAL(16,2)) AS price,
          TRY_CAST(spu_id AS BIGINT) AS spu_id, TRY_CAST(tm_id AS BIGINT) AS tm_id,
          TRY_CAST(category3_id AS BIGINT) AS category3_id FROM dim_sku_info),
paired AS (
  SELECT l.id AS detail_id, l.order_id, l.sku_id, l.order_price, l.sku_num,
    l.sku_name AS line_sku_name, o.province_id, o.order_status, o.user_id, o.total_amount,
    o.activity_reduce_amount, o.coupon_reduce_amount, o.original_total_amount, o.feight_fee,
    CAST(NULL AS DECIMAL(16,2)) AS split_feight_fee, l.split_activity_amount,
    l.split_coupon_amount, l.split_total_amount, o.expire_time, o.create_time, o.operate_time,
    strftime(make_timestamp((o.create_ts + {_OFFSET_MS}) * 1000), '%Y-%m-%d') AS create_date,
    strftime(make_timestamp((o.create_ts + {_OFFSET_MS}) * 1000), '%H') AS create_hour,
    o.create_ts
  FROM o JOIN l ON o.id = l.order_id
    AND l.create_ts BETWEEN o.create_ts - 5000 AND o.create_ts + 5000
  WHERE o.create_ts IS NOT NULL AND l.create_ts IS NOT NULL
),
wide AS (
  SELECT paired.* EXCLUDE (line_sku_name),
    CASE WHEN sku.id IS NOT NULL THEN sku.sku_name ELSE line_sku_name END AS sku_name,
    pr.name AS province_name, pr.area_code AS province_area_code,
    pr.iso_code AS province_iso_code, pr.iso_3166_2 AS province_3166_2_code,
    CAST(floor(datediff('day', try_strptime(u.birthday, '%Y-%m-%d')::DATE,
                        DATE '2026-03-08') / 365) AS INTEGER) AS user_age,
    u.gender AS user_gender, sku.spu_id, sku.tm_id, sku.category3_id, spu.spu_name,
    tm.tm_name, c3.name AS category3_name
  FROM paired
  LEFT JOIN dim_user_info u ON u.id = CAST(paired.user_id AS VARCHAR)
  LEFT JOIN dim_base_province pr ON pr.id = CAST(paired.province_id AS VARCHAR)
  LEFT JOIN sku ON sku.id = CAST(paired.sku_id AS VARCHAR)
  LEFT JOIN dim_spu_info spu ON spu.id = CAST(sku.spu_id AS VARCHAR)
  LEFT JOIN dim_base_trademark tm ON tm.id = CAST(sku.tm_id AS VARCHAR)
  LEFT JOIN dim_base_category3 c3 ON c3.id = CAST(sku.category3_id AS VARCHAR)
),
pay AS (
  SELECT p.id AS payment_id, p.subject, p.payment_type, p.create_time AS payment_create_time,
    p.callback_time, w.* EXCLUDE (user_id, total_amount, create_time, create_ts),
    p.user_id, p.total_amount, w.create_time AS order_create_time,
    p.create_ts AS payment_ts
  FROM p JOIN wide w ON p.order_id = w.order_id
    AND p.create_ts BETWEEN w.create_ts AND w.create_ts + 900000
  WHERE p.create_ts IS NOT NULL
)
"""

ORDER_LINE_PAIRS = f"""WITH {CHANGES}, {ORDER_WIDE}
SELECT detail_id, order_id, sku_id, sku_num, order_price, split_total_amount, user_id,
  province_id, total_amount, create_time FROM paired
"""

ORDER_WIDE_LINES = f"""WITH {CHANGES}, {ORDER_WIDE}
SELECT * EXCLUDE (create_ts) FROM wide
"""

PAYMENT_WIDE_LINES = f"""WITH {CHANGES}, {ORDER_WIDE}
SELECT * EXCLUDE (payment_ts) FROM pay
"""

PROVINCE_STATS = f"""WITH {CHANGES}, {ORDER_WIDE}
SELECT {_label(_window('create_ts'))} AS stt, {_label(_window('create_ts') + ' + 10000')} AS edt,
  province_id, province_name, province_area_code, province_iso_code, province_3166_2_code,
  CAST(sum(split_total_amount) AS DECIMAL(38,2)) AS order_amount, count(order_id) AS order_count
FROM wide
GROUP BY {_window('create_ts')}, province_id, province_name, province_area_code,
  province_iso_code, province_3166_2_code
"""

PROVINCE_STATS_DISTINCT_ORDERS = PROVINCE_STATS.replace(
    "count(order_id) AS order_count", "count(DISTINCT order_id) AS order_count")

DAILY_GMV = f"""WITH {CHANGES}, {ORDER_WIDE}
SELECT CAST(strftime({_shop_date('create_ts')}, '%Y%m%d') AS INTEGER) AS dt,
  CAST(sum(order_price) AS DECIMAL(38,2)) AS gmv
FROM wide GROUP BY 1
"""

GMV_FOR_20260303 = f"""WITH {CHANGES}, {ORDER_WIDE}
SELECT 20260303 AS dt, CAST(coalesce(sum(order_price), 0) AS DECIMAL(38,2)) AS gmv
FROM wide WHERE CAST(strftime({_shop_date('create_ts')}, '%Y%m%d') AS INTEGER) = 20260303
"""

PROVINCE_ATTRIBUTES = f"""WITH {CHANGES}, o AS ({_inserts('order_info', _ORDERS)})
SELECT o.id, o.province_id, pr.name AS province_name, pr.area_code AS province_area_code,
  pr.iso_code AS province_iso_code, pr.iso_3166_2 AS province_3166_2_code
FROM o LEFT JOIN dim_base_province pr ON pr.id = CAST(o.province_id AS VARCHAR)
"""

BUYER_ATTRIBUTES = f"""WITH {CHANGES}, o AS ({_inserts('order_info', _ORDERS)})
SELECT o.id, o.user_id, u.gender AS user_gender,
  CAST(floor(datediff('day', try_strptime(u.birthday, '%Y-%m-%d')::DATE,
                      DATE '2026-03-08') / 365) AS INTEGER) AS user_age
FROM o LEFT JOIN dim_user_info u ON u.id = CAST(o.user_id AS VARCHAR)
"""

TYPED_SKUS = """
SELECT TRY_CAST(id AS BIGINT) AS id, TRY_CAST(spu_id AS BIGINT) AS spu_id,
  TRY_CAST(tm_id AS BIGINT) AS tm_id, TRY_CAST(category3_id AS BIGINT) AS category3_id,
  TRY_CAST(price AS DECIMAL(16,2)) AS price, sku_name, create_time
FROM dim_sku_info
"""


def oracle_queries() -> dict[str, str]:
    """Query name to the DuckDB statement that states its result."""
    return {
        "parse_logs": PARSED_LOG_EVENTS,
        "log_quarantine": DIRTY_LOG_LINES,
        "repair_is_new": REPAIRED_NEW_VISITOR_CLAIMS,
        "split_start_logs": START_LOGS,
        "split_page_logs": PAGE_LOGS,
        "app_log_to_dwd": SPLIT_EVENT_KINDS,
        "explode_displays": DISPLAYED_ITEMS,
        "tumble_windows": PAGE_WINDOWS,
        "unique_visit_job": DAILY_FIRST_VISITS,
        "user_jump_job": BOUNCES,
        "visitor_measures": VISITOR_MEASURES,
        "visitor_stats_job": VISITOR_STATS,
        "daily_visitor_totals": DAILY_VISITOR_TOTALS,
        "log_archive_by_day": ARCHIVE_DAYS,
        "drop_deletes": NON_DELETE_CHANGES,
        "change_feed_latest": LATEST_ORDER_CHANGES,
        "current_rules": CURRENT_RULES,
        "ensure_dim_tables": DIM_TABLE_SPECS,
        "decode_orders": DECODED_ORDERS,
        "decode_order_details": DECODED_ORDER_LINES,
        "decode_payments": DECODED_PAYMENTS,
        "order_line_join": ORDER_LINE_PAIRS,
        "order_wide_job": ORDER_WIDE_LINES,
        "payment_wide_job": PAYMENT_WIDE_LINES,
        "province_stats_job": PROVINCE_STATS,
        "province_stats_distinct_orders": PROVINCE_STATS_DISTINCT_ORDERS,
        "daily_gmv": DAILY_GMV,
        "gmv_for_date": GMV_FOR_20260303,
        "province_lookup": PROVINCE_ATTRIBUTES,
        "user_lookup": BUYER_ATTRIBUTES,
        "read_dim_sku": TYPED_SKUS,
    }
