"""Boundary cases on small hand-built rows. All rows here are made up for
the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import logs, orders, visits
from tidemark.plans import logs as log_plans
from tidemark.plans import stats as stat_plans

T0 = 1772323200000  # 2026-03-01 08:00:00 on the shop clock


def line(mid, ts, page=None, start=None, is_new="0", displays=None):
    event = {"common": {"mid": mid, "is_new": is_new, "vc": "v1", "ch": "c", "ar": "1"},
             "ts": ts}
    if page is not None:
        event["page"] = page
    if start is not None:
        event["start"] = start
    if displays is not None:
        event["displays"] = displays
    return json.dumps(event)


def raw(spark, lines):
    rows = [(i + 1, text, dt.datetime(2026, 3, 1)) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "seq bigint, line string, arrived_at timestamp")


def test_dirty_lines_are_quarantined(spark):
    dirty = ['{"common":{"mid":"m1"},"ts":"123"}', "", " ", "null", "[]", "{}", "{bad",
             '{"common":{"mid":""},"ts":1}', '{"common":null,"ts":1}',
             '{"common":{"mid":7},"ts":1}', '{"common":{"mid":"m1"},"ts":1.5}']
    good = [line("m1", T0, page={"page_id": "home"})]
    df = raw(spark, dirty + good)
    assert logs.parse_logs(df).count() == 1
    assert sorted(r.line for r in logs.log_quarantine(df).collect()) == sorted(dirty)


def test_empty_start_is_a_page_log_and_starts_have_no_displays(spark):
    df = raw(spark, [
        line("m1", T0, start={}, page={"page_id": "home"}),
        line("m1", T0 + 1, start={"entry": "icon"},
             displays=[{"item": "1", "item_type": "sku_id", "order": 1, "pos_id": 1}]),
    ])
    starts, pages = logs.split_logs(logs.parse_logs(df))
    assert [r.seq for r in starts.collect()] == [2]
    assert [r.seq for r in pages.collect()] == [1]
    assert logs.explode_displays(pages).count() == 0


@pytest.mark.parametrize("claims,expected", [(["1", "1", "0"], ["1", "0", "0"]),
                                             (["0", "1", "1"], ["0", "1", "0"])])
def test_repair_keeps_only_the_first_claim(spark, claims, expected):
    df = raw(spark, [line("m1", T0 + i * 20000, page={"page_id": "p"}, is_new=c)
                     for i, c in enumerate(claims)])
    events = logs.repair_is_new(logs.dedupe_events(logs.parse_logs(df)))
    assert [r.is_new for r in events.orderBy("seq").collect()] == expected


def test_copies_count_once(spark):
    text = line("m1", T0, page={"page_id": "home"})
    rows = [(5, text, dt.datetime(2026, 3, 1))] * 3
    df = spark.createDataFrame(rows, "seq bigint, line string, arrived_at timestamp")
    assert logs.dedupe_events(logs.parse_logs(df)).count() == 1


def _bounced(spark, pages):
    df = raw(spark, [line("m1", ts, page=p) for ts, p in pages])
    _, page_logs = logs.split_logs(logs.dedupe_events(logs.parse_logs(df)))
    return sorted(r.seq for r in visits.bounces(page_logs).collect())


def test_bounces_sort_pages_once(spark):
    """Next pages are found across a slice's end without joining the log to itself."""
    rows = [(1, "m1", T0 - 1, None), (2, "m1", T0 + 9_998, "home"), (3, "m2", T0 - 1, None), (4, "m2", T0 + 9_999, "home")]
    found = visits.bounces(spark.createDataFrame(rows, "seq bigint, mid string, ts bigint, last_page_id string"))
    assert [r.seq for r in found.collect()] == [3]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


ENTRY = {"page_id": "home"}
INNER = {"page_id": "good_list", "last_page_id": "home"}


@pytest.mark.parametrize("first", [T0, T0 + 9_999, T0 + 5_000, T0 + 19_999])
def test_bounce_timeout_edges_across_slices(spark, first):
    assert _bounced(spark, [(first, ENTRY), (first + 9_999, INNER)]) == []
    assert _bounced(spark, [(first, ENTRY), (first + 10_000, INNER)]) == [1]


def test_two_entries_then_nothing_are_two_bounces(spark):
    assert _bounced(spark, [(T0, ENTRY), (T0 + 3_000, {"page_id": "x", "last_page_id": ""})]) \
        == [1, 2]


def test_bounce_uses_the_next_page_even_two_slices_on(spark):
    assert _bounced(spark, [(T0, ENTRY), (T0 + 25_000, INNER)]) == [1]
    assert _bounced(spark, [(T0 + 9_000, ENTRY), (T0 + 11_000, INNER)]) == []


def test_first_visit_per_day_ignores_earlier_inner_pages(spark):
    df = raw(spark, [line("m1", T0, page=INNER), line("m1", T0 + 1000, page=ENTRY),
                     line("m1", T0 + 2000, page=ENTRY),
                     line("m1", T0 + 86_400_000, page={"page_id": "x", "last_page_id": ""})])
    _, pages = logs.split_logs(logs.dedupe_events(logs.parse_logs(df)))
    assert sorted(r.seq for r in visits.unique_visits(pages).collect()) == [2, 4]


def test_window_edges(spark):
    df = raw(spark, [line("m1", T0 + 9_999, page=ENTRY), line("m1", T0 + 10_000, page=ENTRY)])
    _, pages = logs.split_logs(logs.parse_logs(df))
    labels = {r.seq: (r.stt, r.edt) for r in visits.tumble(pages).collect()}
    assert labels[1] == ("2026-03-01 08:00:00", "2026-03-01 08:00:10")
    assert labels[2] == ("2026-03-01 08:00:10", "2026-03-01 08:00:20")


def test_line_join_range_is_inclusive(spark):
    o = spark.createDataFrame([(1, T0)], "id bigint, create_ts bigint")
    for c in ("province_id", "user_id", "total_amount", "activity_reduce_amount",
              "coupon_reduce_amount", "original_total_amount", "feight_fee"):
        o = o.withColumn(c, F.lit(None).cast("decimal(16,2)" if "amount" in c or "fee" in c
                                             else "bigint"))
    for c in ("order_status", "expire_time", "create_time", "operate_time"):
        o = o.withColumn(c, F.lit(None).cast("string"))
    offsets = [-6000, -5000, 5000, 6000]
    lines = spark.createDataFrame([(10 + i, 1, T0 + off) for i, off in enumerate(offsets)],
                                  "id bigint, order_id bigint, create_ts bigint")
    for c in ("sku_id", "sku_num"):
        lines = lines.withColumn(c, F.lit(None).cast("bigint"))
    for c in ("order_price", "split_total_amount", "split_activity_amount",
              "split_coupon_amount"):
        lines = lines.withColumn(c, F.lit(None).cast("decimal(16,2)"))
    lines = lines.withColumn("sku_name", F.lit(None).cast("string"))
    got = sorted(r.detail_id for r in orders.order_line_join(o, lines).collect())
    assert got == [11, 12]


def _relative_errors(approx, exact, key):
    want = {tuple(r[k] for k in key): r for r in exact.collect()}
    return [abs(r[-1] - want[tuple(r[k] for k in key)][-1]) / want[tuple(r[k] for k in key)][-1]
            for r in approx.collect()]


def test_daily_devices_within_two_percent(spark):
    tables_dir = data_dir("sf0.01")
    approx = log_plans.daily_devices_approx(spark, tables_dir)
    exact = (logs.parse_logs(log_plans._raw(spark, tables_dir))
             .withColumn("dt", F.expr("date_add(DATE'1970-01-01', "
                                      "CAST(floor((ts + 28800000) / 86400000) AS INT))"))
             .groupBy("dt").agg(F.countDistinct("mid").alias("devices")))
    errors = _relative_errors(approx.select("dt", "devices"), exact, ["dt"])
    assert errors and max(errors) <= 0.02


def test_sku_daily_orders_within_two_percent(spark):
    tables_dir = data_dir("sf0.01")
    approx = stat_plans.sku_daily_orders_approx(spark, tables_dir)
    wide = stat_plans.order_wide_frame(spark, tables_dir)
    exact = (wide.withColumn("dt", F.expr("date_add(DATE'1970-01-01', "
                                          "CAST(floor((create_ts + 28800000) / 86400000) AS INT))"))
             .groupBy("sku_id", "dt").agg(F.countDistinct("order_id").alias("orders")))
    errors = _relative_errors(approx.select("sku_id", "dt", "orders"), exact, ["sku_id", "dt"])
    assert errors and max(errors) <= 0.02
