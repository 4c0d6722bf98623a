"""Accumulating tables, current rows, left-out facts, searches and the log
archive. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import cdc, searches
from tidemark.plans import days, db, orders
from tidemark.session import work_dir
from tidemark.sinks.archive import read_archive, write_archive
from tidemark.streaming.replay import replay_archive


def folder(spark) -> str:
    return f"{work_dir(spark)}/test-{uuid.uuid4().hex}"


def test_current_rows_follow_the_order_of_events(spark):
    def change(seq, op, at, before=None, after=None):
        value = {"before": before, "after": after, "op": op, "source": {} if at is None else {"ts_ms": at}}
        return seq, "server.shop.goods", json.dumps(value)

    feed = [
        change(1, "c", 10, after={"id": 1, "a": "x", "b": "y"}), change(2, "u", 30, after={"id": 1, "a": "new"}),
        change(3, "u", 20, after={"id": 1, "a": "late", "b": None}),
        change(4, "c", 10, after={"id": 2, "a": "x"}), change(5, "d", 30, before={"id": 2, "a": "x"}),
        change(6, "u", 20, after={"id": 2, "a": "late"}),
        change(7, "d", 10, before={"id": 3}), change(8, "c", 20, after={"id": 3, "b": "again"}),
        change(9, "u", None, after={"id": 4, "a": 2}), change(10, "u", 5, after={"id": None, "a": "x"}),
        change(11, "c", 40, after={"id": 5, "a": "x", "b": "x"}), change(12, "r", 40, after={"id": 5, "a": "z"}),
    ]
    raw = spark.createDataFrame(feed + feed[:3], "seq bigint, topic string, value string")
    got = {r.id: r.data for r in cdc.current_rows(cdc.parse_changes(raw)).collect()}
    assert got == {1: {"id": "1", "a": "new", "b": None}, 3: {"id": "3", "b": "again"}, 4: {"id": "4", "a": "2"},
                   5: {"id": "5", "a": "z"}}


def test_every_line_and_payment_is_either_wide_or_left_out(spark):
    tables = data_dir("sf0.001")
    out = orders.unpaired_facts_job(spark, tables).collect()
    for fact, rows, wide, key in (
            ("line", orders.line_rows, orders.order_wide_job, "detail_id"),
            ("payment", orders.payment_rows, orders.payment_wide_job, "payment_id")):
        missing = {r.id for r in out if r.fact == fact}
        assert len(missing) == sum(r.fact == fact for r in out)
        there = {r[0] for r in wide(spark, tables).select(key).collect()}
        assert not missing & there
        assert missing | there == {r.id for r in rows(spark, tables).select("id").collect()}


def test_reasons_for_left_out_facts(spark):
    facts = "id bigint, order_id bigint, create_ts bigint"
    known = orders.orders.order_line_join
    wanted = ("province_id", "order_status", "user_id", "total_amount", "activity_reduce_amount",
              "coupon_reduce_amount", "original_total_amount", "feight_fee", "expire_time", "create_time",
              "operate_time", "sku_id", "order_price", "sku_num", "sku_name", "split_activity_amount",
              "split_coupon_amount", "split_total_amount")
    rows = lambda r: spark.createDataFrame(r, facts).select("*", *[F.lit(None).cast("string").alias(c) for c in wanted])
    heads = rows([(1, None, 0), (2, None, 0), (3, None, None)])
    lines = rows([(1, 1, 5000), (2, 1, 5001), (3, 1, None), (4, 3, 0), (5, None, 0), (6, 2, -5001)])
    paid = rows([(1, 1, 900_000), (2, 1, 900_001), (3, 1, -1), (4, 2, 0), (5, 9, None), (6, 9, 0)])
    assert known(heads, lines).count() == 1
    got = {(r.fact, r.id): r.reason for r in orders.orders.unpaired_facts(heads, lines, paid).collect()}
    assert got == {("line", 2): "out_of_range", ("line", 3): "bad_time", ("line", 4): "no_order",
                   ("line", 5): "no_order", ("line", 6): "out_of_range", ("payment", 2): "out_of_range",
                   ("payment", 3): "out_of_range", ("payment", 4): "no_lines", ("payment", 5): "bad_time",
                   ("payment", 6): "no_order"}


def test_search_phrases_ignore_case_and_white_space(spark):
    ts = 1772323200000  # 2026-03-01 08:00 on the shop clock
    texts = ["Red  Shoes", " red　shoes\n", "red shoes", "réd shoes", "  ", "", None]
    rows = [(i, f"m{i % 2}", ts, "keyword", t) for i, t in enumerate(texts)]
    rows += [rows[0], (9, "m0", ts, "sku_id", "red shoes")]
    pages = spark.createDataFrame(rows, "seq long, mid string, ts long, page_item_type string, page_item string")
    got = {tuple(r) for r in searches.search_phrases(pages).collect()}
    day = dt.date(2026, 3, 1)
    assert got == {(day, "red shoes", 3, 2), (day, "réd shoes", 1, 1)}


def test_archive_keeps_messages_and_replay_counts_late_pages(spark):
    def page(at):
        return json.dumps({"common": {"mid": "m"}, "page": {"page_id": "p"}, "ts": at})

    noon = 1772337600000  # 2026-03-01 12:00 on the shop clock
    fast_clock = noon + 400 * 86_400_000
    sent = [("2026-03-01", page(noon)), ("2026-03-01", page(fast_clock)), ("2026-03-01", "two\nlines\r\n"),
            ("2026-03-01", ""), ("2026-03-02", page(noon - 12_000)), ("2026-03-02", page(noon - 10_000)),
            ("2026-03-02", page(noon + 86_400_000)), ("2026-03-03", page(noon))]
    base = folder(spark)
    write_archive(spark.createDataFrame(sent, "dt string, line string").repartition(3), f"{base}/archive")
    assert sorted(tuple(r) for r in read_archive(spark, f"{base}/archive").select("dt", "line").collect()) == sorted(sent)
    want = [("2026-03-01", 4, 2, 0), ("2026-03-02", 3, 3, 1), ("2026-03-03", 1, 1, 1)]
    for _ in range(2):
        assert sorted(tuple(r) for r in replay_archive(spark, f"{base}/archive", base).collect()) == want


def test_days_accumulate_and_repeat_without_change(spark):
    def stats(columns, *rows):
        return spark.createDataFrame(rows, f"stt string, {columns}")

    made = {
        "visitor_stats": stats("uv_ct long, pv_ct long, sv_ct long, uj_ct long, dur_sum long",
                               ("2026-03-01 00:00:00", 1, 2, 3, 4, 5), ("2026-03-01 00:00:10", 1, 1, 1, 1, 1),
                               ("2026-03-02 00:00:00", 1, 1, 1, 1, 1)),
        "product_stats": stats("order_amount decimal(38,2), payment_amount decimal(38,2), refund_amount decimal(38,2)"),
        "province_stats": stats("order_count long", ("2026-03-03 00:00:00", 7)),
    }
    root = folder(spark)
    for added in (["2026-03-02"], ["2026-03-03", "2026-03-01"], ["2026-03-02"]):
        stored = days.add_days(made, root, added)
    got = {str(r.dt): tuple(r)[1:] for r in days.day_totals(stored).collect()}
    assert got == {"2026-03-01": (2, 3, 4, 5, 6, 0, 0, 0, 0), "2026-03-02": (1, 1, 1, 1, 1, 0, 0, 0, 0),
                   "2026-03-03": (0, 0, 0, 0, 0, 0, 0, 0, 7)}


def test_dimension_stores_keep_up_and_replays_change_nothing(spark):
    tables, root = data_dir("sf0.001"), folder(spark)
    rows = lambda df: sorted(map(repr, df.collect()))
    first = {name: rows(store) for name, store in db.update_dim_stores(spark, tables, root).items()}
    assert {"dim_user_info", "dim_sku_info", "dim_base_province"} <= set(first)
    again = {name: rows(store) for name, store in db.update_dim_stores(spark, tables, root).items()}
    assert again == first
    users = db.dim_upsert(spark, tables)
    assert rows(db.update_dim_stores(spark, tables, root)["dim_user_info"].select(users.columns)) == rows(users)
