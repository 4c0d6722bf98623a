"""Each query with reference SQL gives exactly the rows DuckDB computes from
the same raw tables, on a regular table set and on the odd one (nulls,
repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from tidemark.plans import db, logs, orders, stats
from tidemark.sql import oracle_queries

QUERIES = {
    "parse_logs": logs.parse_logs,
    "log_quarantine": logs.log_quarantine,
    "repair_is_new": logs.repair_is_new,
    "split_start_logs": logs.split_start_logs,
    "split_page_logs": logs.split_page_logs,
    "app_log_to_dwd": logs.app_log_to_dwd,
    "explode_displays": logs.explode_displays,
    "tumble_windows": logs.tumble_windows,
    "unique_visit_job": logs.unique_visit_job,
    "user_jump_job": logs.user_jump_job,
    "visitor_measures": logs.visitor_measures,
    "visitor_stats_job": logs.visitor_stats_job,
    "daily_visitor_totals": logs.daily_visitor_totals,
    "log_archive_by_day": logs.log_archive_by_day,
    "drop_deletes": db.drop_deletes,
    "change_feed_latest": db.change_feed_latest,
    "current_rules": db.current_rules,
    "ensure_dim_tables": db.ensure_dim_tables,
    "decode_orders": orders.decode_orders,
    "decode_order_details": orders.decode_order_details,
    "decode_payments": orders.decode_payments,
    "order_line_join": orders.order_line_join,
    "order_wide_job": orders.order_wide_job,
    "payment_wide_job": orders.payment_wide_job,
    "province_lookup": orders.province_lookup,
    "user_lookup": orders.user_lookup,
    "province_stats_job": stats.province_stats_job,
    "province_stats_distinct_orders": stats.province_stats_distinct_orders,
    "daily_gmv": stats.daily_gmv,
    "gmv_for_date": stats.gmv_for_date,
    "read_dim_sku": stats.read_dim_sku,
}

# Columns whose value is not fixed (the run time).
UNFIXED = {"province_stats_job": {"ts"}, "province_stats_distinct_orders": {"ts"}}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, name, table_set):
    tables_dir = data_dir(table_set)
    result = QUERIES[name](spark, tables_dir)
    columns = [c for c in result.columns if c not in UNFIXED.get(name, set())]
    want = rows_of_duck(duck(tables_dir), oracle_queries()[name], columns)
    assert_same_rows(rows_of_spark(result, columns), want)


def test_every_sql_has_a_query():
    assert set(oracle_queries()) <= set(QUERIES)
