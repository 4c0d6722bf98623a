"""Statistics jobs: product, province and GMV."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc, dims, gmv, logs, products, provinces
from tidemark.operators.orders import ORDER_WIDE_COLUMNS
from tidemark.plans.db import table_changes
from tidemark.plans.orders import (order_wide_frame, payment_wide_frame, read_dims,
                                   staged_order_wide)
from tidemark.session import scratch_dir
from tidemark.sinks.stats import write_stats as append_stats
from tidemark.sources.tables import read_table
from tidemark.sources.topics import json_table

ORDER_WIDE_VIEW = "dwm_order_wide"


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "app_log")
    _, pages = logs.split_logs(logs.dedupe_events(logs.parse_logs(raw)))
    return pages


def _inserted(spark: SparkSession, tables_dir: str, table: str, fields: dict) -> DataFrame:
    return cdc.inserted_rows(table_changes(spark, tables_dir, table), table, fields)


def product_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item clicks and impressions from page logs."""
    return products.product_traffic(_pages(spark, tables_dir))


def _interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_interest(
        _inserted(spark, tables_dir, "favor_info", cdc.FAVOR_FIELDS),
        _inserted(spark, tables_dir, "cart_info", cdc.CART_FIELDS))


def product_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Favourite and cart additions as product measures."""
    return _interest(spark, tables_dir)


def _sales(spark: SparkSession, tables_dir: str, amount_col: str = "order_price",
           staged: bool = True) -> DataFrame:
    wide = staged_order_wide(spark, tables_dir) if staged else order_wide_frame(spark, tables_dir)
    return products.product_sales(wide, payment_wide_frame(spark, tables_dir, wide), amount_col)


def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered and paid amounts per wide line."""
    return _sales(spark, tables_dir)


def _refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_refunds(
        _inserted(spark, tables_dir, "order_refund_info", cdc.REFUND_FIELDS))


def product_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund requests as product measures."""
    return _refunds(spark, tables_dir)


def _comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_comments(
        _inserted(spark, tables_dir, "comment_info", cdc.COMMENT_FIELDS))


def product_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews as product measures."""
    return _comments(spark, tables_dir)


def _product_stats(spark: SparkSession, tables_dir: str, amount_col: str) -> DataFrame:
    measures = products.product_measures(
        traffic=products.product_traffic(_pages(spark, tables_dir)),
        interest=_interest(spark, tables_dir),
        sales=_sales(spark, tables_dir, amount_col),
        refunds=_refunds(spark, tables_dir),
        comments=_comments(spark, tables_dir))
    return products.enrich_products(products.product_stats(measures),
                                    read_dims(spark, tables_dir))


def product_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second window and item: traffic, interest, order, payment,
    refund and review measures with catalogue attributes."""
    return _product_stats(spark, tables_dir, "order_price")


def product_stats_line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product statistics with amounts from line totals instead of unit prices."""
    return _product_stats(spark, tables_dir, "split_total_amount")


def _order_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product statistics of the ordered amounts only, which is all GMV reads."""
    sales = products.order_measures(order_wide_frame(spark, tables_dir))
    return products.product_stats(products.product_measures(sales=sales))


def daily_gmv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross merchandise value per business day."""
    return gmv.daily_gmv(_order_stats(spark, tables_dir))


def gmv_for_date(spark: SparkSession, tables_dir: str, date: int = 20260303,
                 as_of: dt.date | None = None) -> DataFrame:
    """The gross merchandise value of one day, 0.00 when it has none."""
    return gmv.gmv_for_date(_order_stats(spark, tables_dir), date, as_of)


def sku_daily_orders_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct orders per item and business day."""
    return products.sku_daily_orders_approx(order_wide_frame(spark, tables_dir))


def _province_stats(spark: SparkSession, tables_dir: str, distinct_orders: bool) -> DataFrame:
    wide = provinces.with_rowtime(order_wide_frame(spark, tables_dir))
    wide.createOrReplaceTempView(ORDER_WIDE_VIEW)
    return provinces.province_stats(spark, ORDER_WIDE_VIEW, distinct_orders=distinct_orders)


def province_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order line counts and amounts per 10-second window and province."""
    return _province_stats(spark, tables_dir, distinct_orders=False)


def province_stats_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province statistics counting distinct orders instead of lines."""
    return _province_stats(spark, tables_dir, distinct_orders=True)


ORDER_WIDE_JSON_SCHEMA = (
    "detail_id bigint, order_id bigint, province_id bigint, province_name string, "
    "split_total_amount decimal(16,2), create_time string")


def order_json_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-wide lines serialised as JSON messages, read back as a SQL table
    with a row time."""
    wide = order_wide_frame(spark, tables_dir).select(*ORDER_WIDE_COLUMNS)
    messages = wide.select(F.to_json(F.struct("*")).alias("value"))
    json_table(messages, ORDER_WIDE_JSON_SCHEMA, "order_wide_json")
    return spark.table("order_wide_json")


def read_dim_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item dimension as typed rows."""
    return dims.typed_sku(read_table(spark, tables_dir, "dim_sku_info"))


def write_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the product statistics to a serving table in declared column
    order, partitioned by day, and read the table back."""
    path = scratch_dir(spark, "product_stats_table")
    append_stats(product_stats_job(spark, tables_dir), path, products.STATS_COLUMNS)
    return spark.read.parquet(path).select(*products.STATS_COLUMNS)
