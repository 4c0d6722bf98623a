"""Order jobs: typed facts, order-wide and payment-wide lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import SHOP_OFFSET, millis_to_text
from tidemark.operators import cdc, dims, orders
from tidemark.plans.db import table_changes
from tidemark.sinks.staging import stage
from tidemark.sources.tables import read_table

# Reference date for buyer ages in the order-wide job.
AGE_AS_OF = "2026-03-08"

DIMENSIONS = ("dim_user_info", "dim_base_province", "dim_sku_info", "dim_spu_info",
              "dim_base_trademark", "dim_base_category3")


def read_dims(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in DIMENSIONS}


def _inserted(spark: SparkSession, tables_dir: str, table: str, fields: dict) -> DataFrame:
    return cdc.with_create_ts(cdc.inserted_rows(table_changes(spark, tables_dir, table), table, fields))


def order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _inserted(spark, tables_dir, "order_info", cdc.ORDER_FIELDS)


def line_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _inserted(spark, tables_dir, "order_detail", cdc.ORDER_DETAIL_FIELDS)


def payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _inserted(spark, tables_dir, "payment_info", cdc.PAYMENT_FIELDS)


def decode_orders(spark: SparkSession, tables_dir: str,
                  offset: str = SHOP_OFFSET) -> DataFrame:
    """Orders bound to their schema with creation date, hour and epoch time."""
    text = millis_to_text(F.col("create_ts"), offset)
    return order_rows(spark, tables_dir).select(
        *cdc.ORDER_FIELDS, F.substring(text, 1, 10).alias("create_date"),
        F.substring(text, 12, 2).alias("create_hour"), "create_ts")


def decode_order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines bound to their schema with epoch creation time."""
    return line_rows(spark, tables_dir).select(*cdc.ORDER_DETAIL_FIELDS, "create_ts")


def decode_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments bound to their schema with epoch creation time."""
    return payment_rows(spark, tables_dir).select(*cdc.PAYMENT_FIELDS, "create_ts")


def order_line_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines paired with their order when created within five seconds."""
    paired = orders.order_line_join(order_rows(spark, tables_dir), line_rows(spark, tables_dir))
    return paired.select("detail_id", "order_id", "sku_id", "sku_num", "order_price",
                         "split_total_amount", "user_id", "province_id", "total_amount",
                         "create_time")


def province_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their province's attributes."""
    out = dims.province_lookup(order_rows(spark, tables_dir),
                               read_table(spark, tables_dir, "dim_base_province"))
    return out.select("id", "province_id", "province_name", "province_area_code",
                      "province_iso_code", "province_3166_2_code")


def user_lookup(spark: SparkSession, tables_dir: str, as_of: str = AGE_AS_OF) -> DataFrame:
    """Orders with their buyer's gender and age."""
    out = dims.user_lookup(order_rows(spark, tables_dir),
                           read_table(spark, tables_dir, "dim_user_info"), as_of)
    return out.select("id", "user_id", "user_gender", "user_age")


def order_wide_frame(spark: SparkSession, tables_dir: str, as_of: str = AGE_AS_OF) -> DataFrame:
    """Wide order lines with the hidden order ``create_ts``."""
    paired = orders.order_line_join(order_rows(spark, tables_dir), line_rows(spark, tables_dir))
    return orders.enrich_orders(paired, read_dims(spark, tables_dir), as_of)


def order_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines paired with their order and enriched with user, province,
    item, product, brand and category attributes."""
    return order_wide_frame(spark, tables_dir).select(*orders.ORDER_WIDE_COLUMNS)


def payment_wide_frame(spark: SparkSession, tables_dir: str,
                       order_wide: DataFrame | None = None) -> DataFrame:
    wide = order_wide if order_wide is not None else order_wide_frame(spark, tables_dir)
    return orders.payment_wide(payment_rows(spark, tables_dir), wide)


def payment_wide_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments paired with their order's wide lines when paid within 15
    minutes."""
    return payment_wide_frame(spark, tables_dir).select(*orders.PAYMENT_WIDE_COLUMNS)


def staged_order_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order-wide lines written once to the work folder, for jobs that
    read them several times."""
    return stage(order_wide_frame(spark, tables_dir), "order_wide")


def unpaired_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines and payments missing from the sales figures, and why."""
    return orders.unpaired_facts(order_rows(spark, tables_dir), line_rows(spark, tables_dir),
                                 payment_rows(spark, tables_dir))
