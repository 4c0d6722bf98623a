"""Order facts: pair lines with orders, attach dimension attributes, and pair
payments with the wide order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.clock import SHOP_OFFSET, millis_to_text
from tidemark.operators.dims import catalogue_lookup, province_lookup, user_lookup

LINE_LOWER_MS = -5_000
LINE_UPPER_MS = 5_000
PAYMENT_UPPER_MS = 15 * 60 * 1000

ORDER_WIDE_COLUMNS = (
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id",
    "order_status", "user_id", "total_amount", "activity_reduce_amount",
    "coupon_reduce_amount", "original_total_amount", "feight_fee", "split_feight_fee",
    "split_activity_amount", "split_coupon_amount", "split_total_amount", "expire_time",
    "create_time", "operate_time", "create_date", "create_hour", "province_name",
    "province_area_code", "province_iso_code", "province_3166_2_code", "user_age",
    "user_gender", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name",
    "category3_name")

PAYMENT_WIDE_COLUMNS = (
    "payment_id", "subject", "payment_type", "payment_create_time", "callback_time",
    "detail_id", "order_id", "sku_id", "order_price", "sku_num", "sku_name", "province_id",
    "order_status", "user_id", "total_amount", "activity_reduce_amount",
    "coupon_reduce_amount", "original_total_amount", "feight_fee", "split_feight_fee",
    "split_activity_amount", "split_coupon_amount", "split_total_amount", "province_name",
    "province_area_code", "province_iso_code", "province_3166_2_code", "user_age",
    "user_gender", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name",
    "category3_name", "order_create_time")


def _between(t: str, lo_side: str, hi_side: str, lower_ms: int, upper_ms: int,
             time_col: str) -> F.Column:
    """``t.time`` within [lo.time + lower_ms, hi.time + upper_ms], on epoch ms
    or, for streams, on a watermarked timestamp column so join state expires."""
    if time_col == "create_ts":
        return F.col(f"{t}.create_ts").between(F.col(f"{lo_side}.create_ts") + lower_ms,
                                              F.col(f"{hi_side}.create_ts") + upper_ms)
    return F.expr(
        f"{t}.{time_col} BETWEEN {lo_side}.{time_col} + make_dt_interval(0, 0, 0, {lower_ms / 1000})"
        f" AND {hi_side}.{time_col} + make_dt_interval(0, 0, 0, {upper_ms / 1000})")


def order_line_join(orders: DataFrame, lines: DataFrame, lower_ms: int = LINE_LOWER_MS,
                    upper_ms: int = LINE_UPPER_MS, offset: str = SHOP_OFFSET,
                    time_col: str = "create_ts") -> DataFrame:
    """Pair each line with its order when the line was created from
    ``lower_ms`` to ``upper_ms`` around the order, both ends included.

    An equi-join on the order id with a range condition: both sides shuffle
    on the order id only, and orders have few lines each. Rows whose time
    does not parse never pair. ``create_ts`` is the order's.
    """
    o = orders.filter(F.col("create_ts").isNotNull()).alias("o")
    ln = lines.filter(F.col("create_ts").isNotNull()).alias("l")
    cond = ((F.col("o.id") == F.col("l.order_id"))
            & _between("l", "o", "o", lower_ms, upper_ms, time_col))
    text = millis_to_text(F.col("o.create_ts"), offset)
    return o.join(ln, cond, "inner").select(
        F.col("l.id").alias("detail_id"), F.col("l.order_id").alias("order_id"),
        "l.sku_id", "l.order_price", "l.sku_num", "l.sku_name", "o.province_id",
        "o.order_status", "o.user_id", "o.total_amount", "o.activity_reduce_amount",
        "o.coupon_reduce_amount", "o.original_total_amount", "o.feight_fee",
        F.lit(None).cast("decimal(16,2)").alias("split_feight_fee"),
        "l.split_activity_amount", "l.split_coupon_amount", "l.split_total_amount",
        "o.expire_time", "o.create_time", "o.operate_time",
        F.substring(text, 1, 10).alias("create_date"),
        F.substring(text, 12, 2).alias("create_hour"),
        F.col("o.create_ts").alias("create_ts"),
    )


def enrich_orders(paired: DataFrame, dims: dict[str, DataFrame], as_of: str) -> DataFrame:
    """Attach user, province, item, product, brand and category attributes.
    Keeps the hidden ``create_ts`` for later joins and windows."""
    out = user_lookup(paired, dims["dim_user_info"], as_of)
    out = province_lookup(out, dims["dim_base_province"])
    out = catalogue_lookup(out, dims)
    return out.select(*ORDER_WIDE_COLUMNS, "create_ts")


def payment_wide(payments: DataFrame, order_wide: DataFrame,
                 upper_ms: int = PAYMENT_UPPER_MS, time_col: str = "create_ts") -> DataFrame:
    """Pair each payment with every wide line of its order when paid from 0 to
    ``upper_ms`` after the order, both ends included. The payment's user and
    total replace the order's. Keeps the payment's ``create_ts`` as hidden
    ``payment_ts``."""
    p = payments.filter(F.col("create_ts").isNotNull()).alias("p")
    w = order_wide.alias("w")
    cond = ((F.col("p.order_id") == F.col("w.order_id"))
            & _between("p", "w", "w", 0, upper_ms, time_col))
    own = {"payment_id": F.col("p.id"), "subject": F.col("p.subject"),
           "payment_type": F.col("p.payment_type"),
           "payment_create_time": F.col("p.create_time"),
           "callback_time": F.col("p.callback_time"),
           "user_id": F.col("p.user_id"), "total_amount": F.col("p.total_amount"),
           "order_create_time": F.col("w.create_time")}
    cols = [own[c].alias(c) if c in own else F.col(f"w.{c}").alias(c)
            for c in PAYMENT_WIDE_COLUMNS]
    return p.join(w, cond, "inner").select(*cols, F.col("p.create_ts").alias("payment_ts"))


def unpaired_facts(orders: DataFrame, lines: DataFrame, payments: DataFrame,
                   lower_ms: int = LINE_LOWER_MS, upper_ms: int = LINE_UPPER_MS,
                   payment_upper_ms: int = PAYMENT_UPPER_MS) -> DataFrame:
    """Lines and payments that the wide joins leave out, with the first reason
    that applies: ``bad_time``, ``no_order``, ``out_of_range`` or, for payments,
    ``no_lines``.

    ``orders`` hold an id once. All joins are on the order id.
    """
    known = (orders.filter(F.col("create_ts").isNotNull())
             .select(F.col("id").alias("order_id"), F.col("create_ts").alias("_ordered")))
    paired = (order_line_join(orders, lines, lower_ms, upper_ms).select("order_id").distinct()
              .withColumn("_lines", F.lit(True)))

    def reason(lower: int, upper: int) -> F.Column:
        since = F.col("create_ts") - F.col("_ordered")
        return (F.when(F.col("create_ts").isNull(), "bad_time").when(F.col("_ordered").isNull(), "no_order")
                .when(~since.between(lower, upper), "out_of_range"))

    left = (lines.join(known, "order_id", "left")
            .select(F.lit("line").alias("fact"), "id", "order_id", reason(lower_ms, upper_ms).alias("reason")))
    unpaid = (payments.join(known, "order_id", "left").join(paired, "order_id", "left")
              .select(F.lit("payment").alias("fact"), "id", "order_id",
                      F.coalesce(reason(0, payment_upper_ms),
                                 F.when(F.col("_lines").isNull(), "no_lines")).alias("reason")))
    return left.unionByName(unpaid).filter(F.col("reason").isNotNull())
