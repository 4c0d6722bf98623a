"""Order-wide, payment-wide and statistics jobs as streams.

Facts come from the change stream with a 2-second watermark on their business
time; the interval joins bound their state with that watermark, and dimension
lookups are stream-static joins against the current dimension tables. Each
job writes its own output folder, which the next job reads as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import SHOP_OFFSET, text_to_millis
from tidemark.operators import cdc, orders, products, provinces
from tidemark.plans.orders import AGE_AS_OF, read_dims
from tidemark.sources.tables import read_table_stream
from tidemark.streaming.runner import StreamRun, read_output, run_to_end

FACT_DELAY = "2 seconds"
PROVINCE_DELAY = "1 second"


def inserted_stream(changes: DataFrame, table: str, fields: dict[str, str],
                    delay: str = FACT_DELAY, offset: str = SHOP_OFFSET) -> DataFrame:
    """Typed insert images of one table as a stream, timed by ``create_time``.
    An id inserted twice keeps the first to arrive."""
    v = F.col("_v")
    rows = (changes.filter((F.col("database") == cdc.SHOP_DATABASE)
                           & (F.col("table_name") == table) & (F.col("type") == "insert"))
            .select("seq", *[F.try_variant_get(v, f"$.after.{n}", t).alias(n)
                             for n, t in fields.items()])
            .withColumn("create_ts", text_to_millis(F.col("create_time"), offset))
            .filter(F.col("id").isNotNull() & F.col("create_ts").isNotNull())
            .withColumn("event_time", F.timestamp_millis(F.col("create_ts"))))
    return rows.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["id"])


def fact_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed change records as a stream. Copies of a record are removed
    later by the id de-duplication, since they carry the same id."""
    return cdc.parse_changes(read_table_stream(spark, tables_dir, "db_changes"))


def order_wide_stream_frame(spark: SparkSession, tables_dir: str,
                            as_of: str = AGE_AS_OF) -> DataFrame:
    changes = fact_changes(spark, tables_dir)
    o = inserted_stream(changes, "order_info", cdc.ORDER_FIELDS)
    ln = inserted_stream(changes, "order_detail", cdc.ORDER_DETAIL_FIELDS)
    paired = orders.order_line_join(o, ln, time_col="event_time")
    return orders.enrich_orders(paired, read_dims(spark, tables_dir), as_of)


def run_order_wide(spark: SparkSession, tables_dir: str) -> StreamRun:
    return run_to_end(order_wide_stream_frame(spark, tables_dir), "order_wide")


def order_wide_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-wide lines computed as a stream over the order and line streams."""
    return read_output(spark, run_order_wide(spark, tables_dir)).select(
        *orders.ORDER_WIDE_COLUMNS)


def wide_stream(spark: SparkSession, run: StreamRun, delay: str = FACT_DELAY) -> DataFrame:
    """Order-wide lines written by ``run``, read back as a watermarked stream."""
    schema = spark.read.parquet(run.output).schema
    return (spark.readStream.schema(schema).parquet(run.output)
            .withColumn("event_time", F.timestamp_millis(F.col("create_ts")))
            .withWatermark("event_time", delay))


def payment_wide_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments paired with wide order lines as a stream."""
    wide = run_order_wide(spark, tables_dir)
    changes = fact_changes(spark, tables_dir)
    payments = inserted_stream(changes, "payment_info", cdc.PAYMENT_FIELDS)
    frame = orders.payment_wide(payments, wide_stream(spark, wide), time_col="event_time")
    return read_output(spark, run_to_end(frame, "payment_wide")).select(
        *orders.PAYMENT_WIDE_COLUMNS)


def province_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province statistics in SQL over the order-wide stream with a 1-second
    watermark on the order time; windows are emitted once closed."""
    wide = run_order_wide(spark, tables_dir)
    rows = (spark.readStream.schema(spark.read.parquet(wide.output).schema)
            .parquet(wide.output))
    rows = provinces.with_rowtime(rows).withWatermark("rowtime", PROVINCE_DELAY)
    rows.createOrReplaceTempView("dwm_order_wide_stream")
    frame = provinces.province_stats(spark, "dwm_order_wide_stream")
    return read_output(spark, run_to_end(frame, "province_stats"))


def _timed(df: DataFrame, delay: str = FACT_DELAY) -> DataFrame:
    return (df.withColumn("event_time", F.timestamp_millis(F.col("ts")))
            .withWatermark("event_time", delay))


def _output_stream(spark: SparkSession, run: StreamRun) -> DataFrame:
    return spark.readStream.schema(spark.read.parquet(run.output).schema).parquet(run.output)


def product_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product statistics from seven measure streams (clicks and impressions,
    favourites and carts, orders, payments, refunds, reviews), each with a
    2-second watermark, summed per 10-second window and item; catalogue
    attributes are attached to the closed windows."""
    from tidemark.operators import logs as log_ops

    wide = run_order_wide(spark, tables_dir)
    changes = fact_changes(spark, tables_dir)
    pay_frame = orders.payment_wide(
        inserted_stream(changes, "payment_info", cdc.PAYMENT_FIELDS),
        wide_stream(spark, wide), time_col="event_time")
    pay = run_to_end(pay_frame.drop("event_time"), "payment_wide")

    app = read_table_stream(spark, tables_dir, "app_log")
    pages = log_ops.parse_logs(app).filter(~F.col("is_start"))
    pages = (pages.withColumn("event_time", F.timestamp_millis(F.col("ts")))
             .withWatermark("event_time", FACT_DELAY).dropDuplicatesWithinWatermark(["seq"]))

    def inserts(table: str, fields: dict) -> DataFrame:
        return inserted_stream(changes, table, fields)

    measures = products.product_measures(
        traffic=products.product_traffic(pages),
        interest=products.product_interest(inserts("favor_info", cdc.FAVOR_FIELDS),
                                           inserts("cart_info", cdc.CART_FIELDS)),
        sales=_timed(products.order_measures(_output_stream(spark, wide)))
        .unionByName(_timed(products.payment_measures(_output_stream(spark, pay)))),
        refunds=products.product_refunds(inserts("order_refund_info", cdc.REFUND_FIELDS)),
        comments=products.product_comments(inserts("comment_info", cdc.COMMENT_FIELDS)))
    stats = products.product_stats(measures, event_time="event_time")
    run = run_to_end(stats, "product_stats")
    return products.enrich_products(read_output(spark, run), read_dims(spark, tables_dir))
