"""Province statistics, expressed in SQL over a view of wide order lines."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import SHOP_OFFSET, text_to_timestamp
from tidemark.operators.visits import window_labels

PROVINCE_COLUMNS = ("province_id", "province_name", "province_area_code",
                    "province_iso_code", "province_3166_2_code")


def province_stats_sql(source: str, size: str = "10 seconds",
                       distinct_orders: bool = False) -> str:
    """The aggregate as SQL text over the view named ``source``."""
    text = resources.files("tidemark.operators").joinpath("province_stats.sql").read_text()
    count_expr = "count(DISTINCT order_id)" if distinct_orders else "count(order_id)"
    body = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    return body.format(source=source, size=size, count_expr=count_expr)


def with_rowtime(order_wide: DataFrame, offset: str = SHOP_OFFSET) -> DataFrame:
    """Add ``rowtime``: the order's ``create_time`` on the shop clock."""
    return order_wide.withColumn("rowtime", text_to_timestamp(F.col("create_time"), offset))


def province_stats(spark: SparkSession, view: str, size_ms: int = 10_000,
                   distinct_orders: bool = False, as_of_ms: int | None = None,
                   offset: str = SHOP_OFFSET) -> DataFrame:
    """Order amounts and counts per window and province from the view.

    ``ts`` is the run time in epoch ms unless ``as_of_ms`` is given.
    """
    grouped = spark.sql(province_stats_sql(view, f"{size_ms // 1000} seconds", distinct_orders))
    start = F.unix_millis(F.col("w.start"))
    ts = F.lit(as_of_ms).cast("bigint") if as_of_ms is not None else F.unix_millis(
        F.current_timestamp())
    return grouped.select(*window_labels(start, size_ms, offset), *PROVINCE_COLUMNS,
                          "order_amount", "order_count", ts.alias("ts"))
