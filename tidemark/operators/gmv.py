"""Gross merchandise value from product statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.clock import SHOP_OFFSET, offset_millis


def _stt_day(stt) -> F.Column:
    return F.regexp_replace(F.substring(stt, 1, 10), "-", "").cast("int")


def daily_gmv(stats: DataFrame) -> DataFrame:
    """Per business day (window start date as ``yyyyMMdd``), the sum of the
    windows' ``order_amount``."""
    return (stats.groupBy(_stt_day(F.col("stt")).alias("dt"))
            .agg(F.sum("order_amount").cast("decimal(38,2)").alias("gmv")))


def gmv_for_date(stats: DataFrame, date: int = 0, as_of: dt.date | None = None) -> DataFrame:
    """One row: the chosen day and its GMV, 0.00 when it has none.

    ``date`` is ``yyyyMMdd``; 0 means the day of ``as_of`` (by default today
    on the shop clock).
    """
    if not date:
        shop = dt.timezone(dt.timedelta(milliseconds=offset_millis(SHOP_OFFSET)))
        day = as_of or dt.datetime.now(shop).date()
        date = day.year * 10000 + day.month * 100 + day.day
    picked = stats.filter(_stt_day(F.col("stt")) == F.lit(date))
    return picked.agg(F.lit(date).cast("int").alias("dt"),
                      F.coalesce(F.sum("order_amount"), F.lit(0))
                      .cast("decimal(38,2)").alias("gmv"))
