"""Visitor facts and statistics: daily first visits, bounces, per-event
measures, 10-second windows and daily totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.clock import (SHOP_OFFSET, millis_to_date, millis_to_text,
                                      window_start)
from tidemark.operators.logs import is_entry_page, with_slice

WINDOW_MS = 10_000
BOUNCE_WITHIN_MS = 10_000
# Width of the time slices in which a device's bounces are looked up.
BOUNCE_SLICE_MS = 60_000

# Event columns a first visit carries by default: what the statistics need.
VISIT_COLUMNS = ("page_id", "vc", "ch", "ar", "is_new")


def unique_visits(pages: DataFrame, offset: str = SHOP_OFFSET,
                  carry: tuple[str, ...] = VISIT_COLUMNS) -> DataFrame:
    """Per device and business day, the earliest entry page by (ts, seq),
    with the ``carry`` columns of that page.

    An aggregation rather than a window, so a busy device is combined map-side
    instead of landing in one task.
    """
    first = (pages.filter(is_entry_page())
             .withColumn("visit_date", millis_to_date(F.col("ts"), offset))
             .groupBy("mid", "visit_date")
             .agg(F.min(F.struct("ts", "seq", *carry)).alias("_f")))
    return first.select("mid", "visit_date", "_f.*")


def bounces(pages: DataFrame, within_ms: int = BOUNCE_WITHIN_MS) -> DataFrame:
    """Entry pages with no follow-up: the device's next page log by (ts, seq)
    is missing, is itself an entry, or comes ``within_ms`` or more later.

    The next page is looked up inside slices of the device's time. The first
    ``within_ms`` of a slice also stand at the end of the slice before, so one
    sort of the pages is enough and no task holds two sides of a join.
    """
    slice_ms = max(BOUNCE_SLICE_MS, within_ms)
    own = F.floor(F.col("ts") / F.lit(slice_ms)).cast("bigint")
    early = F.pmod(F.col("ts"), F.lit(slice_ms)) < within_ms
    placed = with_slice(pages).withColumn("_entry", is_entry_page()).withColumn(
        "_at", F.explode(F.when(early, F.array(own, own - 1)).otherwise(F.array(own))))
    w = Window.partitionBy("mid", "_at").orderBy("ts", "seq")
    marked = placed.withColumn("_next_ts", F.lead("ts").over(w)).withColumn("_next_entry", F.lead("_entry").over(w))
    bounced = (F.col("_next_ts").isNull() | F.col("_next_entry")
               | ((F.col("_next_ts") - F.col("ts")) >= within_ms))
    return (marked.filter((F.col("_at") == own) & F.col("_entry") & bounced)
            .drop("_entry", "_at", "_next_ts", "_next_entry"))


MEASURES = ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")
KEYS = ("vc", "ch", "ar", "is_new")


def visitor_measures(pages: DataFrame, visits: DataFrame, bounced: DataFrame,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """One measure row per page view, first visit and bounce.

    Page views count ``pv_ct`` 1, ``sv_ct`` 1 on an entry page and the time
    spent; a first visit counts ``uv_ct`` 1; a bounce ``uj_ct`` 1. Columns in
    ``carry``, such as a stream's watermarked time, are passed on.
    """
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")

    def shaped(df: DataFrame, source: str, uv, pv, sv, uj, dur) -> DataFrame:
        return df.select("seq", F.lit(source).alias("source"), *KEYS,
                         uv.alias("uv_ct"), pv.alias("pv_ct"), sv.alias("sv_ct"),
                         uj.alias("uj_ct"), dur.alias("dur_sum"), "ts", *carry)

    page_rows = shaped(pages, "page", zero, one,
                       F.when(is_entry_page(), one).otherwise(zero), zero,
                       F.coalesce(F.col("during_time"), zero))
    visit_rows = shaped(visits, "uv", one, zero, zero, zero, zero)
    bounce_rows = shaped(bounced, "uj", zero, zero, zero, one, zero)
    return reduce(DataFrame.unionByName, [page_rows, visit_rows, bounce_rows])


def window_labels(start_ms, size_ms: int, offset: str = SHOP_OFFSET) -> list:
    """``stt`` and ``edt``: window start and end as shop-clock text."""
    return [millis_to_text(start_ms, offset).alias("stt"),
            millis_to_text(start_ms + F.lit(size_ms), offset).alias("edt")]


def visitor_stats(measures: DataFrame, size_ms: int = WINDOW_MS,
                  offset: str = SHOP_OFFSET) -> DataFrame:
    """Sums of the visitor measures per tumbling window and
    (vc, ch, ar, is_new); ``ts`` is the smallest event time in the group."""
    grouped = (measures.withColumn("_w", window_start(F.col("ts"), size_ms))
               .groupBy("_w", *KEYS)
               .agg(*[F.sum(m).alias(m) for m in MEASURES], F.min("ts").alias("ts")))
    return grouped.select(*window_labels(F.col("_w"), size_ms, offset), *KEYS,
                          *MEASURES, "ts")


def daily_visitor_totals(measures: DataFrame, offset: str = SHOP_OFFSET) -> DataFrame:
    """The visitor measures summed per business day."""
    return (measures.withColumn("dt", millis_to_date(F.col("ts"), offset))
            .groupBy("dt")
            .agg(*[F.sum(m).alias(m) for m in MEASURES]))


def daily_devices_approx(events: DataFrame, offset: str = SHOP_OFFSET,
                         lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct devices per business day.

    An HLL sketch per day, merged map-side; copies of a message need no
    removal because they repeat the same device. With ``lg_config_k`` 16 the
    relative standard error is about 0.4%, and small days are counted almost
    exactly because the sketch keeps a plain list until it fills.
    """
    return (events.withColumn("dt", millis_to_date(F.col("ts"), offset))
            .groupBy("dt")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("mid", lg_config_k))
                 .cast("double").alias("devices")))


def tumble(events: DataFrame, size_ms: int = WINDOW_MS, offset: str = SHOP_OFFSET) -> DataFrame:
    """Each event with the text labels of its epoch-aligned window [start, end)."""
    start = window_start(F.col("ts"), size_ms)
    return events.select("seq", "ts", *window_labels(start, size_ms, offset))
