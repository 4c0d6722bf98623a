"""App log cleaning: parse, quarantine, de-duplicate, repair the new-visitor
flag and split into start and page logs.

Skew: one device can send a large share of all lines, so nothing here groups
a whole device into one task. Per-device work is keyed by (device, time
slice); a slice is ``SLICE_MS`` of event time. The de-duplication and the
new-visitor repair reuse that one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.logline import (event_fields, is_valid_event, parse_line,
                                        with_common_field)

# Width of the event-time slices that split a device's events across tasks.
SLICE_MS = 10_000


def parse_messages(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every log row with its parsed fields, a ``valid`` flag and the ``carry``
    columns of ``raw``.

    The line is parsed once into a variant. It is produced by a generator so
    that the validity filter applied later cannot be pushed below the parse
    and repeat it.
    """
    parsed = raw.select("seq", "line", *carry,
                        F.explode(F.array(parse_line(F.col("line")))).alias("_v"))
    v = F.col("_v")
    return parsed.select("seq", "line", *carry, is_valid_event(v).alias("valid"), *event_fields(v))


def parse_logs(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid events: lines that are JSON objects with a non-empty string
    ``common.mid`` and an integer ``ts``. Copies of a row are not removed."""
    return parse_messages(raw, carry).filter("valid").drop("valid")


def log_quarantine(raw: DataFrame) -> DataFrame:
    """Dirty messages, once per ``seq``, with the line exactly as received."""
    dirty = parse_messages(raw).filter(~F.col("valid")).select("seq", "line")
    return dirty.dropDuplicates(["seq"])


def with_slice(events: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Add ``slice``, the event-time slice number of each event."""
    if "slice" in events.columns:
        return events
    return events.withColumn("slice", F.floor(F.col("ts") / F.lit(slice_ms)).cast("bigint"))


def _device_order() -> Window:
    return Window.partitionBy("mid", "slice").orderBy("ts", "seq")


def dedupe_events(events: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Keep one row per ``seq``.

    Copies of a message are whole-row equal, so they share device, time and
    slice and sort next to each other inside their (device, slice) group; a
    row whose predecessor has the same ``seq`` is a copy.
    """
    sliced = with_slice(events, slice_ms)
    prev = F.lag("seq").over(_device_order())
    return (sliced.withColumn("_prev_seq", prev)
            .filter(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
            .drop("_prev_seq"))


def repair_is_new(events: DataFrame) -> DataFrame:
    """Per device, only the first event claiming ``is_new = "1"`` in
    (ts, seq) order keeps it; later claims become ``"0"``.

    The first claim of each device is found by an aggregation with map-side
    combining, so a busy device costs one row per task. It is joined back on
    (device, slice), the key the events are already partitioned by.
    Adds ``claim_dropped``: true where a claim was turned into ``"0"``.
    """
    sliced = with_slice(events)
    first_claims = (sliced.filter(F.col("is_new") == "1")
                    .groupBy("mid")
                    .agg(F.min(F.struct("ts", "seq", "slice")).alias("_first"))
                    .select("mid", F.col("_first.slice").alias("slice"),
                            F.col("_first.seq").alias("_first_claim")))
    joined = sliced.join(first_claims, ["mid", "slice"], "left")
    claim = F.col("is_new") == "1"
    keeps = F.coalesce(F.col("seq") == F.col("_first_claim"), F.lit(False))
    return (joined
            .withColumn("claim_dropped", F.coalesce(claim & ~keeps, F.lit(False)))
            .withColumn("is_new", F.when(F.col("claim_dropped"), F.lit("0"))
                        .otherwise(F.col("is_new")))
            .drop("_first_claim"))


def clean_events(raw: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Valid events, once per ``seq``, with the repaired new-visitor flag."""
    return repair_is_new(dedupe_events(parse_logs(raw), slice_ms))


def split_logs(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(start logs, page logs). A start log has a non-empty ``start`` object;
    every other event, with or without ``page``, is a page log."""
    return events.filter(F.col("is_start")), events.filter(~F.col("is_start"))


def is_entry_page() -> Column:
    """An entry page has no previous page: ``last_page_id`` absent, null or empty."""
    return F.coalesce(F.col("last_page_id"), F.lit("")) == ""


def explode_displays(pages: DataFrame) -> DataFrame:
    """One row per element of each page log's ``displays`` array, with its
    1-based position and the page's ``page_id``."""
    return pages.select(
        "seq", "ts", "page_id",
        F.posexplode("displays").alias("_pos", "_d"),
    ).select(
        "seq",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "page_id",
        F.col("_d.display_type").alias("display_type"),
        F.col("_d.item").alias("item"),
        F.col("_d.item_type").alias("item_type"),
        F.col("_d.order").alias("display_order"),
        F.col("_d.pos_id").alias("pos_id"),
        "ts",
    )


def display_messages(shown: DataFrame) -> DataFrame:
    """Each displayed item as a JSON message with its page."""
    return shown.select(F.to_json(F.struct("display_type", "item", "item_type", F.col("display_order").alias("order"),
                                           "pos_id", "page_id")).alias("value"))


def event_messages(events: DataFrame) -> DataFrame:
    """(seq, value): each event as JSON with its repaired ``is_new``.

    Lines whose flag did not change are passed on byte for byte.
    """
    rewritten = with_common_field(F.col("line"), "is_new", F.col("is_new"))
    value = F.when(F.col("claim_dropped"), rewritten).otherwise(F.col("line"))
    return events.select("seq", value.alias("value"))
