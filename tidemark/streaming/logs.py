"""The log jobs as streams: raw topic, cleaning with the new-visitor repair
in arrival order, daily first visits, bounces with an event-time timeout,
and windowed visitor statistics.

Each job runs over a file stream of the app log table (or any folder or Kafka
topic with the same columns) and keeps its state in its checkpoint, so a
restart resumes without lost or repeated rows. Devices are dealt by hash to a
fixed number of groups, and each group keeps the state of its devices. So Python
runs once per group and micro-batch, however many devices there are.

Skew: one device can send a large share of a micro-batch. Before a device's
rows meet in one task, each task reduces its own rows to those that the keyed
state needs. Rows that are decided by then are spread over all tasks.
"""

from __future__ import annotations

import pickle
import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (BinaryType, BooleanType, DateType, LongType, StringType, StructField,
                               StructType, TimestampType)

from tidemark.functions.clock import SHOP_OFFSET, millis_to_date
from tidemark.functions.logline import displays, may_claim_new, parse_line
from tidemark.operators import logs, visits
from tidemark.session import scratch_dir
from tidemark.streaming.landing import land_table, landed_rows, landed_stream
from tidemark.streaming.runner import StreamRun, read_output, run_to_end

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Out-of-order allowance on event time, and a longer one for bounces, which
# are only decided 10 seconds after their page.
EVENT_DELAY = "2 seconds"
BOUNCE_DELAY = "12 seconds"
# First visits count however late their event is, so only the arrival time
# bounds their state, with room for files that are read out of order.
VISIT_DELAY = "24 hours"
VISIT_STATE_TTL_MS = 24 * 3600 * 1000

# Devices (or device days) whose first row a task holds back while it reads on.
HELD_ROWS = 10_000
# Groups over which rows are spread that only pass by the keyed state.
PASSING_GROUPS = 256
# Groups that hold the keyed state. Checkpoints depend on this number.
STATE_GROUPS = 512
# Event time of one device that is searched for bounces in one piece.
BOUNCE_SLICE_MS = 60_000

EVENT_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("line", StringType()),
    StructField("mid", StringType()), StructField("ts", LongType()),
    StructField("is_new", StringType()), StructField("vc", StringType()),
    StructField("ch", StringType()), StructField("ar", StringType()),
    StructField("is_start", BooleanType()), StructField("page_id", StringType()),
    StructField("last_page_id", StringType()), StructField("during_time", LongType()),
    StructField("claim_dropped", BooleanType()),
    StructField("arrived_at", TimestampType()), StructField("event_time", TimestampType()),
])
_EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]
# What a group remembers, packed.
GROUP_STATE = StructType([StructField("held", BinaryType())])


def _state_group(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(STATE_GROUPS))


def _packed(held) -> tuple[bytes]:
    return (zlib.compress(pickle.dumps(held), 1),)


def _held(state, default):
    return pickle.loads(zlib.decompress(state.get[0])) if state.exists else default


def log_messages(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                 base: str | None = None) -> DataFrame:
    """The app log as a stream, once per seq, however late a copy or a file is."""
    landed = land_table(spark, tables_dir, "app_log", base, max_files_per_trigger)
    return landed_stream(spark, landed, "app_log", max_files_per_trigger)


def read_log_topic(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """The raw log topic read as a stream: each message once, unparsed.

    With the ``base`` of an earlier run only new messages are read, and all are
    returned.
    """
    base = base or scratch_dir(spark, "log-topic")
    land_table(spark, tables_dir, "app_log", base)
    return landed_rows(spark, base, "app_log").select("seq", F.col("line").alias("value"))


def _drop_later_claims(batches):
    """Per task: mark the claims that follow another one of the same device."""
    held = None
    for rows in batches:
        rows = pd.concat([held, rows], ignore_index=True).sort_values("seq", kind="stable")
        rows["claim_dropped"] = rows.duplicated("mid")
        yield rows[rows["claim_dropped"]][_EVENT_COLUMNS]
        held = rows[~rows["claim_dropped"]]
        if len(held) >= HELD_ROWS:
            yield held[_EVENT_COLUMNS]
            held = None
    if held is not None:
        yield held[_EVENT_COLUMNS]


def _by_device(rows: DataFrame, decided: str):
    """Group undecided rows by their device's state group, and spread the decided
    ones, whose state group is null in the key."""
    part = F.pmod(F.xxhash64("seq"), F.lit(PASSING_GROUPS))
    return (rows.withColumn("_devices", F.when(~F.col(decided), _state_group("mid")))
            .withColumn("_part", F.when(F.col(decided), part)).groupBy("_devices", "_part"))


def _first_claims(key, batches, state):
    """Per device of a group: the first claim ever seen (smallest seq) keeps "1"."""
    if pd.isna(key[0]):
        for rows in batches:
            yield rows.assign(is_new="0")[_EVENT_COLUMNS]
        return
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    claimed = _held(state, set())
    rows["claim_dropped"] = rows.duplicated("mid") | rows["mid"].isin(claimed)
    rows["is_new"] = rows["claim_dropped"].map({True: "0", False: "1"})
    new = set(rows["mid"]) - claimed
    if new:
        state.update(_packed(claimed | new))
    yield rows[_EVENT_COLUMNS]


def clean_event_stream(messages: DataFrame) -> DataFrame:
    """Valid events with ``is_new`` repaired in arrival order.

    Only claims of "1" pass through the keyed state, which remembers the devices
    that have claimed and never expires. ``event_time`` is ``ts``, but never later than the
    message's arrival, so a device clock that runs ahead can't move a watermark.
    """
    def parsed(lines: DataFrame) -> DataFrame:
        return logs.parse_logs(lines, ("arrived_at",)).withColumn(
            "event_time", F.least(F.timestamp_millis(F.col("ts")), F.col("arrived_at"))).select(
            *[c for c in _EVENT_COLUMNS if c != "claim_dropped"])

    # Few lines claim, so nearly all are parsed only once, among the others.
    claims = parsed(messages.filter(may_claim_new(F.col("line")))).filter(F.col("is_new") == "1")
    others = parsed(messages).filter(~F.col("is_new").eqNullSafe("1")).withColumn(
        "claim_dropped", F.lit(False))
    marked = claims.withColumn("claim_dropped", F.lit(False)).mapInPandas(_drop_later_claims, EVENT_SCHEMA)
    repaired = _by_device(marked, "claim_dropped").applyInPandasWithState(
        _first_claims, EVENT_SCHEMA, GROUP_STATE, "append", GroupStateTimeout.NoTimeout)
    return repaired.unionByName(others)


def run_clean_events(spark: SparkSession, tables_dir: str, base: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamRun:
    """Run the cleaning stream to the end of its input, writing all events.

    With the ``base`` of an earlier run it goes on where that one ended.
    """
    base = base or scratch_dir(spark, "clean-events")
    messages = log_messages(spark, tables_dir, max_files_per_trigger, f"{base}/messages")
    return run_to_end(clean_event_stream(messages), "clean_events", f"{base}/clean_events")


def run_log_topics(spark: SparkSession, tables_dir: str, base: str,
                   max_files_per_trigger: int | None = None) -> dict[str, StreamRun]:
    """The whole log job as streams: cleaned events, the quarantine of dirty
    lines, and the start, page and display topics, each in a folder of ``base``.

    Every stream has its checkpoint there, too, and Spark's file sink commits
    each micro-batch once. A run after a stop, or after new files have come,
    neither loses nor repeats a message.
    """
    events = run_clean_events(spark, tables_dir, base, max_files_per_trigger)
    landed = StreamRun("messages", f"{base}/messages/out", f"{base}/messages/checkpoint")
    dirty = (logs.parse_messages(landed_stream(spark, landed, "app_log")).filter(~F.col("valid"))
             .select("seq", "line"))
    cleaned = spark.readStream.schema(EVENT_SCHEMA).parquet(events.output)
    starts, pages = logs.split_logs(cleaned)
    shown = logs.explode_displays(pages.withColumn("displays", displays(parse_line(F.col("line")))))
    topics = {"dwd_start_log": logs.event_messages(starts), "dwd_page_log": logs.event_messages(pages),
              "dwd_display_log": logs.display_messages(shown)}
    runs = {"events": events, "quarantine": run_to_end(dirty, "quarantine", f"{base}/quarantine")}
    for topic, messages in topics.items():
        runs[topic] = run_to_end(messages.select("value"), topic, f"{base}/{topic}", file_format="text")
    return runs


def base_log_stream(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """The log job run as a stream: each valid message as a start or page log
    with ``is_new`` repaired in arrival order. The topics and the quarantine are
    written as well; give the same ``base`` again to go on after a stop."""
    runs = run_log_topics(spark, tables_dir, base or scratch_dir(spark, "log-job"))
    events = read_output(spark, runs["events"], EVENT_SCHEMA)
    kind = F.when(F.col("is_start"), F.lit("start")).otherwise(F.lit("page"))
    return events.select("seq", kind.alias("kind"), "mid", "ts", "is_new")


def page_stream(spark: SparkSession, events: StreamRun) -> DataFrame:
    """The page logs written by the cleaning stream, read as a stream."""
    return (spark.readStream.schema(EVENT_SCHEMA).parquet(events.output)
            .filter(~F.col("is_start")))


VISIT_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("mid", StringType()),
    StructField("visit_date", DateType()), StructField("ts", LongType()),
    StructField("vc", StringType()), StructField("ch", StringType()),
    StructField("ar", StringType()), StructField("is_new", StringType()),
    StructField("event_time", TimestampType()), StructField("line", StringType()),
    StructField("claim_dropped", BooleanType()),
])


_ENTRY_SCHEMA = StructType([*VISIT_SCHEMA.fields, StructField("arrived_at", TimestampType())])


def _first_entries(batches):
    """Per task: the first-arriving entry page of each device and day, with
    the latest arrival of them all."""
    day, held = ["mid", "visit_date"], None
    for rows in batches:
        rows = pd.concat([held, rows], ignore_index=True).sort_values("seq", kind="stable")
        rows["arrived_at"] = rows.groupby(day)["arrived_at"].transform("max")
        held = rows.drop_duplicates(day)
        if len(held) >= HELD_ROWS:
            yield held
            held = None
    if held is not None:
        yield held


def _first_visit(key, batches, state):
    """Per (device, day) of a group: emit the first-arriving entry page once. A
    device day is forgotten once arrivals pass 24 hours after its last write."""
    last = _held(state, {})
    if not state.hasTimedOut:
        rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
        first = []
        for mid, day, arrived in zip(rows["mid"], rows["visit_date"], rows["arrived_ms"], strict=True):
            known = last.get((mid, day))
            first.append(known is None)
            last[mid, day] = arrived if known is None else max(arrived, known)
        if any(first):
            yield rows.loc[first, [f.name for f in VISIT_SCHEMA.fields]]
    expired = state.getCurrentWatermarkMs() - VISIT_STATE_TTL_MS
    last = {day: arrived for day, arrived in last.items() if arrived >= expired}
    if last:
        state.update(_packed(last))
        state.setTimeoutTimestamp(max(min(last.values()) + VISIT_STATE_TTL_MS, state.getCurrentWatermarkMs() + 1))
    elif state.exists:
        state.remove()


def unique_visit_stream_frame(pages: DataFrame, offset: str = SHOP_OFFSET) -> DataFrame:
    entries = (pages.filter(logs.is_entry_page())
               .withColumn("visit_date", millis_to_date(F.col("ts"), offset))
               .select(*_ENTRY_SCHEMA.names).mapInPandas(_first_entries, _ENTRY_SCHEMA)
               .withColumn("arrived_ms", F.unix_millis("arrived_at"))
               .withWatermark("arrived_at", VISIT_DELAY))
    return entries.withColumn("_days", _state_group("mid", "visit_date")).groupBy("_days").applyInPandasWithState(
        _first_visit, VISIT_SCHEMA, GROUP_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def run_unique_visits(spark: SparkSession, events: StreamRun, base: str) -> StreamRun:
    """First visits, also written as whole events to the topic ``dwm_unique_visit``
    under ``base``. The same ``base`` resumes."""
    run = run_to_end(unique_visit_stream_frame(page_stream(spark, events)), "unique_visits", f"{base}/unique_visits")
    found = spark.readStream.schema(VISIT_SCHEMA).parquet(run.output)
    run_to_end(logs.event_messages(found).select("value"), "dwm_unique_visit", f"{base}/dwm_unique_visit",
               file_format="text")
    return run


def unique_visit_stream(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Daily first visits from the page log stream, in arrival order: per
    device and day the first entry page to arrive is kept. Give the same
    ``base`` again to go on after a stop."""
    base = base or scratch_dir(spark, "visit-job")
    run = run_unique_visits(spark, run_clean_events(spark, tables_dir, base), base)
    return read_output(spark, run, VISIT_SCHEMA).select("seq", "mid", "visit_date", "ts")


BOUNCE_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("mid", StringType()),
    StructField("ts", LongType()), StructField("vc", StringType()),
    StructField("ch", StringType()), StructField("ar", StringType()),
    StructField("is_new", StringType()), StructField("event_time", TimestampType()),
])
_BOUNCE_COLUMNS = [f.name for f in BOUNCE_SCHEMA.fields]


def _bounce_detector(within_ms: int):
    def detect(key, batches, state):
        """Per device and slice of a group: hold pages until the watermark has
        passed the time in which an entry page can be followed, then decide that
        page by the next one in event-time order, whichever arrived first."""
        pages = [_held(state, None)] if state.exists else []
        if not state.hasTimedOut:
            pages += batches
        pages = pd.concat(pages, ignore_index=True)
        passed = state.getCurrentWatermarkMs() - within_ms
        due = pages["event_ms"] <= passed
        if due.any():
            pages = pages.sort_values(["mid", "slice", "ts", "seq"], kind="stable", ignore_index=True)
            due = pages["event_ms"] <= passed
            followed = ((pages["mid"] == pages["mid"].shift(-1)) & (pages["slice"] == pages["slice"].shift(-1))
                        & ~pages["entry"].shift(-1, fill_value=True)
                        & (pages["ts"].shift(-1, fill_value=0) - pages["ts"] < within_ms))
            bounced = pages.loc[due & pages["entry"] & ~pages["follows"] & ~followed, _BOUNCE_COLUMNS]
            pages = pages[~due]
            if len(bounced):
                yield bounced
        if len(pages):
            state.update(_packed(pages))
            state.setTimeoutTimestamp(max(int(pages["event_ms"].min()) + within_ms, state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()

    return detect


def user_jump_stream_frame(pages: DataFrame, within_ms: int = visits.BOUNCE_WITHIN_MS,
                           delay: str = EVENT_DELAY) -> DataFrame:
    """Bounces among ``pages``, whatever order they arrive in within ``delay``.

    A device's pages are kept in slices of event time, so a busy device is spread
    over tasks. The first pages of a slice also stand at the end of the one
    before, where they can only follow an entry page.
    """
    slice_ms = max(BOUNCE_SLICE_MS, within_ms)
    sliced = logs.with_slice(pages.select(*_BOUNCE_COLUMNS, "last_page_id"), slice_ms)
    early = F.pmod(F.col("ts"), F.lit(slice_ms)) < within_ms
    own = F.struct(F.col("slice"), F.lit(False).alias("follows"))
    before = F.struct((F.col("slice") - 1).alias("slice"), F.lit(True).alias("follows"))
    placed = (sliced.withColumn("_at", F.explode(F.when(early, F.array(own, before)).otherwise(F.array(own))))
              .select(*_BOUNCE_COLUMNS, F.col("_at.slice").alias("slice"), F.col("_at.follows").alias("follows"),
                      logs.is_entry_page().alias("entry"), F.unix_millis("event_time").alias("event_ms"))
              .withWatermark("event_time", delay))
    return placed.withColumn("_slices", _state_group("mid", "slice")).groupBy("_slices").applyInPandasWithState(
        _bounce_detector(within_ms), BOUNCE_SCHEMA, GROUP_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def user_jump_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounces detected as a stream: an entry page is decided by the device's
    next page or, failing that, once the watermark passes 10 seconds after
    it."""
    events = run_clean_events(spark, tables_dir)
    run = run_to_end(user_jump_stream_frame(page_stream(spark, events)), "bounces")
    return read_output(spark, run, BOUNCE_SCHEMA)


def visitor_stats_stream_frame(pages: DataFrame, visits_df: DataFrame, bounces_df: DataFrame,
                               size: str = "10 seconds") -> DataFrame:
    """Windowed visitor statistics over three watermarked inputs; rows that
    arrive after their window closed are dropped."""
    def timed(df: DataFrame, delay: str) -> DataFrame:
        return df.withWatermark("event_time", delay)

    measures = visits.visitor_measures(timed(pages, EVENT_DELAY), timed(visits_df, EVENT_DELAY),
                                       timed(bounces_df, BOUNCE_DELAY), carry=("event_time",))
    size_ms = int(size.split()[0]) * 1000
    grouped = (measures.groupBy(F.window("event_time", size), *visits.KEYS)
               .agg(*[F.sum(m).alias(m) for m in visits.MEASURES], F.min("ts").alias("ts")))
    start = F.unix_millis(F.col("window.start"))
    return grouped.select(*visits.window_labels(start, size_ms), *visits.KEYS,
                          *visits.MEASURES, "ts")


def visitor_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor statistics from the page, first-visit and bounce streams, each
    written by its own streaming job and read back as a stream."""
    events = run_clean_events(spark, tables_dir)
    uv = run_to_end(unique_visit_stream_frame(page_stream(spark, events)), "unique_visits")
    uj = run_to_end(user_jump_stream_frame(page_stream(spark, events)), "bounces")
    frame = visitor_stats_stream_frame(
        page_stream(spark, events),
        spark.readStream.schema(VISIT_SCHEMA).parquet(uv.output),
        spark.readStream.schema(BOUNCE_SCHEMA).parquet(uj.output))
    return read_output(spark, run_to_end(frame, "visitor_stats"))

