"""Log jobs: clean app logs, split them, and derive visits, bounces and
visitor statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import SHOP_OFFSET, millis_to_text
from tidemark.operators import logs, visits
from tidemark.operators.searches import search_phrases
from tidemark.session import scratch_dir
from tidemark.sinks.archive import read_archive, write_archive
from tidemark.sinks.staging import stage
from tidemark.sources.tables import read_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_log")


def _events(spark: SparkSession, tables_dir: str, repaired: bool = True) -> DataFrame:
    """Valid events once per seq; with ``repaired`` also the repaired flag.

    The repair reads the events twice (its first-claim aggregation and the
    join back), so the de-duplicated events are staged first, bucketed by
    (device, slice): the raw log is parsed and shuffled once.
    """
    events = logs.dedupe_events(logs.parse_logs(_raw(spark, tables_dir)))
    if not repaired:
        return events
    return logs.repair_is_new(stage(events, "events", bucket_by=("mid", "slice")))


def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid log events, once per seq: device, time, user, page and whether
    the event is an app launch."""
    return _events(spark, tables_dir, repaired=False).select(
        "seq", "mid", "ts", "uid", "page_id", F.col("is_start").alias("has_start"))


def log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot become events, once per seq, exactly as received."""
    return logs.log_quarantine(_raw(spark, tables_dir))


def repair_is_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that claimed to be a new visitor, with the repaired claim: only
    each device's first claim stays "1"."""
    events = _events(spark, tables_dir)
    claims = events.filter((F.col("is_new") == "1") | F.col("claim_dropped"))
    return claims.select("seq", "mid", "ts", "is_new")


def split_start_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App launches with the repaired new-visitor flag."""
    starts, _ = logs.split_logs(_events(spark, tables_dir))
    return starts.select("seq", "mid", "ts", "is_new",
                         F.col("start_entry").alias("entry"),
                         F.col("start_loading_time").alias("loading_time"))


def split_page_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views (every valid event that is not a launch) with the repaired
    new-visitor flag."""
    _, pages = logs.split_logs(_events(spark, tables_dir))
    return pages.select("seq", "mid", "ts", "is_new", "page_id", "last_page_id", "during_time")


def explode_displays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item shown on a page view."""
    _, pages = logs.split_logs(_events(spark, tables_dir, repaired=False))
    return logs.explode_displays(pages).drop("ts")


def app_log_to_dwd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log job's split: every valid message as a start or page log with
    its repaired new-visitor flag."""
    events = _events(spark, tables_dir)
    kind = F.when(F.col("is_start"), F.lit("start")).otherwise(F.lit("page"))
    return events.select("seq", kind.alias("kind"), "mid", "ts", "is_new")


def write_page_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page logs as JSON messages for the page topic, with the repaired flag."""
    _, pages = logs.split_logs(_events(spark, tables_dir))
    return logs.event_messages(pages)


def tumble_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page log's 10-second window, labelled on the shop clock."""
    _, pages = logs.split_logs(_events(spark, tables_dir, repaired=False))
    return visits.tumble(pages)


def unique_visit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's first entry page of each business day."""
    _, pages = logs.split_logs(_events(spark, tables_dir, repaired=False))
    return visits.unique_visits(pages, carry=("page_id",)).select(
        "seq", "mid", "visit_date", "ts", "page_id")


def user_jump_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounces: entry pages not followed within 10 seconds by another page."""
    _, pages = logs.split_logs(_events(spark, tables_dir, repaired=False))
    return visits.bounces(pages).select("seq", "mid", "ts")


def _measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, pages = logs.split_logs(_events(spark, tables_dir))
    pages = stage(pages.drop("line", "displays"), "pages", bucket_by=("mid", "slice"))
    return visits.visitor_measures(pages, visits.unique_visits(pages), visits.bounces(pages))


def visitor_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-event visitor measures from page views, first visits and bounces."""
    return _measures(spark, tables_dir)


def visitor_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, page views, sessions, bounces and time spent per 10-second
    window and app version, channel, area and new-visitor flag."""
    return visits.visitor_stats(_measures(spark, tables_dir))


def daily_visitor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visitor measures summed per business day."""
    return visits.daily_visitor_totals(_measures(spark, tables_dir))


def daily_devices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active devices per business day."""
    return visits.daily_devices_approx(logs.parse_logs(_raw(spark, tables_dir)))


def log_archive_by_day(spark: SparkSession, tables_dir: str,
                       offset: str = SHOP_OFFSET) -> DataFrame:
    """Land the raw log in a text folder per arrival day on the shop clock, and
    report how many messages each holds and their total length in characters."""
    path = scratch_dir(spark, "log-archive")
    write_archive(archive_rows(_raw(spark, tables_dir), offset), path)
    return archive_summary(read_archive(spark, path))


def search_phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What shoppers search for, per phrase and business day."""
    _, pages = logs.split_logs(logs.parse_logs(_raw(spark, tables_dir)))
    return search_phrases(pages)


def archive_rows(raw: DataFrame, offset: str = SHOP_OFFSET) -> DataFrame:
    """Raw rows once per seq, tagged with their arrival day ``dt``."""
    dt = millis_to_text(F.unix_millis(F.col("arrived_at")), offset, "yyyy-MM-dd")
    return raw.select("seq", "line", dt.alias("dt")).dropDuplicates(["dt", "seq"])


def archive_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dt").agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum(F.length("line")), F.lit(0)).cast("bigint").alias("chars"))
