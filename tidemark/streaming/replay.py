"""Replays the archived log day by day and counts the page logs that arrive
after their statistics window closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import SHOP_OFFSET, millis_to_date, window_start
from tidemark.operators import logs
from tidemark.plans.logs import archive_rows
from tidemark.session import scratch_dir
from tidemark.sinks.archive import RECORD_END, archive_days, write_archive
from tidemark.sources.tables import read_table
from tidemark.streaming.runner import run_to_end

WINDOW_MS = 10_000
DELAY_MS = 2_000
COUNTS = "lines bigint, page_logs bigint, late bigint, latest bigint, dt string"


def day_counts(lines: DataFrame, day: str, event_time: int | None,
               offset: str = SHOP_OFFSET) -> DataFrame:
    """One row on a day's messages: all of them, page logs, late page logs, and
    the latest page time that no fast device clock made.

    A page log is late if its window ended at or before ``event_time``; without
    one, nothing is late.
    """
    events = logs.parse_messages(lines.select(F.lit(0).alias("seq"), "line"))
    page = F.col("valid") & ~F.col("is_start")
    ended = window_start(F.col("ts"), WINDOW_MS) + WINDOW_MS <= F.lit(event_time).cast("bigint")
    plausible = millis_to_date(F.col("ts"), offset) <= F.lit(day).cast("date")
    return events.agg(F.count("*").alias("lines"), F.count_if(page).alias("page_logs"),
                      F.count_if(page & ended).alias("late"),
                      F.max(F.when(page & plausible, F.col("ts"))).alias("latest"))


def replay_archive(spark: SparkSession, archive: str, base: str) -> DataFrame:
    """Stream the day folders in date order, each as one micro-batch.

    Every day has its own checkpoint and result folder under ``base``, so a
    replay that was stopped goes on with the first unfinished day.
    """
    days = archive_days(spark, archive)
    for day in days:
        def count(batch: DataFrame, _: int, day: str = day) -> None:
            known = spark.read.schema(COUNTS).parquet(f"{base}/counts") if day != days[0] else None
            latest = known.filter(F.col("dt") < day).agg(F.max("latest")).first()[0] if known else None
            counted = day_counts(batch, day, None if latest is None else latest - DELAY_MS)
            counted.write.mode("overwrite").parquet(f"{base}/counts/dt={day}")

        lines = (spark.readStream.schema("line string").option("lineSep", RECORD_END)
                 .text(f"{archive}/dt={day}"))
        run_to_end(lines, "log_replay", f"{base}/days/{day}", foreach_batch=count)
    return spark.read.schema(COUNTS).parquet(f"{base}/counts").select("dt", "lines", "page_logs", "late")


def log_archive_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the app log by arrival day, then replay it: messages, page logs
    and late page logs per day."""
    base = scratch_dir(spark, "log_archive_replay")
    write_archive(archive_rows(read_table(spark, tables_dir, "app_log")), f"{base}/archive")
    return replay_archive(spark, f"{base}/archive", base)
