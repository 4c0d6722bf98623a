"""Streams over a log that arrives in many files, and statistics added by day."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import logs, visits
from tidemark.sinks.stats import write_stats
from tidemark.streaming import logs as log_streams
from tidemark.streaming.runner import read_output, run_to_end


@pytest.fixture(scope="module")
def split_log(spark, tmp_path_factory):
    """The app log in arrival order as twelve files, one micro-batch each. It
    holds late rows and device clocks that run years ahead."""
    folder = tmp_path_factory.mktemp("split")
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/app_log.parquet").orderBy("arrived_at", "seq").toPandas()
    os.makedirs(folder / "app_log.parquet")
    for i in range(12):
        part = rows.iloc[len(rows) * i // 12:len(rows) * (i + 1) // 12]
        path = folder / "app_log.parquet" / f"part-{i:02}.parquet"
        part.to_parquet(path, coerce_timestamps="us", index=False)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


@pytest.fixture(scope="module")
def pages(spark, split_log):
    """Cleaned events, one file per micro-batch, so that later streams can read
    them in arrival order, too."""
    cleaned = log_streams.clean_event_stream(log_streams.log_messages(spark, split_log, 1))
    return run_to_end(cleaned.coalesce(1), "clean_events")


def one_by_one(spark, events):
    return (spark.readStream.schema(log_streams.EVENT_SCHEMA).option("maxFilesPerTrigger", 1)
            .parquet(events.output).filter(~F.col("is_start")))


def test_first_visits_in_arrival_order(spark, split_log, pages):
    run = run_to_end(log_streams.unique_visit_stream_frame(one_by_one(spark, pages)), "unique_visits")
    got = {(r["mid"], r["visit_date"]): r["seq"] for r in read_output(spark, run).collect()}
    events = logs.parse_logs(spark.read.parquet(f"{split_log}/app_log.parquet"))
    entries = events.filter(~F.col("is_start") & logs.is_entry_page()).withColumn(
        "visit_date", log_streams.millis_to_date(F.col("ts"), log_streams.SHOP_OFFSET))
    want = {(r["mid"], r["visit_date"]): r["seq"] for r in
            entries.groupBy("mid", "visit_date").agg(F.min("seq").alias("seq")).collect()}
    assert len(run.progress) > 10 and got == want


def test_bounces_and_statistics_run_over_many_batches(spark, pages):
    jumps = run_to_end(log_streams.user_jump_stream_frame(one_by_one(spark, pages)), "bounces")
    first = run_to_end(log_streams.unique_visit_stream_frame(one_by_one(spark, pages)), "unique_visits")
    stats = run_to_end(log_streams.visitor_stats_stream_frame(
        one_by_one(spark, pages), spark.readStream.schema(log_streams.VISIT_SCHEMA).parquet(first.output),
        spark.readStream.schema(log_streams.BOUNCE_SCHEMA).parquet(jumps.output)), "visitor_stats")
    assert read_output(spark, jumps).count() > 0
    found = read_output(spark, stats).agg(*[F.sum(m).alias(m) for m in visits.MEASURES]).first()
    assert 0 < found["pv_ct"] <= spark.read.parquet(pages.output).filter(~F.col("is_start")).count()


def test_days_are_added_and_replaced(spark, tmp_path):
    day = lambda dt, n: spark.createDataFrame([(f"{dt} 00:00:00", n)], "stt string, n int")
    path = str(tmp_path / "stats")
    for df in (day("2026-03-01", 1), day("2026-03-02", 2), day("2026-03-01", 1)):
        write_stats(df, path, ("stt", "n"), mode="overwrite")
    assert sorted(r["n"] for r in spark.read.parquet(path).collect()) == [1, 2]
