"""A device that sends most of the log is reduced before its rows meet in one task."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tidemark.operators import visits
from tidemark.streaming import logs as log_streams
from tidemark.streaming.runner import read_output, run_to_end

START_MS = 1_772_500_000_000


def small_groups(f):
    def run(key, batches, state):
        batches = list(batches)
        if sum(map(len, batches)) > 100:
            raise ValueError("too many rows of one device in one task")
        yield from f(key, iter(batches), state)

    return run


def test_busy_device_in_one_batch(spark, tmp_path, monkeypatch):
    detector = log_streams._bounce_detector
    monkeypatch.setattr(log_streams, "_first_claims", small_groups(log_streams._first_claims))
    monkeypatch.setattr(log_streams, "_first_visit", small_groups(log_streams._first_visit))
    monkeypatch.setattr(log_streams, "_bounce_detector", lambda within_ms: small_groups(detector(within_ms)))
    # Made-up page logs of one device, 7 or 14 seconds apart.
    rows, ts = [], START_MS
    for seq in range(3000):
        ts += 14_000 if seq % 5 == 0 else 7_000
        page = {"page_id": "home"} if seq % 3 == 0 else {"page_id": "item", "last_page_id": "home"}
        line = json.dumps({"common": {"mid": "busy", "is_new": "1"}, "page": page, "ts": ts})
        rows.append((seq, line, dt.datetime.fromtimestamp(ts / 1000 + 1, dt.UTC)))
    spark.createDataFrame(rows, "seq long, line string, arrived_at timestamp").write.parquet(
        str(tmp_path / "app_log.parquet"))

    events = log_streams.run_clean_events(spark, str(tmp_path))
    pages = read_output(spark, events)
    assert pages.count() == 3000
    assert [r["seq"] for r in pages.where("is_new = '1'").collect()] == [0]

    first = run_to_end(log_streams.unique_visit_stream_frame(log_streams.page_stream(spark, events)), "unique_visits")
    seqs = lambda df: sorted(r["seq"] for r in df.select("seq").collect())
    day = log_streams.millis_to_date(F.col("ts"), log_streams.SHOP_OFFSET)
    want = pages.where("last_page_id is null").groupBy(day).agg(F.min("seq").alias("seq"))
    assert seqs(read_output(spark, first)) == seqs(want)

    jumps = run_to_end(log_streams.user_jump_stream_frame(log_streams.page_stream(spark, events)), "bounces")
    assert seqs(read_output(spark, jumps)) == seqs(visits.bounces(pages)) != []


def test_many_devices_share_state_groups(spark, tmp_path):
    # Made-up entry pages of 2,000 devices, 20 seconds apart for each device.
    rows = []
    for seq in range(4000):
        ts = START_MS + seq // 2000 * 20_000
        line = json.dumps({"common": {"mid": f"d{seq % 2000}", "is_new": "1"}, "page": {"page_id": "home"}, "ts": ts})
        rows.append((seq, line, dt.datetime.fromtimestamp(ts / 1000 + 1, dt.UTC)))
    spark.createDataFrame(rows, "seq long, line string, arrived_at timestamp").write.parquet(
        str(tmp_path / "app_log.parquet"))
    events = log_streams.run_clean_events(spark, str(tmp_path))
    pages = log_streams.page_stream(spark, events)
    first = run_to_end(log_streams.unique_visit_stream_frame(pages), "unique_visits")
    jumps = run_to_end(log_streams.user_jump_stream_frame(pages), "bounces")
    for run in (events, first, jumps):
        assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in run.progress) <= 512
    seqs = lambda df: sorted(r["seq"] for r in df.select("seq").collect())
    assert seqs(read_output(spark, events).where("is_new = '1'")) == list(range(2000))
    assert seqs(read_output(spark, first)) == list(range(2000))
    assert seqs(read_output(spark, jumps)) == list(range(2000))
