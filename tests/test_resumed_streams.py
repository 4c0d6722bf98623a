"""Streams that are stopped midway, read files in any order, or get late pages."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import logs, visits
from tidemark.streaming import logs as log_streams
from tidemark.streaming.landing import land_table, landed_rows
from tidemark.streaming.runner import read_output, run_to_end


@pytest.fixture(scope="module")
def parts(spark):
    """The app log in arrival order, cut into six; some rows stand in two parts."""
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/app_log.parquet").orderBy("arrived_at", "seq").toPandas()
    cut = [rows.iloc[len(rows) * i // 6:len(rows) * (i + 1) // 6] for i in range(6)]
    return [pd.concat([part, cut[i - 3].head(5)]) if i >= 3 else part for i, part in enumerate(cut)]


def add_files(folder, parts, numbers) -> None:
    os.makedirs(folder / "app_log.parquet", exist_ok=True)
    for i in numbers:
        path = folder / "app_log.parquet" / f"part-{i}.parquet"
        parts[i].to_parquet(path, coerce_timestamps="us", index=False)


def test_newest_files_first_lose_nothing(spark, parts, tmp_path):
    add_files(tmp_path, parts, range(6))
    for i in range(6):
        os.utime(tmp_path / "app_log.parquet" / f"part-{i}.parquet", (1_700_000_000 - i, 1_700_000_000 - i))
    base = str(tmp_path / "base")
    run = land_table(spark, str(tmp_path), "app_log", base, max_files_per_trigger=1)
    got = Counter((r["seq"], r["line"]) for r in landed_rows(spark, base, "app_log").collect())
    assert len(run.progress) >= 6
    assert got == Counter(set(pd.concat(parts)[["seq", "line"]].itertuples(index=False, name=None)))


def test_log_topics_go_on_after_a_stop(spark, parts, tmp_path, monkeypatch):
    """The second run fails while it writes a topic; the third takes it up."""
    base = str(tmp_path / "base")
    add_files(tmp_path, parts, range(3))
    runs = log_streams.run_log_topics(spark, str(tmp_path), base)
    log_streams.run_unique_visits(spark, runs["events"], base)
    add_files(tmp_path, parts, range(3, 6))
    run = log_streams.run_to_end

    def stopped(df, name, *args, **kwargs):
        if name == "dwd_page_log":
            raise KeyboardInterrupt
        return run(df, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(log_streams, "run_to_end", stopped)
        log_streams.run_log_topics(spark, str(tmp_path), base)
    runs = log_streams.run_log_topics(spark, str(tmp_path), base)
    first = log_streams.run_unique_visits(spark, runs["events"], base)

    raw = spark.read.parquet(str(tmp_path / "app_log.parquet")).dropDuplicates(["seq"])
    events = logs.parse_logs(raw)
    seqs = lambda df: sorted(r["seq"] for r in df.select("seq").collect())
    assert seqs(read_output(spark, runs["events"])) == seqs(events)
    assert seqs(read_output(spark, runs["quarantine"])) == seqs(logs.log_quarantine(raw))

    def bare(lines) -> Counter:
        """Messages without the flag that the job repairs."""
        found = [json.loads(r[0]) for r in lines.collect()]
        for message in found:
            message.get("common", {}).pop("is_new", None)
        return Counter(json.dumps(m, sort_keys=True) for m in found)

    starts, pages = logs.split_logs(events)
    topic = lambda name: spark.read.text(f"{base}/{name}/out")
    assert bare(topic("dwd_start_log")) == bare(starts.select("line"))
    assert bare(topic("dwd_page_log")) == bare(pages.select("line"))
    assert bare(topic("dwd_display_log")) == bare(logs.display_messages(logs.explode_displays(pages)))
    days = read_output(spark, first).select("mid", "visit_date").collect()
    want = visits.unique_visits(pages).select("mid", "visit_date").collect()
    assert sorted(days) == sorted(want) and topic("dwm_unique_visit").count() == len(days)


def test_bounces_do_not_depend_on_arrival(spark, tmp_path):
    """Made-up pages, each up to two seconds late, equal the batch answer."""
    rng = random.Random(5)
    start, rows = 1_772_500_000_000, []
    for device in range(12):
        ts = start + rng.randrange(10_000)
        for _ in range(60):
            ts += rng.choice([0, 500, 1_500, 4_000, 9_999, 10_000, 30_000])
            rows.append((f"d{device}", ts, rng.choice([None, "", "home", "item"])))
    rows = [(seq, *r) for seq, r in enumerate(rows)]
    arrived = sorted(rows, key=lambda r: r[2] + rng.random() * 2_000)
    arrived += [(10 ** 6, "end", start + 10 ** 8, "home"), (10 ** 6 + 1, "end", start + 2 * 10 ** 8, "home")]
    cuts = [*range(0, len(rows), 60), len(rows), len(rows) + 1, len(rows) + 2]
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        part = [{"seq": s, "mid": m, "ts": t, "last_page_id": p, "is_start": False, "page_id": "x",
                 "event_time": dt.datetime.fromtimestamp(t / 1000, dt.UTC)} for s, m, t, p in arrived[a:b]]
        path = f"{tmp_path}/in/part-{i:02}"
        spark.createDataFrame(part, log_streams.EVENT_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + i, 1_700_000_000 + i))
    source = (spark.readStream.schema(log_streams.EVENT_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{tmp_path}/in"))
    run = run_to_end(log_streams.user_jump_stream_frame(source), "bounces")
    pages = spark.createDataFrame(rows, "seq long, mid string, ts long, last_page_id string")
    want = sorted(r["seq"] for r in visits.bounces(pages).select("seq").collect())
    assert len(run.progress) > 10 and len(want) > 50
    assert sorted(r["seq"] for r in read_output(spark, run).where(F.col("mid") != "end").collect()) == want
