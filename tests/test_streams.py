"""Streaming forms of the jobs give the batch jobs' rows, and the page topic
messages parse back to the original events with only the flag changed."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import db, logs
from tidemark.streaming import db as db_streams
from tidemark.streaming import logs as log_streams


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_log_stream_equals_batch(spark):
    tables_dir = data_dir("sf0.001")
    assert same(log_streams.base_log_stream(spark, tables_dir),
                logs.app_log_to_dwd(spark, tables_dir))


def test_routing_stream_equals_batch(spark):
    tables_dir = data_dir("sf0.001")
    as_text = F.to_json("data")
    assert same(db_streams.base_db_stream(spark, tables_dir).withColumn("data", as_text),
                db.base_db_job(spark, tables_dir).withColumn("data", as_text))


def test_page_topic_messages_round_trip(spark):
    tables_dir = data_dir("sf0.01")
    lines = (pd.read_parquet(f"{tables_dir}/app_log.parquet")
             .drop_duplicates("seq").set_index("seq")["line"])
    flags = {r.seq: r.is_new for r in logs.split_page_logs(spark, tables_dir).collect()}
    messages = logs.write_page_topic(spark, tables_dir).collect()
    assert len(messages) == len(flags)
    for m in messages:
        want = json.loads(lines[m.seq])
        want["common"]["is_new"] = flags[m.seq]
        assert json.loads(m.value) == want
