"""Streams read, parse and partition no more than their job needs."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from tidemark.functions.logline import may_claim_new
from tidemark.session import scratch_dir
from tidemark.streaming import logs
from tidemark.streaming.landing import land_table


def _line(is_new: str) -> str:
    # A made-up log message.
    return '{"common": {"mid": "m1", "is_new": %s}, "page": {"page_id": "home"}, "ts": 1772500000000}' % is_new


def _log(spark, lines: list[str]) -> str:
    folder = scratch_dir(spark, "few-messages")
    at = datetime.datetime(2026, 3, 3, 1, 0, 0)
    (spark.createDataFrame([(i, line, at) for i, line in enumerate(lines)], "seq long, line string, arrived_at timestamp")
     .write.parquet(f"{folder}/app_log.parquet"))
    return folder


def test_first_micro_batch_is_read_once(spark):
    run = land_table(spark, _log(spark, [_line('"0"')] * 7), "app_log")
    assert sum(p["numInputRows"] for p in run.progress) == 7


def test_no_claim_is_missed_before_the_parse(spark):
    claims = [_line(v) for v in ('"1"', "1", '"\\u0031"')] + [_line('"1"').replace("is_new", "is\\u005fnew"),
                                                            _line('"1"').replace(": ", " :\t")]
    assert all(str(json.loads(c)["common"]["is_new"]) == "1" for c in claims)
    others = [_line(v) for v in ('"0"', "null", '""')]
    lines = spark.createDataFrame([(c,) for c in claims + others], "line string")
    assert [r[0] for r in lines.select(may_claim_new(F.col("line"))).collect()] == [True] * 5 + [False] * 3
    run = logs.run_clean_events(spark, _log(spark, claims + others))
    kept = {r["seq"]: r["is_new"] for r in spark.read.parquet(run.output).collect()}
    assert kept == {0: "1", 1: "0", 2: "0", 3: "0", 4: "0", 5: "0", 6: None, 7: ""}


def test_state_is_dealt_by_cores(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        run = logs.run_clean_events(spark, _log(spark, [_line('"1"')]))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "300"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    dealt = {o["numShufflePartitions"] for p in run.progress for o in p["stateOperators"]}
    assert dealt == {4 * spark.sparkContext.defaultParallelism}
