"""Command-line entry points: run one batch job over a table folder and write
its outputs.

    python -m tidemark.jobs log --tables /data/shop --out /data/warehouse

Every output folder is written in overwrite mode, so re-running a job after a
stop replaces partial output instead of repeating rows. Streaming jobs (names
ending in ``-stream``) add to their output instead: they read what is new since
their last run. ``all`` runs the batch jobs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc, logs, visits
from tidemark.plans import days as day_plans
from tidemark.plans import db as db_plans
from tidemark.plans import logs as log_plans
from tidemark.plans import orders as order_plans
from tidemark.session import build_session
from tidemark.sinks.dims import ensure_dim_tables
from tidemark.sinks.staging import stage
from tidemark.streaming import db as db_streams
from tidemark.streaming import logs as log_streams


def write_topic(df: DataFrame, path: str) -> None:
    """One JSON message per line in a topic folder."""
    df.select(F.col("value")).write.mode("overwrite").text(path)


def run_log_job(spark: SparkSession, tables: str, out: str) -> None:
    """Quarantine, start, page and display topics from the app log."""
    raw = log_plans._raw(spark, tables)
    logs.log_quarantine(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    events = stage(logs.dedupe_events(logs.parse_logs(raw)), "events", ("mid", "slice"))
    events = logs.repair_is_new(events)
    starts, pages = logs.split_logs(events)
    write_topic(logs.event_messages(starts), f"{out}/dwd_start_log")
    write_topic(logs.event_messages(pages), f"{out}/dwd_page_log")
    write_topic(logs.display_messages(logs.explode_displays(pages)), f"{out}/dwd_display_log")


def run_visit_jobs(spark: SparkSession, tables: str, out: str) -> None:
    """First visits and bounces, as whole events."""
    _, pages = logs.split_logs(log_plans._events(spark, tables))
    pages = stage(pages.drop("displays"), "pages", ("mid", "slice"))
    carry = visits.VISIT_COLUMNS + ("line", "claim_dropped")
    first = visits.unique_visits(pages, carry=carry)
    bounced = visits.bounces(pages)
    write_topic(logs.event_messages(first), f"{out}/dwm_unique_visit")
    write_topic(logs.event_messages(bounced), f"{out}/dwm_user_jump_detail")


def run_db_job(spark: SparkSession, tables: str, out: str) -> None:
    """The raw change topic, routed fact topics (one folder per topic) and every
    dimension store."""
    captured = db_plans.ods_capture_changes(spark, tables)
    write_topic(captured.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value")),
                f"{out}/ods_base_db")
    routed = db_plans._routed(spark, tables)
    (cdc.routed_messages(routed).select("topic", "value").write.mode("overwrite")
     .partitionBy("topic").text(f"{out}/topics"))
    ensure_dim_tables(spark, db_plans.dim_table_specs(db_plans.rules(spark, tables)),
                      location=f"{out}/dims")
    db_plans.update_dim_stores(spark, tables, f"{out}/dims_current")


def run_order_jobs(spark: SparkSession, tables: str, out: str) -> None:
    """Order-wide and payment-wide topics."""
    wide = order_plans.staged_order_wide(spark, tables)
    write_topic(wide.select(F.to_json(F.struct(*order_plans.orders.ORDER_WIDE_COLUMNS))
                            .alias("value")), f"{out}/dwm_order_wide")
    pay = order_plans.payment_wide_frame(spark, tables, wide)
    write_topic(pay.select(F.to_json(F.struct(*order_plans.orders.PAYMENT_WIDE_COLUMNS))
                           .alias("value")), f"{out}/dwm_payment_wide")


def run_stats_jobs(spark: SparkSession, tables: str, out: str) -> None:
    """Visitor, product and province statistics by day, and each day's totals."""
    stats = {name: job(spark, tables) for name, job in day_plans.STATS.items()}
    totals = day_plans.day_totals(day_plans.add_days(stats, out))
    totals.write.mode("overwrite").parquet(f"{out}/day_totals")


def run_log_streams(spark: SparkSession, tables: str, out: str) -> None:
    """The log topics and first visits as streams that go on where they ended."""
    runs = log_streams.run_log_topics(spark, tables, f"{out}/streams")
    log_streams.run_unique_visits(spark, runs["events"], f"{out}/streams")


def run_db_stream(spark: SparkSession, tables: str, out: str) -> None:
    """Fact topics and dimension stores as a stream that goes on where it ended."""
    db_streams.run_routing(spark, tables, f"{out}/routing")


STREAM_JOBS = {"log-stream": run_log_streams, "db-stream": run_db_stream}
JOBS = {"log": run_log_job, "visits": run_visit_jobs, "db": run_db_job,
        "orders": run_order_jobs, "stats": run_stats_jobs}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark.jobs", description=__doc__)
    parser.add_argument("job", choices=[*sorted(JOBS), *STREAM_JOBS, "all"])
    parser.add_argument("--tables", required=True, help="folder of raw tables")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for name in (sorted(JOBS) if args.job == "all" else [args.job]):
        (JOBS | STREAM_JOBS)[name](spark, args.tables, args.out)


if __name__ == "__main__":
    main()
