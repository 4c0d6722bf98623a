"""The change-routing job and the dimension stores as streams.

Rules are re-read at the start of every micro-batch, so a rule change applies
to later records without a restart. A micro-batch writes fact topics and several
dimension stores, and then one commit record. Readers follow that record: they see
all of a micro-batch or nothing of it. A micro-batch that is repeated after a stop
replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.plans.db import open_dim_stores
from tidemark.sinks.dims import DimStore, read_markers, write_marker
from tidemark.sources.tables import read_table
from tidemark.streaming.landing import land_table, landed_stream
from tidemark.streaming.runner import run_to_end
from tidemark.session import scratch_dir


def change_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                  base: str | None = None) -> DataFrame:
    """Change records as a stream, once per seq, however late a copy or a file is."""
    landed = land_table(spark, tables_dir, "db_changes", base, max_files_per_trigger)
    return landed_stream(spark, landed, "db_changes", max_files_per_trigger).drop("arrived_at")


def route_batch(spark: SparkSession, batch: DataFrame, tables_dir: str) -> DataFrame:
    """Route one micro-batch with the rules as they are now."""
    rules = read_table(spark, tables_dir, "route_rules")
    return cdc.route_changes(cdc.parse_changes(batch), rules)


def run_routing(spark: SparkSession, tables_dir: str, base: str,
                max_files_per_trigger: int | None = None) -> None:
    """Route all new changes into topics and dimension stores under ``base``.

    With the ``base`` of an earlier run it goes on where that one ended.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        routed = route_batch(spark, batch, tables_dir).persist()
        rows = cdc.routed_rows(routed).persist()
        rows.write.mode("overwrite").parquet(f"{base}/routed/batch={batch_id}")
        (cdc.routed_messages(routed).select("topic", "value").write.mode("overwrite")
         .partitionBy("topic").text(f"{base}/topics/batch={batch_id}"))
        for table, store in open_dim_stores(spark, tables_dir, f"{base}/dims").items():
            store.update(rows.filter((F.col("sink_type") == "hbase") & (F.col("sink_table") == table)), batch_id)
        write_marker(spark, f"{base}/committed", batch_id)
        rows.unpersist()
        routed.unpersist()

    run_to_end(change_stream(spark, tables_dir, max_files_per_trigger, f"{base}/changes"), "change_routing",
               f"{base}/routing", foreach_batch=each_batch)


def _committed(spark: SparkSession, base: str) -> int:
    return max(read_markers(spark, f"{base}/committed"), default=-1)


def routed_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every routed change of the committed micro-batches."""
    rows = spark.read.schema("seq bigint, sink_type string, sink_table string, data map<string,string>, batch int")
    return rows.parquet(f"{base}/routed").filter(F.col("batch") <= _committed(spark, base)).drop("batch")


def topic_messages(spark: SparkSession, base: str) -> DataFrame:
    """``(topic, value)``: fact messages of the committed micro-batches."""
    rows = spark.read.schema("value string, batch int, topic string").text(f"{base}/topics")
    return rows.filter(F.col("batch") <= _committed(spark, base)).select("topic", "value")


def routed_dimension(spark: SparkSession, tables_dir: str, base: str, table: str) -> DataFrame:
    """A dimension table as of the last committed micro-batch."""
    return open_dim_stores(spark, tables_dir, f"{base}/dims")[table].current(_committed(spark, base))


def base_db_stream(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """The routing job as a stream; returns every routed change written. Give
    the same ``base`` again to go on after a stop."""
    base = base or scratch_dir(spark, "change-routing")
    run_routing(spark, tables_dir, base)
    return routed_changes(spark, base)


def dim_upsert_stream(spark: SparkSession, tables_dir: str, table: str = "dim_user_info",
                      base: str | None = None) -> DataFrame:
    """Keep one dimension store current from the change stream; returns the
    store's final published version. The same ``base`` resumes."""
    base = base or scratch_dir(spark, "dim-upserts")
    store = DimStore(spark, f"{base}/{table}", read_table(spark, tables_dir, table))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.update(cdc.routed_rows(route_batch(spark, batch, tables_dir)).filter(
            (F.col("sink_type") == "hbase") & (F.col("sink_table") == table)), batch_id)

    run_to_end(change_stream(spark, tables_dir, base=f"{base}/changes"), "dim_upserts", f"{base}/upserts",
               foreach_batch=each_batch)
    return store.current()
