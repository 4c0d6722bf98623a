"""Late-row accounting for the streaming jobs.

Every stateful operator reports, per micro-batch, how many input rows it
dropped for arriving behind the watermark (after their window or join range
closed). This job runs the streaming jobs over the tables and sums those
reports per job and operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.operators import provinces
from tidemark.streaming import logs as log_streams
from tidemark.streaming import orders as order_streams
from tidemark.streaming.runner import StreamRun, run_to_end

DROPS_SCHEMA = StructType([
    StructField("job", StringType()), StructField("operator", StringType()),
    StructField("batches", LongType()), StructField("rows_in", LongType()),
    StructField("rows_dropped", LongType()),
])


def drop_counts(run: StreamRun) -> list[tuple]:
    """(job, operator, batches, input rows, rows dropped) from a run's progress."""
    totals: dict[str, list[int]] = {}
    rows_in = sum(int(p.get("numInputRows", 0) or 0) for p in run.progress)
    for p in run.progress:
        for i, op in enumerate(p.get("stateOperators", []) or []):
            name = f"{i}:{op.get('operatorName', 'state')}"
            t = totals.setdefault(name, [0, 0])
            t[0] += 1
            t[1] += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return [(run.name, op, b, rows_in, d) for op, (b, d) in sorted(totals.items())]


def late_row_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows dropped behind the watermark, per streaming job and operator."""
    events = log_streams.run_clean_events(spark, tables_dir)
    pages = log_streams.page_stream
    uv = run_to_end(log_streams.unique_visit_stream_frame(pages(spark, events)), "unique_visits")
    uj = run_to_end(log_streams.user_jump_stream_frame(pages(spark, events)), "bounces")
    wide = order_streams.run_order_wide(spark, tables_dir)
    rows = (spark.readStream.schema(spark.read.parquet(wide.output).schema)
            .parquet(wide.output))
    rows = provinces.with_rowtime(rows).withWatermark("rowtime", order_streams.PROVINCE_DELAY)
    rows.createOrReplaceTempView("dwm_order_wide_drops")
    prov = run_to_end(provinces.province_stats(spark, "dwm_order_wide_drops"), "province_stats")
    found = [r for run in (events, uv, uj, wide, prov) for r in drop_counts(run)]
    return spark.createDataFrame(found, DROPS_SCHEMA).orderBy(F.col("job"), F.col("operator"))
