"""Starting streaming queries with checkpoints, and reading what they wrote."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import scratch_dir


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Partitions of keyed state per core, at most. Every micro-batch opens and commits
# each of them, however few rows it has.
STATE_PARTITIONS_PER_CORE = 4


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started inside deal their state to no more partitions than the
    cores can use. A stream's checkpoint keeps the number it began with."""
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    most = STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(before), most))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


@dataclass
class StreamRun:
    """Where a streaming query wrote, and its progress reports."""
    name: str
    output: str
    checkpoint: str
    progress: list = field(default_factory=list)


def start_stream(df: DataFrame, name: str, base: str | None = None,
                 output_mode: str = "append",
                 foreach_batch: Callable[[DataFrame, int], None] | None = None,
                 available_now: bool = True, file_format: str = "parquet"):
    """Start ``df`` writing files (or calling ``foreach_batch``) with a
    checkpoint under ``base``. Returns (query, run). Restarting with the same
    ``base`` resumes from the checkpoint."""
    spark = df.sparkSession
    base = base or scratch_dir(spark, name)
    run = StreamRun(name, f"{base}/out", f"{base}/checkpoint")
    writer = (df.writeStream.queryName(f"{name}_{base.rsplit('-', 1)[-1]}")
              .option("checkpointLocation", run.checkpoint).outputMode(output_mode))
    if available_now:
        writer = writer.trigger(availableNow=True)
    if foreach_batch is not None:
        return writer.foreachBatch(foreach_batch).start(), run
    with state_partitions(spark):
        return writer.format(file_format).option("path", run.output).start(), run


def run_to_end(df: DataFrame, name: str, base: str | None = None, **kwargs) -> StreamRun:
    """Process everything available, then stop."""
    query, run = start_stream(df, name, base, **kwargs)
    query.awaitTermination()
    run.progress = [p for p in query.recentProgress]
    return run


def read_output(spark: SparkSession, run: StreamRun, schema=None) -> DataFrame:
    """The rows a Parquet-sink stream wrote (only committed batches)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(run.output)
