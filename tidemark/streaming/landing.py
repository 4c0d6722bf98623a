"""Raw tables landed once per ``seq``, for streams to read.

Sources may deliver a row twice, in the same file or much later, and files may be
read in any order. A time window for de-duplication would drop rows that are merely
late. Here each micro-batch is compared with what was landed before it, among the
rows that arrived in the same span of time: copies share their arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tidemark.session import path_exists, scratch_dir
from tidemark.sources.tables import SCHEMAS, read_table_stream
from tidemark.streaming.runner import StreamRun, run_to_end


def land_table(spark: SparkSession, tables_dir: str, name: str, base: str | None = None,
               max_files_per_trigger: int | None = None) -> StreamRun:
    """Copy a raw table's new rows to ``base``, each ``seq`` once.

    Every micro-batch has a folder of its own. One that was completed is left as
    it is when Spark repeats the micro-batch after a stop; a partial one is
    written anew. So nothing is lost or repeated, whenever the run ends.
    """
    base = base or scratch_dir(spark, f"{name}-landed")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{base}/out/batch={batch_id}"
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return
        new = batch.dropDuplicates(["seq"])
        # The first micro-batch has nothing before it, so it is read only once.
        first, last = batch.agg(F.min("arrived_at"), F.max("arrived_at")).first() if batch_id else (None, None)
        if first is not None:
            before = landed_rows(spark, base, name).filter(
                (F.col("batch") < batch_id) & F.col("arrived_at").between(first, last))
            new = new.join(before.select("seq"), "seq", "left_anti")
        new.select(*SCHEMAS[name].names).write.mode("overwrite").parquet(folder)

    run = run_to_end(read_table_stream(spark, tables_dir, name, max_files_per_trigger), f"{name}_landed", base,
                     foreach_batch=each_batch)
    return run


def landed_rows(spark: SparkSession, base: str, name: str) -> DataFrame:
    """All landed rows with the number of their micro-batch, ``batch``."""
    schema = StructType([*SCHEMAS[name].fields, StructField("batch", IntegerType())])
    return spark.read.schema(schema).parquet(f"{base}/out")


def landed_stream(spark: SparkSession, landed: StreamRun, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows as a stream, in the order in which they were landed."""
    # Read file by file, as the folders of the micro-batches add nothing to the rows.
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landed.output)
