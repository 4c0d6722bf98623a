"""Staged intermediate tables.

A job whose plan branches several times over one expensive input writes that
input once to the shared work folder and reads it back, instead of letting
every branch re-read and re-parse the raw data. A staged table is also a
lineage cut: a lost executor only recomputes work after the stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import work_dir

# Lets Spark delete a query's shuffle files as soon as the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries started inside leave no shuffle files behind.

    Only for queries whose result is stored: the same plan run again would
    have to shuffle again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stage(df: DataFrame, name: str, bucket_by: tuple[str, ...] = (),
          buckets: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and return it re-read.

    With ``bucket_by`` the table is bucketed on those columns, so later
    joins, windows and aggregations keyed on them need no new shuffle.
    """
    spark = df.sparkSession
    tag = uuid.uuid4().hex[:12]
    path = f"{work_dir(spark)}/stage/{name}-{tag}"
    with shuffles_removed(spark):
        if not bucket_by:
            df.write.mode("errorifexists").parquet(path)
            staged, table = spark.read.parquet(path), None
        else:
            n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            table = f"stage_{name.replace('-', '_')}_{tag}"
            (df.write.mode("errorifexists").format("parquet").option("path", path)
             .bucketBy(n, *bucket_by).saveAsTable(table))
            staged = spark.table(table)
    staged._staged_at = path, table
    return staged


def unstage(*staged: DataFrame) -> None:
    """Remove tables that ``stage`` returned, once nothing will read them again."""
    for df in staged:
        path, table = df._staged_at
        sc = df.sparkSession.sparkContext
        if table:
            df.sparkSession.sql(f"DROP TABLE IF EXISTS {table}")
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
