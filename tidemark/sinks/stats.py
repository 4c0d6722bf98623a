"""Statistics tables: rows appended in declared column order, partitioned by
the window's day so day queries prune partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_stats(df: DataFrame, path: str, columns: tuple[str, ...], mode: str = "append",
                partition_by: str | None = "dt") -> None:
    """Write ``columns`` of ``df`` in that order; fields used only while
    accumulating (such as order-id sets) are left out by the column list.

    In mode ``overwrite`` a partitioned table keeps the days that ``df`` has no
    rows for, so days can be added one by one and a repeated day is stored once.
    """
    out = df.select(*columns)
    if partition_by:
        out = out.withColumn(partition_by, F.substring("stt", 1, 10))
        (out.write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_by).parquet(path))
    else:
        out.write.mode(mode).parquet(path)
