"""Raw input tables, always read with an explicit schema.

A table lives at ``<tables_dir>/<name>.parquet``, either one file or a folder
of part files. Batch jobs read it whole; streaming jobs read the same path as
a file stream, so a backfill and a live run share one plan.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampType)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


APP_LOG = StructType([
    StructField("seq", LongType()),
    StructField("line", StringType()),
    StructField("arrived_at", TimestampType()),
])

DB_CHANGES = StructType([
    StructField("seq", LongType()),
    StructField("topic", StringType()),
    StructField("value", StringType()),
    StructField("arrived_at", TimestampType()),
])

ROUTE_RULES = StructType([
    StructField("rule_seq", LongType()),
    *_strings("op", "source_table", "operate_type", "sink_type", "sink_table",
              "sink_columns", "sink_pk", "sink_extend"),
])

# Dimension stores keep every column as text.
DIM_COLUMNS = {
    "dim_user_info": ("id", "login_name", "nick_name", "name", "phone_num", "email",
                      "user_level", "birthday", "gender", "create_time", "operate_time"),
    "dim_sku_info": ("id", "spu_id", "price", "sku_name", "sku_desc", "weight", "tm_id",
                     "category3_id", "create_time"),
    "dim_spu_info": ("id", "spu_name", "description", "category3_id", "tm_id"),
    "dim_base_trademark": ("id", "tm_name", "logo_url"),
    "dim_base_category3": ("id", "name", "category2_id"),
    "dim_base_province": ("id", "name", "region_id", "area_code", "iso_code", "iso_3166_2"),
}

SCHEMAS: dict[str, StructType] = {
    "app_log": APP_LOG,
    "db_changes": DB_CHANGES,
    "route_rules": ROUTE_RULES,
    **{name: StructType(_strings(*cols)) for name, cols in DIM_COLUMNS.items()},
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows are parsed (JSON text), so a scan with fewer tasks than
# cores is worth spreading before the parse.
PARSED_TABLES = ("app_log", "db_changes")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    A large table arrives in many files and splits, and its scan already
    runs on every core. A table small enough to come as a single split would
    parse in one task, so it is spread round-robin over the cluster's cores
    first; that costs a shuffle only when the input is smaller than one split
    per core.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    if name in PARSED_TABLES:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def _is_local_file(path: str) -> bool:
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        return False
    return os.path.isfile(parsed.path if parsed.scheme else path)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream with its declared schema.

    A single-file table is streamed from its folder with a file-name filter,
    because a file stream source needs a folder.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_local_file(path):
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
