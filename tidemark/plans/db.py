"""Change-record jobs: capture, normalise, route, and keep dimension tables
current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.operators.dims import dim_upsert as upsert
from tidemark.session import path_exists, scratch_dir
from tidemark.sinks.dims import DimStore
from tidemark.sinks.staging import stage
from tidemark.sources.tables import DIM_COLUMNS, read_table, table_path


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed change records, once per seq."""
    raw = read_table(spark, tables_dir, "db_changes").dropDuplicates(["seq"])
    return cdc.parse_changes(raw)


def table_changes(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Parsed change records of one table, copies included. Other tables'
    records are dropped before any parse or shuffle."""
    name = F.split_part(F.col("topic"), F.lit("."), F.lit(3))
    return cdc.parse_changes(read_table(spark, tables_dir, "db_changes").filter(name == table))


def rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "route_rules")


def normalize_cdc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed change as database, table, type and text images."""
    out = cdc.normalize_changes(changes(spark, tables_dir))
    return out.select("seq", "database", "table_name", "type", "before", "after")


def ods_capture_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop database's changes, snapshot included, normalised for the raw
    change topic."""
    shop = changes(spark, tables_dir).filter(F.col("database") == cdc.SHOP_DATABASE)
    out = cdc.normalize_changes(shop)
    return out.select("seq", "database", "table_name", "type", "before", "after", "ts_ms")


def change_feed(spark: SparkSession, tables_dir: str, database: str,
                tables: tuple[str, ...], start: str = "initial") -> DataFrame:
    """Changes of chosen tables of one database. ``start="initial"`` includes
    the snapshot reads; ``"latest"`` only changes made after it."""
    out = changes(spark, tables_dir).filter(
        (F.col("database") == database) & F.col("table_name").isin(*tables))
    if start == "latest":
        out = out.filter(~F.lower(F.col("op")).eqNullSafe("r"))
    elif start != "initial":
        raise ValueError(f"start must be 'initial' or 'latest', got {start!r}")
    return out.select("seq", "table_name", "type", "value")


def change_feed_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current changes (no snapshot) of the order, line and payment tables."""
    return change_feed(spark, tables_dir, "shop",
                       ("order_info", "order_detail", "payment_info"), start="latest")


def drop_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed changes other than deletes."""
    return cdc.drop_deletes(changes(spark, tables_dir)).select("seq", "table_name", "type")


def current_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The routing rules in force."""
    return cdc.current_rules(rules(spark, tables_dir)).select(
        "source_table", "operate_type", "sink_type", "sink_table", "sink_columns",
        "sink_pk", "sink_extend")


def _routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.route_changes(changes(spark, tables_dir), rules(spark, tables_dir))


def base_db_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every routed change with its sink and routed image."""
    return cdc.routed_rows(_routed(spark, tables_dir))


def write_routed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed fact images as JSON messages with their topic."""
    return cdc.routed_messages(_routed(spark, tables_dir))


def dim_table_specs(rules_df: DataFrame) -> DataFrame:
    """One row per dimension table named by a current ``hbase`` rule, defined
    by the earliest such rule: name, columns, key and creation suffix."""
    live = cdc.current_rules(rules_df).filter(F.col("sink_type") == "hbase")
    first = live.groupBy("sink_table").agg(F.min_by(F.struct("*"), "rule_seq").alias("r"))
    pk = F.when(F.coalesce(F.col("r.sink_pk"), F.lit("")) == "", F.lit("id")).otherwise(
        F.col("r.sink_pk"))
    return first.select(F.col("sink_table").alias("table_name"),
                        F.split(F.col("r.sink_columns"), ",").alias("columns"),
                        pk.alias("pk"),
                        F.coalesce(F.col("r.sink_extend"), F.lit("")).alias("extend"))


def ensure_dim_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension tables the current rules call for."""
    return dim_table_specs(rules(spark, tables_dir))


def dim_upsert(spark: SparkSession, tables_dir: str, table: str = "dim_user_info") -> DataFrame:
    """A dimension store after applying the routed changes addressed to it."""
    routed = cdc.routed_rows(_routed(spark, tables_dir)).filter(
        (F.col("sink_type") == "hbase") & (F.col("sink_table") == table))
    current = read_table(spark, tables_dir, table)
    return upsert(current, routed, DIM_COLUMNS[table])


def shop_tables_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shop's source tables as they stand at the end of the change feed."""
    feed = cdc.parse_changes(read_table(spark, tables_dir, "db_changes"))
    return cdc.current_rows(feed.filter(F.col("database") == cdc.SHOP_DATABASE))


def _given_dim(spark: SparkSession, tables_dir: str, table: str, columns: list[str]) -> DataFrame:
    """The dimension table as delivered, or an empty one, with all ``columns``."""
    if path_exists(spark, table_path(tables_dir, table)):
        given = (read_table(spark, tables_dir, table) if table in DIM_COLUMNS
                 else spark.read.parquet(table_path(tables_dir, table)))
    else:
        given = spark.createDataFrame([], "id string")
    extra = [c for c in columns if c not in given.columns]
    return given.select("*", *[F.lit(None).cast("string").alias(c) for c in extra])


def open_dim_stores(spark: SparkSession, tables_dir: str, root: str) -> dict[str, DimStore]:
    """The stores under ``root`` that the current rules name, each starting with
    the table as delivered and the columns that any rule sends to it."""
    columns: dict[str, list[str]] = {}
    live = cdc.current_rules(rules(spark, tables_dir)).filter(F.col("sink_type") == "hbase")
    for rule in live.select("sink_table", "sink_columns").orderBy("rule_seq").collect():
        known = columns.setdefault(rule.sink_table, ["id"])
        known += [c for c in (rule.sink_columns or "").split(",") if c and c not in known]
    return {table: DimStore(spark, f"{root}/{table}", _given_dim(spark, tables_dir, table, wanted))
            for table, wanted in columns.items()}


def update_dim_stores(spark: SparkSession, tables_dir: str, root: str) -> dict[str, DataFrame]:
    """Bring every dimension store named by the current rules up to date and
    return them by name.

    Each store is a versioned table under ``root``; its version is the last
    change it holds. Only later changes are applied, so a repeated run changes
    nothing and a stopped one is taken up where it ended. The loop is over the
    rules' few tables.
    """
    routed = stage(cdc.routed_rows(_routed(spark, tables_dir).filter(F.col("sink_type") == "hbase")), "dim-changes")
    last = routed.agg(F.max("seq")).first()[0]
    stores = {}
    for table, store in open_dim_stores(spark, tables_dir, root).items():
        done = max(store.published(), default=-2)
        if done == -2 or (last is not None and last > done):
            store.update(routed.filter((F.col("sink_table") == table) & (F.col("seq") > done)),
                         -1 if last is None else last)
        stores[table] = store.current()
    return stores


def dim_stores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dimension store after the change feed, one row per store and id
    with the columns that have a value."""
    out = spark.createDataFrame([], "dim_table string, id string, data map<string,string>")
    for name, store in update_dim_stores(spark, tables_dir, scratch_dir(spark, "dim-stores")).items():
        cells = [x for c in store.columns if c != "id" for x in (F.lit(c), F.col(f"`{c}`"))]
        data = F.map_filter(F.create_map(*cells), lambda _, v: v.isNotNull())
        out = out.unionByName(store.select(F.lit(name).alias("dim_table"), "id", data.alias("data")))
    return out
