"""Change records: normalise, filter, current routing rules, routing, and
typed facts bound from insert images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.clock import SHOP_OFFSET, text_to_millis
from tidemark.functions.images import after_json, image_texts

SHOP_DATABASE = "shop"
ROUTED_SINK_TYPES = ("kafka", "hbase")


def change_type(op: Column) -> Column:
    """Operation name: ``c`` and ``r`` (snapshot read) are inserts, ``u``
    updates, ``d`` deletes; anything else is kept lower-cased."""
    low = F.lower(op)
    return (F.when(low.isin("c", "r"), F.lit("insert"))
            .when(low == "u", F.lit("update"))
            .when(low == "d", F.lit("delete"))
            .otherwise(low))


def parse_changes(raw: DataFrame) -> DataFrame:
    """Change rows whose value is JSON, with database, table, op, type and
    the record's ``ts_ms``. Copies of a row are not removed.

    The value is parsed once, by a generator, so later filters on the parsed
    fields do not repeat the parse.
    """
    parsed = raw.select("seq", "topic", "value",
                        F.explode(F.array(F.try_parse_json("value"))).alias("_v"))
    v = F.col("_v")
    op = F.try_variant_get(v, "$.op", "string")
    return parsed.filter(v.isNotNull()).select(
        "seq", "topic", "value", "_v",
        F.split_part(F.col("topic"), F.lit("."), F.lit(2)).alias("database"),
        F.split_part(F.col("topic"), F.lit("."), F.lit(3)).alias("table_name"),
        op.alias("op"),
        change_type(op).alias("type"),
        F.try_variant_get(v, "$.ts_ms", "bigint").alias("ts_ms"),
    )


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Add ``before`` and ``after`` as text maps (numbers as written)."""
    images = image_texts(F.col("value"))
    return changes.withColumn("_img", images).select(
        *[c for c in changes.columns if c != "_v"],
        F.col("_img.before").alias("before"), F.col("_img.after").alias("after"))


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Remove deletes; a change of unknown type passes."""
    return changes.filter(~F.col("type").eqNullSafe("delete"))


def current_rules(rules: DataFrame) -> DataFrame:
    """The latest rule row per (source_table, operate_type), unless that row
    is a deletion. The rule table is configuration-sized."""
    w = Window.partitionBy("source_table", "operate_type").orderBy(F.col("rule_seq").desc())
    return (rules.withColumn("_rank", F.row_number().over(w))
            .filter((F.col("_rank") == 1) & ~F.col("op").eqNullSafe("d"))
            .drop("_rank"))


def route_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Match non-delete changes of the shop database to the current rules by
    (table, type); keep sink types kafka and hbase.

    Adds the rule's sink columns.
    """
    live = current_rules(rules).filter(F.col("sink_type").isin(*ROUTED_SINK_TYPES))
    live = live.select("source_table", "operate_type", "sink_type", "sink_table",
                       "sink_columns", "sink_pk", "rule_seq")
    candidates = drop_deletes(changes).filter(F.col("database") == SHOP_DATABASE)
    return candidates.join(
        live,
        (F.col("table_name") == F.col("source_table")) & (F.col("type") == F.col("operate_type")),
        "inner")


def routed_image(routed: DataFrame) -> Column:
    """The ``after`` text map restricted to the rule's sink columns, split on
    commas literally (no trimming, case-sensitive)."""
    cols = F.split(F.col("sink_columns"), ",")
    return F.map_filter(image_texts(F.col("value")).getField("after"),
                        lambda k, _: F.array_contains(cols, k))


def routed_rows(routed: DataFrame) -> DataFrame:
    """(seq, sink_type, sink_table, data) for each routed change.

    The image comes from a generator, so filters on it are not pushed below the
    routing, where they would read the images of all changes once more.
    """
    return routed.select("seq", "sink_type", "sink_table",
                         F.explode(F.array(routed_image(routed))).alias("data"))


def routed_messages(routed: DataFrame) -> DataFrame:
    """(seq, topic, value): fact images as JSON for the topic each rule names."""
    facts = routed.filter(F.col("sink_type") == "kafka")
    return facts.select("seq", F.col("sink_table").alias("topic"),
                        after_json(F.col("value"), F.col("sink_columns")).alias("value"))


def inserted_rows(changes: DataFrame, table: str, fields: dict[str, str],
                  database: str = SHOP_DATABASE) -> DataFrame:
    """Typed ``after`` images of inserts (op c or r) of one table.

    ``fields`` maps field name to Spark type; values that do not convert are
    null. An id inserted more than once keeps its earliest (smallest seq)
    insert.
    """
    v = F.col("_v")
    rows = (changes
            .filter((F.col("database") == database) & (F.col("table_name") == table)
                    & (F.col("type") == "insert"))
            .select("seq", *[F.try_variant_get(v, f"$.after.{name}", type_).alias(name)
                             for name, type_ in fields.items()])
            .filter(F.col("id").isNotNull()))
    first = Window.partitionBy("id").orderBy("seq")
    return (rows.withColumn("_rank", F.row_number().over(first))
            .filter(F.col("_rank") == 1).drop("_rank"))


def current_rows(changes: DataFrame) -> DataFrame:
    """Source rows as they stand after all inserts, updates and deletes:
    ``(table_name, id, data)``, one row per table and id that is left.

    Changes apply by the record's ``source.ts_ms`` (missing first), then by
    ``seq``. An insert sets the whole row, an update its own fields, a delete
    removes the row. Changes without a whole-number id are left out; copies of
    a change alter nothing.

    Only the latest value of each field can survive, and only if no later
    insert or delete reset the row. Both are maxima, so a row that changes very
    often is combined before the shuffle.
    """
    at = F.struct(F.try_variant_get("_v", "$.source.ts_ms", "bigint").alias("ts"), "seq")
    timed = normalize_changes(changes.filter(F.col("type").isin("insert", "update", "delete"))
                              .withColumn("_at", at))
    deleted = F.col("type") == "delete"
    key = F.when(deleted, F.col("before")["id"]).otherwise(F.col("after")["id"])
    fields = F.when(deleted, F.array().cast("array<struct<key:string,value:string>>")).otherwise(F.map_entries("after"))
    # A nameless field marks a reset of the whole row.
    reset = F.when(F.col("type") != "update", F.expr("array(named_struct('key', string(null), 'value', string(null)))"))
    cells = (timed.filter(key.rlike("^-?[0-9]+$"))
             .select("table_name", key.try_cast("bigint").alias("id"), "_at",
                     F.explode(F.concat(fields, F.coalesce(reset, F.array()))).alias("f"))
             .filter(F.col("id").isNotNull()))
    latest = (cells.groupBy("table_name", "id", F.col("f.key").alias("key"))
              .agg(F.max(F.struct("_at", F.col("f.value").alias("value"))).alias("cell")))
    rows = latest.groupBy("table_name", "id").agg(
        F.max(F.when(F.col("key").isNull(), F.col("cell._at"))).alias("_reset"),
        F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "cell"))).alias("_cells"))
    kept = F.filter("_cells", lambda c: F.col("_reset").isNull() | (c["cell"]["_at"] >= F.col("_reset")))
    return (rows.withColumn("_kept", kept).filter(F.size("_kept") > 0)
            .select("table_name", "id", F.map_from_entries(F.transform(
                "_kept", lambda c: F.struct(c["key"], c["cell"]["value"]))).alias("data")))


MONEY = "decimal(16,2)"

ORDER_FIELDS = {
    "id": "bigint", "province_id": "bigint", "user_id": "bigint", "order_status": "string",
    "total_amount": MONEY, "activity_reduce_amount": MONEY, "coupon_reduce_amount": MONEY,
    "original_total_amount": MONEY, "feight_fee": MONEY, "expire_time": "string",
    "create_time": "string", "operate_time": "string",
}
ORDER_DETAIL_FIELDS = {
    "id": "bigint", "order_id": "bigint", "sku_id": "bigint", "sku_name": "string",
    "order_price": MONEY, "sku_num": "bigint", "split_total_amount": MONEY,
    "split_activity_amount": MONEY, "split_coupon_amount": MONEY, "create_time": "string",
}
PAYMENT_FIELDS = {
    "id": "bigint", "order_id": "bigint", "user_id": "bigint", "total_amount": MONEY,
    "subject": "string", "payment_type": "string", "create_time": "string",
    "callback_time": "string",
}
FAVOR_FIELDS = {"id": "bigint", "sku_id": "bigint", "create_time": "string"}
CART_FIELDS = {"id": "bigint", "sku_id": "bigint", "create_time": "string"}
REFUND_FIELDS = {"id": "bigint", "sku_id": "bigint", "order_id": "bigint",
                 "refund_amount": MONEY, "create_time": "string"}
COMMENT_FIELDS = {"id": "bigint", "sku_id": "bigint", "appraise": "string",
                  "create_time": "string"}


def with_create_ts(rows: DataFrame, offset: str = SHOP_OFFSET) -> DataFrame:
    """Add ``create_ts``: ``create_time`` on the shop clock in epoch ms."""
    return rows.withColumn("create_ts", text_to_millis(F.col("create_time"), offset))
