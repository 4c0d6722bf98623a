"""Dimension tables: typed reads, lookups that attach attributes to facts,
and last-write-wins upserts of routed changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(16,2)"


def typed_sku(dim_sku: DataFrame) -> DataFrame:
    """The item dimension with numeric keys and price; text as stored.
    A value that does not convert, empty text included, becomes null."""
    return dim_sku.select(
        F.expr("try_cast(id as bigint)").alias("id"),
        F.expr("try_cast(spu_id as bigint)").alias("spu_id"),
        F.expr("try_cast(tm_id as bigint)").alias("tm_id"),
        F.expr("try_cast(category3_id as bigint)").alias("category3_id"),
        F.expr(f"try_cast(price as {MONEY})").alias("price"),
        "sku_name", "create_time",
    )


def _key_text(key: Column) -> Column:
    """A numeric fact key written as a decimal number, the way dimension ids
    are stored."""
    return key.cast("string")


def lookup(facts: DataFrame, dim: DataFrame, key: str, columns: dict[str, str],
           hit_flag: str | None = None) -> DataFrame:
    """Left-join ``facts`` to ``dim`` where ``dim.id`` equals ``facts[key]``
    written as a number. ``columns`` maps output name to dimension column.
    A miss leaves the attributes null. Spark picks the join by the
    dimension's size in bytes.
    """
    picked = dim.select(F.col("id").alias("_dim_id"),
                        *[F.col(src).alias(out) for out, src in columns.items()])
    if hit_flag:
        picked = picked.withColumn(hit_flag, F.lit(True))
    facts = facts.drop(*[c for c in columns if c in facts.columns])
    joined = facts.join(picked, _key_text(F.col(key)) == F.col("_dim_id"), "left")
    return joined.drop("_dim_id")


def user_age(birthday: Column, as_of: str) -> Column:
    """Whole 365-day periods from a valid ``yyyy-MM-dd`` birthday to ``as_of``."""
    born = F.try_to_date(birthday, "yyyy-MM-dd")
    return F.floor(F.datediff(F.lit(as_of).cast("date"), born) / 365).cast("int")


def user_lookup(facts: DataFrame, dim_user: DataFrame, as_of: str) -> DataFrame:
    """Attach ``user_gender`` and ``user_age`` by ``user_id``."""
    users = dim_user.select("id", F.col("gender").alias("user_gender"),
                            user_age(F.col("birthday"), as_of).alias("user_age"))
    return lookup(facts, users, "user_id", {"user_gender": "user_gender", "user_age": "user_age"})


def province_lookup(facts: DataFrame, dim_province: DataFrame) -> DataFrame:
    """Attach the province's name and codes by ``province_id``."""
    return lookup(facts, dim_province, "province_id", {
        "province_name": "name", "province_area_code": "area_code",
        "province_iso_code": "iso_code", "province_3166_2_code": "iso_3166_2"})


def catalogue_lookup(facts: DataFrame, dims: dict[str, DataFrame],
                     with_price: bool = False) -> DataFrame:
    """Attach item, product, brand and category attributes by ``sku_id``.

    The item lookup comes first because it supplies the other keys. On an
    item hit its ``sku_name`` replaces the fact's.
    """
    sku = typed_sku(dims["dim_sku_info"]).withColumn("id", F.col("id").cast("string"))
    columns = {"_sku_name": "sku_name", "spu_id": "spu_id", "tm_id": "tm_id",
               "category3_id": "category3_id"}
    if with_price:
        columns["sku_price"] = "price"
    out = lookup(facts, sku, "sku_id", columns, hit_flag="_sku_hit")
    name = F.col("_sku_name") if "sku_name" not in out.columns else (
        F.when(F.col("_sku_hit"), F.col("_sku_name")).otherwise(F.col("sku_name")))
    out = out.withColumn("sku_name", name).drop("_sku_name", "_sku_hit")
    out = lookup(out, dims["dim_spu_info"], "spu_id", {"spu_name": "spu_name"})
    out = lookup(out, dims["dim_base_trademark"], "tm_id", {"tm_name": "tm_name"})
    return lookup(out, dims["dim_base_category3"], "category3_id", {"category3_name": "name"})


def dim_upsert(current: DataFrame, images: DataFrame, columns: tuple[str, ...],
               pk: str = "id") -> DataFrame:
    """Apply routed images to a dimension store, last write wins per key and
    column.

    ``images`` has ``seq`` and ``data`` (map of column to text). A key present
    in an image sets its column, a JSON null clears it, an absent key keeps
    the stored value; an unknown key adds a row. Applying the same images
    again changes nothing.
    """
    cells = (images.select("seq", F.col("data").getItem(pk).alias("_pk"),
                           F.explode("data").alias("_col", "_val"))
             .filter(F.col("_pk").isNotNull() & F.col("_col").isin(*columns)))
    latest = (cells.groupBy("_pk", "_col")
              .agg(F.max_by(F.struct(F.col("_val").alias("v")), F.col("seq")).alias("_cell")))
    wide = latest.groupBy("_pk").pivot("_col", list(columns)).agg(F.first("_cell"))
    merged = current.alias("cur").join(wide.alias("upd"),
                                       F.col(f"cur.{pk}") == F.col("upd._pk"), "full_outer")

    def value(c: str) -> Column:
        base = F.col(f"upd._pk") if c == pk else F.col(f"cur.{c}")
        if c == pk:
            return F.coalesce(F.col(f"cur.{pk}"), base).alias(c)
        cell = F.col(f"upd.`{c}`")
        return F.when(cell.isNotNull(), cell.getField("v")).otherwise(base).alias(c)

    return merged.select(*[value(c) for c in columns])
