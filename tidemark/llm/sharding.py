"""Shard assignment by jump consistent hashing (Lamping and Veach, 2014).

A key's shard depends only on the key and on the number of shards. Growing
from n to n + 1 shards moves about one key in n + 1, each into the new shard,
and no table of ring positions has to be kept.

Everything here is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Multiplier of the 64-bit linear congruential generator that the published
# algorithm draws its jumps from.
LCG_MULTIPLIER = "2862933555777941757"
TWO_64 = "18446744073709551616"


def jump(key: Column, shards: int) -> Column:
    """Struct ``(shard, next)`` for a 64-bit integer key.

    ``next`` is the following jump's target: the key stays in ``shard`` until
    there are more than ``next`` shards, and then moves to shard ``next``.
    The generator's state is an unsigned 64-bit number held as a decimal,
    which keeps its wrap-around exact under ANSI arithmetic.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    as_state = "decimal(20,0)"
    state = F.pmod(key.cast(as_state), F.lit(TWO_64).cast(as_state)).cast(as_state)
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"),
                     state.alias("state"))

    def step(at: Column, _: Column) -> Column:
        product = (at["state"] * F.lit(LCG_MULTIPLIER).cast("decimal(19,0)")
                   + F.lit(1).cast("decimal(1,0)"))
        drawn = F.pmod(product, F.lit(TWO_64).cast(as_state)).cast(as_state)
        high_bits = F.floor(drawn.cast("decimal(20,0)") / F.lit(2 ** 33)).cast("double")
        target = F.floor((at["next"] + 1) * (F.lit(float(2 ** 31)) / (high_bits + 1)))
        moved = F.struct(at["next"].alias("shard"), target.cast("long").alias("next"),
                         drawn.alias("state"))
        return F.when(at["next"] < shards, moved).otherwise(at)

    # A key jumps about ln(shards) times and at most once per shard.
    last = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step)
    return F.struct(last["shard"].cast("int").alias("shard"), last["next"].alias("next"))


def assign_shards(df: DataFrame, keys: list[str], shards: int, *, shard_col: str = "shard",
                  grown_col: str | None = None) -> DataFrame:
    """Add each row's shard, from 0 to ``shards - 1``, by its key columns.

    Rows with equal keys share a shard, repeated rows included; null is a key
    value like any other. With ``grown_col`` the shard among ``shards + 1`` is
    added too. Existing columns of these names are replaced.
    """
    at = "__jump"
    out = df.withColumn(at, jump(F.xxhash64(*[F.col(k) for k in keys]), shards))
    if grown_col:
        out = out.withColumn(grown_col, F.when(F.col(f"{at}.next") == shards, F.lit(shards))
                             .otherwise(F.col(f"{at}.shard")).cast("int"))
    return out.withColumn(shard_col, F.col(f"{at}.shard")).drop(at)


def number_slots(df: DataFrame, order: list[str], *, shard_col: str = "shard",
                 slot_col: str = "slot", cells: int = 1024) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is cut into ``cells`` hash cells of its rows' ``order`` columns.
    Cells are numbered separately and then shifted by the number of rows in
    the cells before them, so no task orders a whole shard. Rows that are
    equal in ``order`` take neighbouring slots in any order.
    """
    cell = "__cell"
    dealt = df.withColumn(cell, F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(cells)).cast("int"))
    before = Window.partitionBy("__s").orderBy("__c").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(F.col(shard_col).alias("__s"), F.col(cell).alias("__c"))
              .agg(F.count(F.lit(1)).alias("__n"))
              .select("__s", "__c", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    inside = Window.partitionBy(shard_col, cell).orderBy(*order)
    numbered = dealt.withColumn("__row", F.row_number().over(inside) - 1)
    joined = numbered.join(starts, (F.col(shard_col) == F.col("__s")) & (F.col(cell) == F.col("__c")))
    return (joined.withColumn(slot_col, (F.col("__row") + F.col("__start")).cast("long"))
            .drop("__s", "__c", "__start", "__row", cell))
