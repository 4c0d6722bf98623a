"""Mixing sources to target weights by repeating or thinning documents.

Sizes are added up per source, each source gets a repetition rate (target
size over own size), and every document is emitted floor(rate) times plus one
more time with a probability equal to the rate's fraction. That last draw is a
hash of the document's key, so reruns give the same mix.

Everything here is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_sizes(df: DataFrame, source: str, size: Column) -> DataFrame:
    """One row per source: ``source``, ``source_size``. Null is a source."""
    return df.groupBy(F.col(source).alias("source")).agg(F.sum(size).cast("long").alias("source_size"))


def cycling_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, ordered by code point with null last, ``weights`` in turn."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(cycle, nth % len(weights)))


def target_rates(sources: DataFrame, max_rate: float) -> DataFrame:
    """Add ``target`` and ``rate`` to ``(source, source_size, weight)`` rows.

    Sources share the total size by weight, but none goes beyond ``max_rate``
    times its own size; what they can't take is shared again by weight among
    the rest. In order of ceiling per weight, the sources that stop at their
    ceiling come first, so two running sums give the final shares at once.
    A source without any words has target 0 and rate 0. There is one row per
    source, as in the table of weights that such a mix is configured with.
    """
    ceiling = F.col("source_size") * F.lit(float(max_rate))
    order = Window.orderBy((ceiling / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(ceiling).over(before), F.lit(0.0)))
             * F.col("weight") / F.sum("weight").over(onwards))
    # The first source under its ceiling fixes the size per unit of weight for all after it.
    per_weight = F.first(F.when(F.col("__share") <= F.col("__ceiling"), F.col("__share") / F.col("weight")),
                         ignorenulls=True).over(everything)
    shared = sources.withColumn("__ceiling", ceiling).withColumn("__share", share)
    target = F.least(F.col("__ceiling"), F.col("__per_weight") * F.col("weight"))
    return (shared.withColumn("__per_weight", per_weight)
            .withColumn("target", F.coalesce(target, F.col("__ceiling")))
            .withColumn("rate", F.when(F.col("target") >= F.col("__ceiling"),
                                       F.when(F.col("source_size") > 0, F.lit(float(max_rate))).otherwise(F.lit(0.0)))
                        .otherwise(F.col("target") / F.col("source_size")))
            .drop("__ceiling", "__share", "__per_weight"))


def copies(rate: Column, keys: list[str], seed: int = 7) -> Column:
    """floor(rate), plus one where the key's hash falls below the fraction."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(2 ** 53)) / F.lit(float(2 ** 53))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def with_copies(df: DataFrame, rates: DataFrame, source: str, keys: list[str],
                seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to each document.

    ``rates`` is the result of :func:`target_rates`. Spark broadcasts it when
    it is small by its own figures and otherwise joins by shuffle, splitting
    hot sources. Columns of ``df`` with these names are replaced.
    """
    added = ("source_size", "target", "copies")
    narrow = rates.select(F.col("source").alias("__source"), F.col("source_size").alias("__size"),
                          F.col("target").alias("__target"), F.col("rate").alias("__rate"))
    joined = df.drop(*added).join(narrow, F.col(source).eqNullSafe(F.col("__source")), "left")
    return (joined.withColumn("source_size", F.col("__size")).withColumn("target", F.col("__target"))
            .withColumn("copies", copies(F.col("__rate"), keys, seed))
            .drop("__source", "__size", "__target", "__rate"))


def repeat_rows(df: DataFrame, rates: DataFrame, source: str, keys: list[str], seed: int = 7) -> DataFrame:
    """The mix itself: each row as often as :func:`with_copies` counts it.

    The columns stay as they are, whatever their names.
    """
    narrow = rates.select(F.col("source").alias("__source"), F.col("rate").alias("__rate"))
    times = copies(F.col("__rate"), keys, seed)
    return (df.join(narrow, F.col(source).eqNullSafe(F.col("__source")), "left").withColumn("__times", times)
            .where("__times > 0").withColumn("__time", F.explode(F.sequence(F.lit(1), F.col("__times"))))
            .select(*[F.col(f"`{c}`") for c in df.columns]))
