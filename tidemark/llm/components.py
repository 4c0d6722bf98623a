"""Connected components of a link table, found with joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sinks.staging import stage


def merge_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge components that ``links`` connect.

    ``labels`` has one row ``(cls, comp)`` per node. ``links`` has pairs
    ``(a, b)`` of nodes. Returns labels in which connected nodes share the
    smallest component label among them. Each pass points every component at
    the smallest neighbour and then follows that pointer once, so chains
    shrink by half or more; the tables hold components, never node pairs.
    """
    of = lambda end: labels.select(F.col("cls").alias(end), F.col("comp").alias(f"c{end}"))
    pairs = links.join(of("a"), "a").join(of("b"), "b").where("ca != cb")
    edges = stage(pairs.select(F.explode(F.array(F.struct(F.col("ca").alias("u"), F.col("cb").alias("v")),
                                                 F.struct(F.col("cb").alias("u"), F.col("ca").alias("v"))))
                               .alias("e")).select("e.*").distinct(), "component-links")
    moved = None
    while edges.head(1):
        least = edges.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("to"))
        onward = least.select(F.col("u").alias("to"), F.col("to").alias("further"))
        step = stage(least.join(onward, "to", "left")
                     .select("u", F.coalesce("further", "to").alias("to")), "component-steps")
        if moved is None:
            moved = step
        else:
            then = step.select(F.col("u").alias("to"), F.col("to").alias("further"))
            moved = stage(moved.join(then, "to", "left")
                          .select("u", F.coalesce("further", "to").alias("to")), "component-moves")
        end = lambda c: step.select(F.col("u").alias(c), F.col("to").alias(f"to_{c}"))
        edges = stage(edges.join(end("u"), "u").join(end("v"), "v").where("to_u != to_v")
                      .select(F.col("to_u").alias("u"), F.col("to_v").alias("v")).distinct(), "component-links")
    if moved is None:
        return labels
    return stage(labels.join(moved.withColumnRenamed("u", "comp"), "comp", "left")
                 .select("cls", F.coalesce("to", "comp").alias("comp")), "component-labels")
