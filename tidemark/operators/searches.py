"""What shoppers search for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.clock import SHOP_OFFSET, millis_to_date


def search_phrase(text: Column) -> Column:
    """Lower-case text with every run of white space, of any Unicode kind, made
    one space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def search_phrases(pages: DataFrame, offset: str = SHOP_OFFSET) -> DataFrame:
    """Searches and searching devices per business day and phrase.

    A search is a page log whose item is a non-blank keyword. Copies of a row
    (equal ``seq``) count once; they are removed after all other pages are gone.
    """
    found = (pages.filter(F.col("page_item_type") == "keyword")
             .select("seq", "mid", millis_to_date(F.col("ts"), offset).alias("dt"),
                     search_phrase(F.col("page_item")).alias("phrase"))
             .filter(F.col("phrase") != "").dropDuplicates(["seq"]))
    return found.groupBy("dt", "phrase").agg(F.count("*").alias("searches"),
                                             F.count_distinct("mid").alias("devices"))
