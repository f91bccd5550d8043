"""Brands for listings whose feed names none, read from their titles.

The brands that other listings carry are the dictionary: each is a phrase of
letter and digit tokens, and it stands in a title when all of its tokens do, side by
side.  Titles meet only the phrases whose first token they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlot.functions.text import tokens


def _phrase(text: Column) -> Column:
    """The tokens of a text between single spaces, one at each end; just these for a text without tokens."""
    return F.concat(F.lit(" "), F.array_join(F.coalesce(tokens(text), F.array()), " "), F.lit(" "))


def _has_tokens(text: Column) -> Column:
    return F.coalesce(F.size(tokens(text)) > 0, F.lit(False))


def brand_phrases(listings: DataFrame) -> DataFrame:
    """Every brand that a listing carries: ``brand``, its ``phrase``, how many ``tokens`` and ``listings`` it has."""
    named = listings.where(_has_tokens(F.col("category"))).groupBy(F.col("category").alias("brand")).agg(F.count("*").alias("listings"))
    return named.select("brand", _phrase(F.col("brand")).alias("phrase"), F.size(tokens(F.col("brand"))).alias("tokens"), "listings")


def title_brands(listings: DataFrame) -> DataFrame:
    """``listing_id``, ``brand`` of the listings without a brand whose title names one.

    Of several brands in a title the one with the most tokens counts, then the one
    that most listings carry, then the first by code point.
    """
    titles = listings.where(~_has_tokens(F.col("category"))).select("listing_id", "title")
    words = titles.select("listing_id", F.explode(F.array_distinct(tokens(F.col("title")))).alias("first"))
    phrases = brand_phrases(listings).withColumn("first", F.split_part("phrase", F.lit(" "), F.lit(2)))
    rank = F.struct((-F.col("tokens")).alias("tokens"), (-F.col("listings")).alias("listings"), "brand")
    found = words.join(phrases, "first").join(titles, "listing_id").where(F.contains(_phrase(F.col("title")), F.col("phrase")))
    return found.groupBy("listing_id").agg(F.min(rank)["brand"].alias("brand"))


def with_brands(listings: DataFrame) -> DataFrame:
    """``listings`` with ``brand`` and ``brand_source``: 'feed', 'title', or NULL where neither names one.

    ``listings`` has one row per ``listing_id``.
    """
    own = _has_tokens(F.col("category"))
    read = listings.join(title_brands(listings).withColumnRenamed("brand", "_read"), "listing_id", "left")
    source = F.when(own, "feed").when(F.col("_read").isNotNull(), "title")
    return read.withColumns({"brand": F.when(own, F.col("category")).otherwise(F.col("_read")), "brand_source": source}).drop("_read")
