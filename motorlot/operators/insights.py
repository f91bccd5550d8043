"""Market insight reports over current listings and the scored log.

All three are aggregations that combine map-side before their shuffle, so
a brand or model holding a large share of the rows is reduced inside each
input task; the per-brand top-k uses a window that Spark limits per
partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlot.functions.text import no_nan
from motorlot.operators import pricing
from motorlot.operators.search import published_within


def brand_price_summary(current: DataFrame, start: Column, end: Column) -> DataFrame:
    """Per brand and model year: count and mean, min and max asking price (USD).

    Over current listings with a usable price and year, published in
    ``[start, end)``.  A NULL brand is its own group.
    """
    price, year = no_nan(F.col("price_usd")), no_nan(F.col("year"))
    rows = current.where(price.isNotNull() & year.isNotNull() & published_within(F.col("published"), start, end))
    return rows.groupBy("category", F.col("year").alias("model_year")).agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg("price_usd").alias("mean_price_usd"),
        F.min("price_usd").alias("min_price_usd"),
        F.max("price_usd").alias("max_price_usd"),
    )


def listing_deals(current: DataFrame, model: pricing.PriceModel, k: int = 100) -> DataFrame:
    """Per brand, the ``k`` priced listings furthest below the model's estimate.

    ``discount = prediction - price_usd``; ties by listing id.  Brand-less
    listings form their own group.
    """
    price = no_nan(F.col("price_usd"))
    scored = pricing.score(current.where(price.isNotNull()), model).withColumn("discount", F.col("prediction") - F.col("price_usd"))
    w = Window.partitionBy("category").orderBy(F.col("discount").desc(), F.col("listing_id").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "listing_id", "price_usd", "prediction", "discount")


def score_drift(scored_log: DataFrame) -> DataFrame:
    """Per scoring model and publication day: rows scored and mean prediction error.

    ``mean_error = avg(prediction - price_usd)`` over rows with a usable
    price; NULL model names and days are groups of their own.
    """
    price = no_nan(F.col("price_usd"))
    return scored_log.groupBy("model_name", F.to_date("published").alias("day")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count(price).alias("n_priced"),
        F.avg(F.when(price.isNotNull(), F.col("prediction") - price)).alias("mean_error"),
    )


def listing_activity(versions: DataFrame) -> DataFrame:
    """Per advert: versions written, first and last ingest time, price range.

    Stored copies (rows sharing a ``seq``) count once.  Prices are those in
    USD that are neither NULL nor NaN.  All aggregates combine map-side, so
    an advert re-sent millions of times is reduced in every input task.
    """
    price = no_nan(F.col("price_usd"))
    return versions.groupBy("listing_id").agg(
        F.max("market").alias("market"),
        F.count_distinct("seq").alias("n_versions"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
        F.min(price).alias("min_price_usd"),
        F.max(price).alias("max_price_usd"),
    )
