"""Listing prices of all markets in US dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.operators.as_of import as_of_join

DOLLAR_COLUMNS = ["market", "price_usd", "price_zl", "ingested_at"]


def with_dollar_price(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """``listings`` with ``price``: dollars as stated, złoty at the last rate up to the day the listing came in.

    NULL where no price is stated or no rate is that old.
    """
    zloty = rates.where("currency = 'PLN'").select(F.col("day").cast("timestamp").alias("_rated"), "usd_rate")
    dated = as_of_join(listings, zloty, "ingested_at", "_rated", "usd_rate")
    price = F.when(F.col("market") == "ua", F.col("price_usd")).when(F.col("market") == "pl", F.col("price_zl") * F.col("usd_rate"))
    return dated.withColumn("price", price).drop("_rated", "usd_rate")
