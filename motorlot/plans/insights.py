"""Market insight jobs: price summary, deals and model drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.functions.time import period_start, utc
from motorlot.operators import insights, model_store
from motorlot.operators.listings import current_listings
from motorlot.plans.common import REPORT_NOW, start, table
from motorlot.plans.pricing import model_store_from_table


def brand_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Asking prices of current Ukrainian listings of the last month, per brand and year."""
    start(spark)
    cur = current_listings(table(spark, folder, "listing_versions"), ["market", "category", "year", "price_usd", "published"])
    now = utc(REPORT_NOW)
    return insights.brand_price_summary(cur.where(F.col("market") == "ua"), period_start(now, 1, "MONTHS"), now)


def rank_listing_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand, the 100 current Ukrainian listings priced furthest below the default model."""
    start(spark)
    store = model_store_from_table(spark, folder)
    model = model_store.load_model(spark, store, model_store.DEFAULT_MODEL)
    cur = current_listings(table(spark, folder, "listing_versions"), ["market", "category", "price_usd", "engine_cubic_cm", "race_km", "year"])
    return insights.listing_deals(cur.where(F.col("market") == "ua"), model, 100)


def score_drift_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Rows scored and mean prediction error per scoring model and publication day."""
    start(spark)
    return insights.score_drift(table(spark, folder, "scored_log"))


def listing_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Versions, first and last sighting and USD price range of every advert."""
    start(spark)
    return insights.listing_activity(table(spark, folder, "listing_versions"))


_CUR = """
WITH cur AS (
  SELECT * FROM listing_versions
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq DESC) = 1
)
"""

BRAND_PRICE_SUMMARY_SQL = _CUR + """
SELECT category, year AS model_year, count(*) AS n_listings, avg(price_usd) AS mean_price_usd,
       min(price_usd) AS min_price_usd, max(price_usd) AS max_price_usd
FROM cur
WHERE market = 'ua' AND price_usd IS NOT NULL AND NOT isnan(price_usd) AND year IS NOT NULL AND NOT isnan(year)
  AND published >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND published < TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY ALL
"""

RANK_LISTING_DEALS_SQL = _CUR + """
, pm AS (SELECT * FROM price_models WHERE model_name = 'trainedModel')
, s AS (
  SELECT c.category, c.listing_id, c.price_usd,
         pm.intercept
         + pm.coef_engine_cubic_cm * (CASE WHEN c.engine_cubic_cm IS NULL OR isnan(c.engine_cubic_cm) THEN pm.mean_engine_cubic_cm ELSE c.engine_cubic_cm END)
         + pm.coef_race_km * (CASE WHEN c.race_km IS NULL OR isnan(c.race_km) THEN pm.mean_race_km ELSE c.race_km END)
         + pm.coef_year * (CASE WHEN c.year IS NULL OR isnan(c.year) THEN pm.mean_year ELSE c.year END) AS prediction
  FROM cur c, pm
  WHERE c.market = 'ua' AND c.price_usd IS NOT NULL AND NOT isnan(c.price_usd)
)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY prediction - price_usd DESC, listing_id) AS INTEGER) AS rank,
       listing_id, price_usd, prediction, prediction - price_usd AS discount
FROM s QUALIFY rank <= 100
"""

SCORE_DRIFT_BY_MODEL_SQL = """
SELECT model_name, CAST(published AS DATE) AS day, count(*) AS n_scored,
       count(CASE WHEN NOT isnan(price_usd) THEN price_usd END) AS n_priced,
       avg(CASE WHEN price_usd IS NOT NULL AND NOT isnan(price_usd) THEN prediction - price_usd END) AS mean_error
FROM scored_log GROUP BY ALL
"""

LISTING_ACTIVITY_SQL = """
SELECT listing_id, max(market) AS market, count(DISTINCT seq) AS n_versions,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       min(CASE WHEN NOT isnan(price_usd) THEN price_usd END) AS min_price_usd,
       max(CASE WHEN NOT isnan(price_usd) THEN price_usd END) AS max_price_usd
FROM listing_versions GROUP BY listing_id
"""
