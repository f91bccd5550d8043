"""Saved-search and search-form jobs, run in bulk against current listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.functions.time import period_start, utc
from motorlot.operators import saved
from motorlot.operators.listings import current_listings
from motorlot.plans.common import REPORT_NOW, new_table_path, start, table, write_and_read

SEARCH_LISTING_COLUMNS = ["link", "category", "year", "price_usd", "published"]


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_listings(table(spark, folder, "listing_versions"), SEARCH_LISTING_COLUMNS)


def lookup_saved_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every saved-search lookup request."""
    start(spark)
    return saved.lookup_saved_searches(table(spark, folder, "saved_searches"), table(spark, folder, "search_requests"))


def apply_saved_search_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the batch of edits and write the new saved-search table."""
    start(spark)
    result = saved.apply_saved_search_changes(table(spark, folder, "saved_searches"), table(spark, folder, "saved_search_changes"))
    return write_and_read(result, new_table_path(spark, "saved_searches"))


def run_saved_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved search's ten newest matches published in March 2024."""
    start(spark)
    now = utc(REPORT_NOW)
    specs = saved.saved_search_specs(saved.distinct_saved(table(spark, folder, "saved_searches")), period_start(now, 1, "MONTHS"), now)
    out = saved.bulk_search(_current(spark, folder), specs, ["username", "position"], 10)
    return out.select("username", "position", "rank", "listing_id", "published", "price_usd")


def run_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every submitted search form against current listings, with its own clock."""
    start(spark)
    req = table(spark, folder, "search_requests").where(F.col("kind") == "search")
    now = F.col("requested_at")
    specs = req.select(
        "request_id",
        "brands",
        F.col("year_from").cast("double").alias("year_lo"),
        F.col("year_to").cast("double").alias("year_hi"),
        F.col("price_from").cast("double").alias("price_lo"),
        F.col("price_to").cast("double").alias("price_hi"),
        period_start(now, F.col("period_range"), F.col("period_unit")).alias("window_start"),
        now.alias("window_end"),
    ).where(F.col("window_start").isNotNull())
    out = saved.bulk_search(_current(spark, folder), specs, ["request_id"], 1000, listing_columns=("listing_id", "link", "published"))
    return out.select("request_id", "rank", "listing_id")


def lookup_and_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run each looked-up saved search over the day before its request."""
    start(spark)
    requests = table(spark, folder, "search_requests").where(F.col("saved_position").isNotNull())
    found = saved.lookup_saved_searches(table(spark, folder, "saved_searches"), requests)
    found = found.join(requests.select("request_id", "requested_at"), "request_id")
    now = F.col("requested_at")
    specs = found.select(
        "request_id",
        "brands",
        F.col("year_from").cast("double").alias("year_lo"),
        F.col("year_to").cast("double").alias("year_hi"),
        F.col("price_from").cast("double").alias("price_lo"),
        F.col("price_to").cast("double").alias("price_hi"),
        period_start(now, 1, "DAYS").alias("window_start"),
        now.alias("window_end"),
    )
    out = saved.bulk_search(_current(spark, folder), specs, ["request_id"], 1000, listing_columns=("listing_id", "link", "published"))
    return out.select("request_id", "rank", "listing_id")


_CUR = """
WITH cur AS (
  SELECT * FROM listing_versions
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq DESC) = 1
)
"""

_BRAND_MATCH = r"""(s.brands IS NULL OR list_has_any(regexp_extract_all(lower(c.category), '[\p{L}\p{N}]+'),
                                     regexp_extract_all(lower(s.brands), '[\p{L}\p{N}]+')))"""

LOOKUP_SAVED_SEARCHES_SQL = """
SELECT r.request_id, s.username, s.position, s.brands, s.models, s.year_from, s.year_to, s.price_from, s.price_to
FROM search_requests r JOIN (SELECT DISTINCT * FROM saved_searches) s
  ON r.username = s.username AND (r.saved_position IS NULL OR r.saved_position = s.position)
WHERE r.kind = 'lookup'
"""

RUN_SAVED_SEARCHES_SQL = _CUR + """
, s AS (SELECT DISTINCT * FROM saved_searches)
, m AS (
  SELECT s.username, s.position, c.listing_id, c.link, c.published, c.price_usd
  FROM s JOIN cur c ON """ + _BRAND_MATCH + """
   AND c.year BETWEEN s.year_from AND s.year_to AND NOT isnan(c.year)
   AND c.price_usd BETWEEN s.price_from AND s.price_to AND NOT isnan(c.price_usd)
   AND c.published >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND c.published < TIMESTAMPTZ '2024-04-01 00:00:00+00'
)
SELECT username, position,
       CAST(row_number() OVER (PARTITION BY username, position ORDER BY published DESC, link) AS INTEGER) AS rank,
       listing_id, published, price_usd
FROM m QUALIFY rank <= 10
"""

RUN_SEARCH_REQUESTS_SQL = _CUR + """
, s AS (
  SELECT *, CASE upper(period_unit)
              WHEN 'DAYS' THEN requested_at - to_days(period_range)
              WHEN 'WEEKS' THEN requested_at - to_days(7 * period_range)
              WHEN 'MONTHS' THEN requested_at - to_months(period_range) END AS ws
  FROM search_requests WHERE kind = 'search'
), m AS (
  SELECT s.request_id, c.listing_id, c.link, c.published
  FROM s JOIN cur c ON """ + _BRAND_MATCH + """
   AND c.year IS NOT NULL AND NOT isnan(c.year) AND (s.year_from IS NULL OR c.year >= s.year_from) AND (s.year_to IS NULL OR c.year <= s.year_to)
   AND c.price_usd IS NOT NULL AND NOT isnan(c.price_usd) AND (s.price_from IS NULL OR c.price_usd >= s.price_from) AND (s.price_to IS NULL OR c.price_usd <= s.price_to)
   AND c.published >= s.ws AND c.published < s.requested_at
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY published DESC, link) AS INTEGER) AS rank, listing_id
FROM m QUALIFY rank <= 1000
"""

LOOKUP_AND_SEARCH_SQL = _CUR + """
, s AS (
  SELECT r.request_id, r.requested_at, s.*
  FROM search_requests r JOIN (SELECT DISTINCT * FROM saved_searches) s
    ON r.username = s.username AND r.saved_position = s.position
  WHERE r.kind = 'lookup' AND r.saved_position IS NOT NULL
), m AS (
  SELECT s.request_id, c.listing_id, c.link, c.published
  FROM s JOIN cur c ON """ + _BRAND_MATCH + """
   AND c.year BETWEEN s.year_from AND s.year_to AND NOT isnan(c.year)
   AND c.price_usd BETWEEN s.price_from AND s.price_to AND NOT isnan(c.price_usd)
   AND c.published >= s.requested_at - INTERVAL 1 DAY AND c.published < s.requested_at
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY published DESC, link) AS INTEGER) AS rank, listing_id
FROM m QUALIFY rank <= 1000
"""
