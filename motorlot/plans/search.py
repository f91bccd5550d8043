"""Search jobs over the current listings of the version log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.functions.time import period_start
from motorlot.operators import listings, search
from motorlot.operators.brands import with_brands
from motorlot.operators.currency import with_dollar_price
from motorlot.operators.day_search import newest_matches
from motorlot.operators.listings import current_listings
from motorlot.plans.common import FLAGSHIP_BRANDS, REPORT_NOW, new_table_path, start, table, write_current

FLAGSHIP = search.SearchSpec(
    brands=FLAGSHIP_BRANDS,
    year_from=2000,
    year_to=2018,
    price_from=0,
    price_to=20000,
    period_range=1,
    period_unit="MONTHS",
    limit=1000,
)


def search_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship search: newest current Opel and Land Rover adverts of the last
    month before 2024-04-01, built 2000-2018, priced up to $20,000."""
    start(spark)
    return search.search_listings(table(spark, folder, "listing_versions"), FLAGSHIP, REPORT_NOW)


def search_with_model_hint(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship search with models 'Astra': flags matching models, removes none."""
    start(spark)
    spec = search.SearchSpec(**{**FLAGSHIP.__dict__, "models": "Astra"})
    return search.search_listings(table(spark, folder, "listing_versions"), spec, REPORT_NOW, with_model_match=True)


def search_result_view(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship hits as the result page shows them."""
    start(spark)
    hits = search.search_listings(table(spark, folder, "listing_versions"), FLAGSHIP, REPORT_NOW, extra_columns=("message",))
    return search.search_result_view(hits)


def newest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The 1,000 most recently published current listings."""
    start(spark)
    return search.newest_listings(table(spark, folder, "listing_versions"), 1000)


def recent_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Brands of current listings published in the week before 2024-04-01."""
    start(spark)
    return search.recent_brands(table(spark, folder, "listing_versions"), REPORT_NOW, 7)


def latest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the version log into a new current-listings table (by market)."""
    start(spark)
    current = listings.latest_listings(table(spark, folder, "listing_versions"))
    return write_current(current, new_table_path(spark, "current_listings"))


# Oracle for the flagship search, over views named like the tables.
def fill_missing_brands(spark: SparkSession, folder: str) -> DataFrame:
    """The brand of every current listing, read from the title where the feed names none."""
    start(spark)
    current = current_listings(table(spark, folder, "listing_versions"), ["category", "title"])
    return with_brands(current).select("listing_id", "brand", "brand_source")


def search_both_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Every submitted search over both markets, by brands from feeds or titles and prices in dollars."""
    start(spark)
    columns = ["market", "category", "title", "link", "year", "price_usd", "price_zl", "published", "ingested_at"]
    current = current_listings(table(spark, folder, "listing_versions"), columns)
    listings = with_dollar_price(with_brands(current), table(spark, folder, "exchange_rates"))
    period = period_start(F.col("requested_at"), F.col("period_range"), F.col("period_unit"))
    searches = table(spark, folder, "search_requests").where("kind = 'search'").withColumns({"since": period, "until": F.col("requested_at")})
    return newest_matches(listings, searches, "request_id", 1000, ["listing_id", "market", "brand", "price"])


SEARCH_LISTINGS_SQL = r"""
WITH cur AS (
  SELECT * FROM listing_versions
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq DESC) = 1
), hits AS (
  SELECT * FROM cur
  WHERE list_has_any(regexp_extract_all(lower(category), '[\p{L}\p{N}]+'),
                     regexp_extract_all(lower('Opel, Land Rover'), '[\p{L}\p{N}]+'))
    AND year BETWEEN 2000 AND 2018 AND NOT isnan(year)
    AND price_usd BETWEEN 0 AND 20000 AND NOT isnan(price_usd)
    AND published >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
    AND published < TIMESTAMPTZ '2024-04-01 00:00:00+00'
)
SELECT CAST(row_number() OVER (ORDER BY published DESC, link ASC) AS INTEGER) AS rank,
       listing_id, link, title, category, model, year, price_usd, published
FROM hits
QUALIFY rank <= 1000
"""

SEARCH_WITH_MODEL_HINT_SQL = r"""
WITH s AS (""" + SEARCH_LISTINGS_SQL + r""")
SELECT s.*, coalesce(list_has_any(regexp_extract_all(lower(model), '[\p{L}\p{N}]+'), ['astra']), false) AS model_match
FROM s
"""

NEWEST_LISTINGS_SQL = r"""
WITH cur AS (
  SELECT * FROM listing_versions
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq DESC) = 1
)
SELECT CAST(row_number() OVER (ORDER BY published DESC NULLS LAST, link ASC) AS INTEGER) AS rank,
       listing_id, link, published
FROM cur
QUALIFY rank <= 1000
"""

RECENT_BRANDS_SQL = r"""
WITH cur AS (
  SELECT * FROM listing_versions
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq DESC) = 1
)
SELECT DISTINCT category FROM cur
WHERE published >= TIMESTAMPTZ '2024-03-25 00:00:00+00' AND published < TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

SEARCH_RESULT_VIEW_SQL = r"""
WITH cur AS (
  SELECT * FROM listing_versions
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq DESC) = 1
), hits AS (
  SELECT * FROM cur
  WHERE list_has_any(regexp_extract_all(lower(category), '[\p{L}\p{N}]+'),
                     regexp_extract_all(lower('Opel, Land Rover'), '[\p{L}\p{N}]+'))
    AND year BETWEEN 2000 AND 2018 AND NOT isnan(year)
    AND price_usd BETWEEN 0 AND 20000 AND NOT isnan(price_usd)
    AND published >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
    AND published < TIMESTAMPTZ '2024-04-01 00:00:00+00'
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY published DESC, link ASC) AS INTEGER) AS rank
  FROM hits QUALIFY rank <= 1000
)
SELECT listing_id, rank,
       CASE WHEN title IS NULL AND message IS NULL THEN NULL
            WHEN title IS NULL THEN message WHEN message IS NULL THEN title
            ELSE title || '<br>' || message END AS summary,
       year, model, category, price_usd, published
FROM ranked
"""

LATEST_LISTINGS_SQL = r"""
SELECT listing_id, seq, market, link, title, message, category, model, year, race_km, engine_cubic_cm,
       price_usd, price_zl, published, updated, ingested_at, tags
FROM listing_versions
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq DESC) = 1
"""

_BRANDED = r"""
WITH cur AS (
  SELECT *, coalesce(regexp_extract_all(lower(category), '[\p{L}\p{N}]+'), []) AS words,
         ' ' || array_to_string(regexp_extract_all(lower(title), '[\p{L}\p{N}]+'), ' ') || ' ' AS title_words
  FROM listing_versions
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY seq DESC) = 1
), phrases AS (
  SELECT category AS name, len(words) AS n_words, count(*) AS n, ' ' || array_to_string(words, ' ') || ' ' AS phrase
  FROM cur WHERE len(words) > 0 GROUP BY ALL
), named AS (
  SELECT listing_id, name FROM cur JOIN phrases ON contains(title_words, phrase) WHERE len(words) = 0
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY n_words DESC, n DESC, name) = 1
), branded AS (
  SELECT cur.*, CASE WHEN len(words) > 0 THEN category ELSE name END AS brand,
         CASE WHEN len(words) > 0 THEN 'feed' WHEN name IS NOT NULL THEN 'title' END AS brand_source
  FROM cur LEFT JOIN named USING (listing_id)
)
"""

FILL_MISSING_BRANDS_SQL = _BRANDED + "SELECT listing_id, brand, brand_source FROM branded"

SEARCH_BOTH_MARKETS_SQL = _BRANDED + r"""
, priced AS (
  SELECT b.*, CASE market WHEN 'ua' THEN price_usd WHEN 'pl' THEN price_zl * (
           SELECT arg_max(usd_rate, day) FROM exchange_rates WHERE currency = 'PLN' AND day <= CAST(b.ingested_at AS DATE)) END AS price
  FROM branded b
), s AS (
  SELECT *, CASE upper(period_unit)
              WHEN 'DAYS' THEN requested_at - to_days(period_range)
              WHEN 'WEEKS' THEN requested_at - to_days(7 * period_range)
              WHEN 'MONTHS' THEN requested_at - to_months(period_range) END AS since
  FROM search_requests WHERE kind = 'search'
), m AS (
  SELECT s.request_id, p.*
  FROM s JOIN priced p ON (s.brands IS NULL OR list_has_any(regexp_extract_all(lower(p.brand), '[\p{L}\p{N}]+'), regexp_extract_all(lower(s.brands), '[\p{L}\p{N}]+')))
   AND p.year IS NOT NULL AND NOT isnan(p.year) AND p.year >= coalesce(s.year_from, p.year) AND p.year <= coalesce(s.year_to, p.year)
   AND p.price IS NOT NULL AND NOT isnan(p.price) AND p.price >= coalesce(s.price_from, p.price) AND p.price <= coalesce(s.price_to, p.price)
   AND p.published >= s.since AND p.published < s.requested_at
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY published DESC, link) AS INTEGER) AS rank, listing_id, market, brand, price
FROM m QUALIFY rank <= 1000
"""
