"""Fixed schemas of the stored tables and the wire message.

Readers always pass these schemas so that a landed file with a missing or
extra column never changes a job's types, and stream reads need no
inference.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


FEED_SNAPSHOTS = _s(("feed_url", StringType()), ("fetched_at", TimestampType()), ("body", StringType()))

FEED_ITEMS = _s(
    ("feed_url", StringType()),
    ("fetched_at", TimestampType()),
    ("item_pos", IntegerType()),
    ("title", StringType()),
    ("link", StringType()),
    ("message", StringType()),
    ("category", StringType()),
    ("author", StringType()),
    ("published", TimestampType()),
    ("updated", TimestampType()),
)

# The attribute columns every listing row carries, in store order.
LISTING_ATTRIBUTES = [
    ("market", StringType()),
    ("link", StringType()),
    ("title", StringType()),
    ("message", StringType()),
    ("category", StringType()),
    ("model", StringType()),
    ("year", DoubleType()),
    ("race_km", DoubleType()),
    ("engine_cubic_cm", DoubleType()),
    ("price_usd", DoubleType()),
    ("price_zl", DoubleType()),
    ("published", TimestampType()),
    ("updated", TimestampType()),
    ("ingested_at", TimestampType()),
    ("tags", ArrayType(StringType())),
]

LISTING_VERSIONS = _s(("listing_id", StringType()), ("seq", LongType()), *LISTING_ATTRIBUTES)
CURRENT_LISTINGS = _s(("listing_id", StringType()), *LISTING_ATTRIBUTES)

LISTING_MESSAGES = _s(
    ("topic", StringType()),
    ("msg_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("msg_time", TimestampType()),
    ("value", StringType()),
)

# The eleven wire fields; every one travels as optional text.
WIRE_FIELDS = [
    "link",
    "@timestamp",
    "model",
    "price_usd",
    "race_km",
    "year",
    "category",
    "engine_cubic_cm",
    "message",
    "title",
    "published",
]
WIRE_SCHEMA = _s(*[(f, StringType()) for f in WIRE_FIELDS])

SCORED_LOG = _s(
    ("seq", LongType()),
    ("link", StringType()),
    ("category", StringType()),
    ("price_usd", DoubleType()),
    ("engine_cubic_cm", DoubleType()),
    ("race_km", DoubleType()),
    ("model", StringType()),
    ("year", DoubleType()),
    ("published", TimestampType()),
    ("prediction", DoubleType()),
    ("model_name", StringType()),
    ("model_owner", StringType()),
)

SEARCH_COLUMNS = [
    ("brands", StringType()),
    ("models", StringType()),
    ("year_from", IntegerType()),
    ("year_to", IntegerType()),
    ("price_from", IntegerType()),
    ("price_to", IntegerType()),
]

SAVED_SEARCHES = _s(("username", StringType()), ("position", IntegerType()), *SEARCH_COLUMNS)

SAVED_SEARCH_CHANGES = _s(
    ("change_seq", LongType()),
    ("op", StringType()),
    ("username", StringType()),
    ("position", IntegerType()),
    *SEARCH_COLUMNS,
)

SEARCH_REQUESTS = _s(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("kind", StringType()),
    ("username", StringType()),
    ("saved_position", IntegerType()),
    *SEARCH_COLUMNS,
    ("period_range", IntegerType()),
    ("period_unit", StringType()),
    ("result_limit", IntegerType()),
)

PRICE_MODELS = _s(
    ("model_name", StringType()),
    ("owner", StringType()),
    ("trained_at", TimestampType()),
    ("n_train", LongType()),
    ("intercept", DoubleType()),
    ("coef_engine_cubic_cm", DoubleType()),
    ("coef_race_km", DoubleType()),
    ("coef_year", DoubleType()),
    ("mean_engine_cubic_cm", DoubleType()),
    ("mean_race_km", DoubleType()),
    ("mean_year", DoubleType()),
)

MODEL_SWAPS = _s(("swap_id", LongType()), ("requested_at", TimestampType()), ("model_name", StringType()))

EXCHANGE_RATES = _s(("day", DateType()), ("currency", StringType()), ("usd_rate", DoubleType()))

TABLES = {
    "feed_snapshots": FEED_SNAPSHOTS,
    "listing_versions": LISTING_VERSIONS,
    "listing_messages": LISTING_MESSAGES,
    "scored_log": SCORED_LOG,
    "saved_searches": SAVED_SEARCHES,
    "saved_search_changes": SAVED_SEARCH_CHANGES,
    "search_requests": SEARCH_REQUESTS,
    "price_models": PRICE_MODELS,
    "model_swaps": MODEL_SWAPS,
    "exchange_rates": EXCHANGE_RATES,
}
