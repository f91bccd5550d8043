"""Feed items to typed listing versions, per market.

A market is data: the labels its adverts use for each attribute, which
column receives the price, and which parse tags it sets.  The message is
scanned as comma-separated ``label: value`` fragments; labels match
exactly and the first occurrence wins.  Numbers keep only their first
signed run of digits after spaces are deleted, with no unit conversion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlot import schemas
from motorlot.functions.text import numeric_attribute, strip_text

RAW_FIELDS = ["raw_model", "raw_year", "raw_engine", "raw_price", "raw_mileage"]


@dataclass(frozen=True)
class Market:
    name: str
    labels: dict[str, str]  # raw field -> label as written in adverts
    price_column: str


# Attribute labels of Ukrainian adverts (the engine label uses an ASCII apostrophe).
UA = Market(
    name="ua",
    labels={
        "raw_model": "Модель",
        "raw_year": "Рік випуску",
        "raw_engine": "Об'єм двигуна",
        "raw_price": "Ціна",
        "raw_mileage": "Пробіг",
    },
    price_column="price_usd",
)

# Attribute labels of Polish adverts; they carry no engine size.
PL = Market(
    name="pl",
    labels={
        "raw_model": "Model",
        "raw_year": "Rok produkcji",
        "raw_price": "Cena",
        "raw_mileage": "Przebieg",
    },
    price_column="price_zl",
)

MARKETS = {"ua": UA, "pl": PL}

LISTING_OUTPUT = [
    "feed_url",
    "fetched_at",
    "item_pos",
    "listing_id",
    "market",
    "link",
    "title",
    "message",
    "category",
    "model",
    "year",
    "race_km",
    "engine_cubic_cm",
    "price_usd",
    "price_zl",
    "published",
    "updated",
    "tags",
]


def message_pairs(message: Column) -> Column:
    """``array<struct<k, v>>`` of the message's ``label: value`` fragments.

    Fragments end at every comma; each splits at its first colon and both
    sides lose surrounding spaces.  Fragments without a colon are dropped.
    """
    fragments = F.split(message, ",")
    with_colon = F.filter(fragments, lambda f: F.instr(f, ":") > 0)
    return F.transform(
        with_colon,
        lambda f: F.struct(
            F.trim(F.substring_index(f, ":", 1)).alias("k"),
            F.trim(F.substring(f, F.instr(f, ":") + 1, F.lit(2**31 - 1))).alias("v"),
        ),
    )


def attribute(pairs: Column, label: str) -> Column:
    """Value of the first fragment labelled ``label``; NULL if absent or empty."""
    hit = F.get(F.filter(pairs, lambda kv: kv["k"] == F.lit(label)), 0)
    return F.nullif(hit["v"], F.lit(""))


def extract_attributes(items: DataFrame) -> DataFrame:
    """Raw text of the labelled attributes, using each row's market labels."""
    pairs = message_pairs(F.col("message"))
    staged = items.withColumn("_pairs", pairs)
    raw = {}
    for field in RAW_FIELDS:
        expr = F.lit(None).cast("string")
        for market in MARKETS.values():
            if field in market.labels:
                expr = F.when(F.col("market") == market.name, attribute(F.col("_pairs"), market.labels[field])).otherwise(expr)
        raw[field] = expr
    return staged.select("feed_url", "fetched_at", "item_pos", "market", *[raw[f].alias(f) for f in RAW_FIELDS])


def normalize_listings(items: DataFrame, market: Market) -> DataFrame:
    """Typed listing versions for one market's feed items.

    Items whose stripped link is empty are dropped; ``listing_id`` is the
    SHA-256 of the stripped link.  Parse tags: Ukrainian rows get
    ``parse_failure`` when the price, or both mileage and engine, are
    missing; Polish rows get ``parse_failure`` when price or mileage is
    missing and ``mileage_parsed`` when mileage was read.
    """
    link = strip_text(F.col("link"))
    rows = items.where(F.col("market") == market.name).withColumn("link", link).where(F.col("link").isNotNull() & (F.col("link") != ""))
    pairs = rows.withColumn("_pairs", message_pairs(strip_text(F.col("message"))))
    raw = {f: attribute(F.col("_pairs"), market.labels[f]) if f in market.labels else F.lit(None).cast("string") for f in RAW_FIELDS}
    num = {
        "year": numeric_attribute(raw["raw_year"]),
        "race_km": numeric_attribute(raw["raw_mileage"]),
        "engine_cubic_cm": numeric_attribute(raw["raw_engine"]) if "raw_engine" in market.labels else F.lit(None).cast("double"),
        "price": numeric_attribute(raw["raw_price"]),
    }
    typed = pairs.select(
        "feed_url",
        "fetched_at",
        "item_pos",
        F.sha2(F.col("link"), 256).alias("listing_id"),
        F.lit(market.name).alias("market"),
        "link",
        strip_text(F.col("title")).alias("title"),
        strip_text(F.col("message")).alias("message"),
        "category",
        raw["raw_model"].alias("model"),
        num["year"].alias("year"),
        num["race_km"].alias("race_km"),
        num["engine_cubic_cm"].alias("engine_cubic_cm"),
        (num["price"] if market.price_column == "price_usd" else F.lit(None).cast("double")).alias("price_usd"),
        (num["price"] if market.price_column == "price_zl" else F.lit(None).cast("double")).alias("price_zl"),
        "published",
        "updated",
    )
    return typed.withColumn("tags", parse_tags(market)).select(*LISTING_OUTPUT)


def parse_tags(market: Market) -> Column:
    """Parse markers of a typed listing row, in a fixed order.

    Ukrainian: ``parse_failure`` when the price, or both mileage and engine,
    are missing.  Polish: ``parse_failure`` when price or mileage is missing,
    then ``mileage_parsed`` when mileage was read.
    """
    price = F.col(market.price_column)
    if market.name == "ua":
        failed = price.isNull() | (F.col("race_km").isNull() & F.col("engine_cubic_cm").isNull())
        return F.when(failed, F.array(F.lit("parse_failure"))).otherwise(F.array().cast("array<string>"))
    return F.array_compact(
        F.array(
            F.when(price.isNull() | F.col("race_km").isNull(), F.lit("parse_failure")),
            F.when(F.col("race_km").isNotNull(), F.lit("mileage_parsed")),
        )
    )


# Feed envelope fields that never reach the listings store.
ENVELOPE = ["@version", "author", "tags", "Feed"]


def drop_envelope(df: DataFrame) -> DataFrame:
    """Remove feed envelope fields, whichever of them are present."""
    return df.drop(*[c for c in ENVELOPE if c in df.columns])


def conform_listings(df: DataFrame) -> DataFrame:
    """Any listing-shaped frame in the store's types and column order.

    Numbers given as text become doubles (NULL if they do not parse), times
    become timestamps, and absent columns are typed NULLs.
    """
    cols = []
    for field in schemas.CURRENT_LISTINGS.fields:
        if field.name in df.columns:
            cols.append(F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
