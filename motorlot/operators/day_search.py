"""Many searches at once over current listings, from each search's latest moments backwards.

Broad searches match most of the table, but only their newest ``k`` matches count.
So all searches first look at a short time before the end of their period.  Those
that found fewer than ``k`` listings go on to the time before that, three times as
long as all that they have seen, until their period is used up.  A search thus
collects a few times ``k`` matches, however many there are.

Within each turn a search meets the listings of its few time slots that share a
token with its brands.  Matches are held as a moment and a place in it; the
listing's columns follow once the newest are known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlot.functions.text import tokens
from motorlot.operators.search import in_range
from motorlot.steps import stored

ANY_BRAND = ""
# Listings of all brands in the time that searches look at first, if k is small.
FIRST_LOOK = 2000
# Slots that one turn's time is cut into, so that a common brand is spread over several tasks.
SLOTS = 8


def _slot(moment: Column, length: int) -> Column:
    return F.floor(moment / F.lit(length))


def _matches(listed: DataFrame, asked: DataFrame, seen: int, span: int) -> DataFrame:
    """All matches of each search in the ``span`` microseconds that end ``seen`` microseconds before its end."""
    length = -(-span // SLOTS)
    end = F.col("_until") - seen
    asked = asked.withColumns({"_to": end, "_from": F.greatest("_since", end - span)}).where("_from < _to")
    asked = asked.withColumn("_slot", F.explode(F.sequence(_slot(F.col("_from"), length), _slot(F.col("_to") - 1, length))))
    asked = asked.withColumn("_token", F.explode("_wanted"))
    indexed = listed.select("_moment", "_place", "_words", "_year", "_price", _slot(F.col("_moment"), length).alias("_slot"))
    indexed = indexed.withColumn("_token", F.explode(F.array_append("_words", ANY_BRAND)))
    # A listing that shares several tokens with a search counts under the first of them; that costs most, so it is asked last.
    once = (F.col("_token") == ANY_BRAND) | (F.col("_token") == F.get(F.array_intersect("_wanted", "_words"), 0))
    in_time = (F.col("_moment") >= F.col("_from")) & (F.col("_moment") < F.col("_to"))
    in_bounds = in_range(F.col("_year"), F.col("_year_from"), F.col("_year_to")) & in_range(F.col("_price"), F.col("_price_from"), F.col("_price_to"))
    return indexed.join(asked, ["_token", "_slot"]).where(in_bounds & in_time & once).select("_search", "_moment", "_place")


def newest_matches(listings: DataFrame, searches: DataFrame, key: str | Sequence[str], k: int, columns: Sequence[str]) -> DataFrame:
    """``key``, ``rank`` and the listing's ``columns`` for the ``k`` newest matches of each search.

    ``listings`` has ``brand``, ``year``, ``price``, ``published`` and ``link``.
    ``searches`` has ``key`` (one column or several), ``brands`` (NULL: any),
    ``year_from``, ``year_to``, ``price_from``, ``price_to`` (NULL: open) and the
    period from ``since`` up to, but not including, ``until``.  Listings without a
    year, price or time match nothing.  Ties in time follow the link.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = F.when(F.col("brands").isNull(), F.array(F.lit(ANY_BRAND))).otherwise(F.array_distinct(tokens(F.col("brands"))))
    bounds = [F.col(c).alias(f"_{c}") for c in ("year_from", "year_to", "price_from", "price_to")]
    period = [F.unix_micros(F.col(c).cast("timestamp")).alias(f"_{c}") for c in ("since", "until")]
    possible = "since < until and coalesce(year_from <= year_to, true) and coalesce(price_from <= price_to, true)"
    asked = searches.where(possible).select(
        F.monotonically_increasing_id().alias("_search"), *[F.col(c).alias(f"_key_{c}") for c in keys], wanted.alias("_wanted"), *bounds, *period
    )
    asked = stored(asked, "searches")
    asked_time = asked.agg(F.min("_since").alias("first"), F.max("_until").alias("end")).first()

    words = F.coalesce(F.array_distinct(tokens(F.col("brand"))), F.array().cast("array<string>"))
    moment = F.unix_micros(F.col("published").cast("timestamp"))
    place = F.row_number().over(Window.partitionBy("_moment").orderBy(F.col("link").asc_nulls_last()))
    usable = listings.where(in_range(F.col("year"), None, None) & in_range(F.col("price"), None, None)).withColumn("_moment", moment)
    usable = usable.where((F.col("_moment") >= F.lit(asked_time["first"])) & (F.col("_moment") < F.lit(asked_time["end"])))
    listed = usable.select("_moment", place.alias("_place"), words.alias("_words"), F.col("year").alias("_year"), F.col("price").alias("_price"), *columns)
    listed = stored(listed, "listings")
    time = listed.agg(F.count("*").alias("n"), F.min("_moment").alias("first"), F.max("_moment").alias("last")).first()
    whole = time["last"] - time["first"] + 1 if time["n"] else 1

    inside = asked.withColumns({"_since": F.greatest("_since", F.lit(time["first"])), "_until": F.least("_until", F.lit(time["last"]) + 1)})
    seen, span = 0, min(whole, max(1, whole * max(FIRST_LOOK, 2 * k) // max(time["n"], 1)))
    found = stored(_matches(listed, inside, seen, span), "matches")
    while seen + span < whole:
        seen += span
        span = min(3 * seen, whole - seen)
        served = found.groupBy("_search").count().where(F.col("count") >= k)
        more = _matches(listed, inside.join(served, "_search", "left_anti"), seen, span)
        found = found.unionByName(stored(more, "matches"))

    newest = Window.partitionBy(*[f"_key_{c}" for c in keys]).orderBy(F.col("_moment").desc(), "_place")
    ranked = found.join(asked.select("_search", *[f"_key_{c}" for c in keys]), "_search").withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= k)
    out = ranked.join(listed.select("_moment", "_place", *columns), ["_moment", "_place"])
    return out.select(*[F.col(f"_key_{c}").alias(c) for c in keys], F.col("rank").cast("int").alias("rank"), *columns)
