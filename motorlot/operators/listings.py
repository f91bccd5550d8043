"""The listings store: an append-only version log and its current rows.

Every write of a normalised advert is one version row keyed by
``listing_id`` (the SHA-256 of the stripped link) with an arrival key
``seq``.  The current listing is the version that arrived last.

Choosing it is an aggregation, not a window: ``max_by(struct, seq)`` is
combined map-side, so an advert with millions of versions (a promoted
advert re-sent on every poll) is reduced inside each input task before the
shuffle instead of landing whole in one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlot import schemas
from motorlot.operators.copies import drop_copies

VERSION_COLUMNS = [name for name, _ in schemas.LISTING_ATTRIBUTES]


def latest_by(df: DataFrame, key: str, order: Column | str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the given columns of the row with the largest ``order``."""
    payload = F.struct(*[F.col(c) for c in columns])
    return df.groupBy(key).agg(F.max_by(payload, order).alias("_latest")).select(key, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def current_listings(versions: DataFrame, columns: Sequence[str] | None = None, keep_seq: bool = False) -> DataFrame:
    """Current rows of the version log: the largest ``seq`` per ``listing_id``.

    Pass ``columns`` to carry only what a query needs through the shuffle
    (search does not need the message text).  Rows sharing a ``seq`` are
    stored copies, so whichever wins is the same row.  The choice is made
    before any filter: an older version that matches a search must never
    stand in for a newer one that does not.
    """
    cols = list(columns) if columns is not None else list(VERSION_COLUMNS)
    if keep_seq and "seq" not in cols:
        cols = ["seq", *cols]
    return latest_by(versions, "listing_id", "seq", cols)


def past_and_new(versions: DataFrame, months: Sequence[str]) -> DataFrame:
    """The priced Ukrainian listings of several past moments, from one aggregation over the version log.

    ``months`` are first days, in order; a month lasts until the next one, the first
    also has all earlier versions and the last all later ones.  For each ``month``
    there are the listings as they stood at its end (``is_new`` false) and, in
    their first version, those that it brought (``is_new`` true).
    """
    fields = F.struct("market", "price_usd", "engine_cubic_cm", "race_km", "year")
    ends = [F.lit(m).cast("timestamp") for m in months[1:]]
    stood = [F.max_by(F.when(F.col("ingested_at") < end, fields), F.when(F.col("ingested_at") < end, F.col("seq"))) for end in ends]
    stood.append(F.max_by(fields, "seq"))
    past = versions.groupBy("listing_id").agg(F.array(*stood).alias("stood"), F.min_by(fields, "seq").alias("came"), F.min("ingested_at").alias("since"))
    first = F.size(F.filter(F.array(*ends), lambda end: end <= F.col("since")))
    days = F.array(*[F.lit(m).cast("date") for m in months])
    as_it_stood = F.transform("stood", lambda row, k: F.struct(F.get(days, k).alias("month"), F.lit(False).alias("is_new"), row.alias("row")))
    as_it_came = F.array(F.struct(F.get(days, first).alias("month"), F.lit(True).alias("is_new"), F.col("came").alias("row")))
    rows = past.select("listing_id", F.inline(F.concat(as_it_stood, as_it_came))).select("listing_id", "month", "is_new", "row.*")
    return rows.where("market = 'ua' and price_usd is not null and not isnan(price_usd)")


def current_matching(versions: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """The current rows that meet ``condition``, with ``listing_id`` and the given columns.

    The same rows as filtering :func:`current_listings`, for conditions that few
    versions meet: the condition reaches the scan, and all that is aggregated
    and shuffled for the other listings is their largest ``seq``.  A version
    that meets the condition counts only if no later one of its listing exists.
    """
    newest = versions.groupBy("listing_id").agg(F.max("seq").alias("_newest")).withColumnRenamed("listing_id", "_listing")
    hits = versions.where(condition).select("listing_id", "seq", *columns)
    current = hits.join(newest, (F.col("listing_id") == F.col("_listing")) & (F.col("seq") >= F.col("_newest")))
    return latest_by(current, "listing_id", "seq", columns)  # stored copies share their seq


def latest_listings(versions: DataFrame) -> DataFrame:
    """Compact the version log: every column of each advert's latest version."""
    return current_listings(versions, VERSION_COLUMNS, keep_seq=True).select("listing_id", "seq", *VERSION_COLUMNS)


def stored_versions(versions: DataFrame) -> DataFrame:
    """The version log without stored copies (rows sharing a ``seq``)."""
    return drop_copies(versions, ["seq"])
