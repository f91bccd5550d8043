"""Many searches at once hold few matches, however many listings a search admits."""

from __future__ import annotations

from datetime import datetime

from motorlot.operators.day_search import newest_matches

FIELDS = "year_from int, year_to int, price_from int, price_to int, since timestamp, until timestamp"
ALL = (None, None, None, None, datetime(2020, 1, 1), datetime(2030, 1, 1))


def test_searches_stop_at_their_newest_matches(spark):
    """One listing a minute; the rare brand's are found further back in time."""
    listings = spark.range(20_000).selectExpr(
        "id", "cast(id as string) link", "if(id % 2500 = 0, 'Saab', 'Opel') brand", "2010D year", "5D price", "timestamp_seconds(1700000000 + 60 * id) published"
    )
    searches = spark.createDataFrame([("any", None, *ALL), ("rare", "saab", *ALL)], f"name string, brands string, {FIELDS}")
    found = newest_matches(listings, searches, "name", 3, ["id"])
    want = [("any", 1, 19_999), ("any", 2, 19_998), ("any", 3, 19_997), ("rare", 1, 17_500), ("rare", 2, 15_000), ("rare", 3, 12_500)]
    assert sorted(map(tuple, found.collect())) == want
    held = [path for path in found.inputFiles() if "/matches-" in path]
    assert 6 <= spark.read.parquet(*held).count() < 4000


def _specs(spark, rows, key):
    return spark.createDataFrame(rows, f"{key}, brands string, year_lo double, year_hi double, price_lo double, price_hi double, window_start timestamp, window_end timestamp")


def _listings(spark):
    return spark.range(9000).selectExpr(
        "cast(id as string) listing_id", "cast(id as string) link", "'Opel' category", "2010D year", "cast(id as double) price_usd", "timestamp_seconds(1700000000 + 60 * id) published"
    )
