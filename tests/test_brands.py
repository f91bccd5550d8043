"""Brands read from titles, prices in dollars, and searches over both."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from motorlot.operators.brands import with_brands
from motorlot.operators.currency import with_dollar_price
from motorlot.operators.day_search import newest_matches
from motorlot.plans.search import search_both_markets

NOW = datetime(2024, 3, 10, 12)


def _brands(spark, *rows: tuple) -> list:
    table = spark.createDataFrame([(str(k), *r) for k, r in enumerate(rows)], "listing_id string, category string, title string")
    return [(r.brand, r.brand_source) for r in with_brands(table).orderBy(F.col("listing_id").cast("int")).collect()]


def test_the_longest_brand_in_a_title_wins(spark):
    feeds = [("Land Rover", None), ("Rover", None), ("Rover", None), ("opel", None), ("Opel", None), ("Alfa-Romeo", None), ("--", None)]
    titles = [
        "Land Rover Discovery 2012", "ROVER 75", "Land Cruiser, Rover", "Rover Land", "Landrover", "Opel Astra", "alfa  romeo 147", "Romeo Alfa", "", None,
    ]
    found = _brands(spark, *feeds, *[(None, t) for t in titles], (" ", "Rover 25"))
    assert found[:6] == [(brand, "feed") for brand, _ in feeds[:6]] and found[6] == (None, None)
    named = ["Land Rover", "Rover", "Rover", "Rover", None, "Opel", "Alfa-Romeo", None, None, None, "Rover"]
    assert found[7:] == [(brand, brand and "title") for brand in named]


def test_no_listing_names_a_brand(spark):
    assert _brands(spark, (None, "Opel"), (None, None)) == [(None, None)] * 2


def test_dollar_prices_take_the_last_rate(spark):
    rates = [(date(2024, 3, 1), "PLN", 0.25), (date(2024, 3, 4), "PLN", 0.5), (date(2024, 3, 4), "EUR", 9.0), (date(2024, 3, 4), "PLN", 0.5)]
    days = [datetime(2024, 2, 29, 23), datetime(2024, 3, 1), datetime(2024, 3, 3, 23, 59), datetime(2024, 3, 4), datetime(2024, 6, 1)]
    listings = [("pl", None, 100.0, day) for day in days] + [("ua", 70.0, None, days[0]), ("pl", None, None, days[3]), ("xx", 1.0, 1.0, days[3])]
    table = spark.createDataFrame(listings, "market string, price_usd double, price_zl double, ingested_at timestamp")
    priced = with_dollar_price(table, spark.createDataFrame(rates, "day date, currency string, usd_rate double"))
    assert sorted(map(str, (r.price for r in priced.collect()))) == sorted(["None", "25.0", "25.0", "50.0", "50.0", "70.0", "None", "None"])


def test_searches_over_several_days_and_tokens(spark):
    """A listing that shares two tokens counts once; ties in time follow the link; long periods reach all days."""
    listing = "link string, brand string, year double, price double, published timestamp"
    listings = [
        ("a", "Land Rover", 2010.0, 5.0, datetime(2024, 3, 10)), ("b", "Rover", 2010.0, 5.0, datetime(2024, 3, 10)), ("c", None, 2010.0, 5.0, datetime(2024, 3, 9)),
        ("d", "Opel", 2010.0, 5.0, datetime(2020, 1, 1)), ("e", "Rover", float("nan"), 5.0, datetime(2024, 3, 10)), ("f", "Rover", 2010.0, None, datetime(2024, 3, 10)),
        ("g", "Rover", 2010.0, 5.0, NOW), ("h", "Rover", 2010.0, 5.0, None),
    ]
    search = "id int, brands string, year_from int, year_to int, price_from int, price_to int, since timestamp, until timestamp"
    opened = (None, None, None, None)
    searches = [
        (1, "rover LAND land", *opened, datetime(2024, 3, 1), NOW), (2, None, *opened, datetime(1900, 1, 1), NOW), (3, "?", *opened, datetime(1900, 1, 1), NOW),
        (4, "opel", 2011, None, None, None, datetime(1900, 1, 1), NOW), (5, None, *opened, None, NOW), (6, "rover", *opened, datetime(2024, 3, 10), datetime(2030, 1, 1)),
    ]
    found = newest_matches(spark.createDataFrame(listings, listing), spark.createDataFrame(searches, search), "id", 3, ["link"])
    assert sorted(map(tuple, found.collect())) == [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 2, "b"), (2, 3, "c"), (6, 1, "g"), (6, 2, "a"), (6, 3, "b")]


def test_the_search_joins_on_keys_and_limits_early(spark, sf0001, capsys):
    search_both_markets(spark, sf0001).explain("formatted")
    plan = capsys.readouterr().out
    assert "WindowGroupLimit" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
