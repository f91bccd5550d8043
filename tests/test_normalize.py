"""Attribute extraction and market normalisation on hand-written adverts."""

from __future__ import annotations

from datetime import datetime

import pytest

from motorlot.operators import feeds, normalize

ITEM_DDL = (
    "feed_url string, fetched_at timestamp, item_pos int, title string, link string, message string, "
    "category string, author string, published timestamp, updated timestamp, market string"
)


def _items(spark, market, messages, link=" https://example.test/ad/1 \n"):
    # Made-up adverts for the test.
    url = f"https://example.test/{market}/cars/feed.rss"
    rows = [(url, datetime(2024, 1, 1), i, "T", link, m, "Opel", None, None, None, market) for i, m in enumerate(messages)]
    return spark.createDataFrame(rows, ITEM_DDL)


@pytest.mark.parametrize(
    "message, expected",
    [
        ("Ціна: 7 250 $", dict(price_usd=7250.0, tags=["parse_failure"])),
        ("Рік випуску: 2011 , Пробіг: 120 500 км, Ціна: 1 $", dict(year=2011.0, race_km=120500.0, tags=[])),
        ("Об'єм двигуна: 1.6 л, Ціна: 5", dict(engine_cubic_cm=1.0, tags=[])),
        ("Ціна: договірна, Пробіг: 5", dict(price_usd=None, tags=["parse_failure"])),
        ("Стара Ціна: 1, Ціна: 2, Ціна: 3, Пробіг: 4", dict(price_usd=2.0)),
        ("Модель : Astra , Ціна: -5 $, Пробіг: 1", dict(model="Astra", price_usd=-5.0)),
        ("no labels here", dict(model=None, price_usd=None, tags=["parse_failure"])),
    ],
)
def test_ua_attributes(spark, message, expected):
    row = normalize.normalize_listings(_items(spark, "ua", [message]), normalize.UA).first().asDict()
    for key, value in expected.items():
        assert row[key] == value, (key, row[key])
    assert row["link"] == "https://example.test/ad/1"
    assert row["price_zl"] is None and row["market"] == "ua"


def test_pl_attributes_and_tags(spark):
    rows = normalize.normalize_listings(
        _items(spark, "pl", ["Cena: 18 900 zł, Przebieg: 90 000 km", "Cena: 100", "Przebieg: 7 km"]), normalize.PL
    ).orderBy("item_pos").collect()
    assert (rows[0].price_zl, rows[0].race_km, rows[0].price_usd, rows[0].engine_cubic_cm) == (18900.0, 90000.0, None, None)
    assert rows[0].tags == ["mileage_parsed"]
    assert rows[1].tags == ["parse_failure"]
    assert rows[2].tags == ["parse_failure", "mileage_parsed"]


def test_blank_links_are_dropped_but_attributes_keep_every_item(spark):
    items = _items(spark, "ua", ["Ціна: 1"], link="  \t ")
    assert normalize.normalize_listings(items, normalize.UA).count() == 0
    raw = normalize.extract_attributes(items).first()
    assert raw.raw_price == "1" and raw.raw_engine is None


def test_feed_edge_cases(spark):
    # Made-up feed bodies for the test.
    bodies = [
        ("https://example.test/ua/a.rss", datetime(2024, 1, 1),
         '<rss version="2.0"><channel><item><title>A</title><link>l1</link><guid>g</guid>'
         "<pubDate>Sat, 20 Oct 2018 18:29:57 +0300</pubDate></item>"
         "<item><title>B</title><link>l2</link><category> Opel </category><category>Kia</category></item></channel></rss>"),
        ("https://example.test/pl/b.atom", datetime(2024, 1, 1),
         '<feed xmlns="http://www.w3.org/2005/Atom"><entry><title>E</title><link href="h1"/><summary>S</summary>'
         "<updated>2024-01-01T20:56:10+02:00</updated></entry></feed>"),
        ("https://example.test/ua/c.rss", datetime(2024, 1, 2), '<rss version="2.0"><channel><item><title>cut'),
        ("https://example.test/ua/d.rss", datetime(2024, 1, 3), '<rss version="2.0"><channel><title>none</title></channel></rss>'),
        ("https://example.test/ua/e.rss", datetime(2024, 1, 4), "<html><body>502</body></html>"),
        ("https://example.test/ua/f.rss", datetime(2024, 1, 5), " \n"),
        ("https://example.test/ua/f.rss", datetime(2024, 1, 5), " \n"),
    ]
    snaps = spark.createDataFrame(bodies, "feed_url string, fetched_at timestamp, body string")
    items = {r.title: r for r in feeds.feed_items(snaps).collect()}
    assert items["A"].category is None and items["A"].published == datetime(2018, 10, 20, 15, 29, 57)
    assert items["B"].category == "Opel" and items["B"].published is None and items["B"].market == "ua"
    assert items["E"].message == "S" and items["E"].author is None and items["E"].published is None
    assert items["E"].link == "h1" and items["E"].updated == datetime(2024, 1, 1, 18, 56, 10) and items["E"].market == "pl"
    rejects = sorted((r.feed_url[-5:], r.reason) for r in feeds.feed_rejects(snaps).collect())
    assert rejects == [("c.rss", "malformed"), ("e.rss", "not_a_feed"), ("f.rss", "empty")]
