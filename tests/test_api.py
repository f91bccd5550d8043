"""Building blocks: landed XML files, conforming, splitting, publishing, scored sinks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from motorlot.functions.text import link_fingerprint
from motorlot.operators import feeds, normalize, pricing
from motorlot.sources.feeds import read_feeds


def test_raw_xml_files_are_read_whole_with_provenance(spark, tmp_path):
    # Made-up feed files for the test.
    landed = tmp_path / "landed"
    landed.mkdir()
    (landed / "ua-1.xml").write_text('<rss version="2.0"><channel>\n<item><title>A</title><link> l1 </link></item>\n</channel></rss>', encoding="utf-8")
    (landed / "ua-2.xml").write_text("<rss", encoding="utf-8")
    snaps = read_feeds(spark, str(landed), fmt="text")
    rows = {os.path.basename(r.feed_url): r for r in snaps.collect()}
    assert set(rows) == {"ua-1.xml", "ua-2.xml"} and "\n" in rows["ua-1.xml"].body
    items = feeds.feed_items(snaps).collect()
    assert [(i.title, i.link) for i in items] == [("A", "l1")]
    assert [r.reason for r in feeds.feed_rejects(snaps).collect()] == ["malformed"]


def test_conform_and_envelope(spark):
    df = spark.createDataFrame([("x", "12.5", "oops", "2024-01-01T00:00:00Z", "1", "me")],
                               "link string, year string, race_km string, published string, `@version` string, author string")
    assert normalize.drop_envelope(df).columns == ["link", "year", "race_km", "published"]
    row = normalize.conform_listings(df).first()
    assert row.year == 12.5 and row.race_km is None and row.price_usd is None and row.tags is None
    assert str(row.published) == "2024-01-01 00:00:00"


def test_split_sides_cover_rows_once(spark):
    rows = spark.range(2000).select(F.concat(F.lit("https://example.test/ad/"), F.col("id")).alias("link"))
    train, test = pricing.split_train_test(rows)
    a, b = {r.link for r in train.collect()}, {r.link for r in test.collect()}
    assert not a & b and len(a | b) == 2000 and 0.75 < len(a) / 2000 < 0.85
    assert link_fingerprint(F.lit(" https://example.test/ad/1\n")) is not None
