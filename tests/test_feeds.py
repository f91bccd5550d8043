"""Feed parsing checked against a plain-Python reading of the same bodies."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from motorlot.operators import feeds
from tests.plain_feeds import items as plain_items


def _snapshot_rows(folder):
    t = pq.read_table(os.path.join(folder, "feed_snapshots.parquet")).to_pylist()
    seen, rows = set(), []
    for r in t:
        key = (r["feed_url"], r["fetched_at"])
        if key in seen:
            continue
        seen.add(key)
        rows.append(r)
    return rows


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        from datetime import timezone

        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_items_and_rejects_match_plain_python(spark, which, request):
    folder = request.getfixturevalue(which)
    snapshots = spark.read.parquet(os.path.join(folder, "feed_snapshots.parquet"))
    expected_items, expected_rejects = [], []
    for r in _snapshot_rows(folder):
        kind, rows = plain_items(r["feed_url"], _norm(r["fetched_at"]), r["body"])
        if kind in ("rss", "atom"):
            expected_items.extend(rows)
        else:
            expected_rejects.append((r["feed_url"], _norm(r["fetched_at"]), kind))
    got = [tuple(_norm(v) for v in row) for row in feeds.feed_items(snapshots).drop("market").collect()]
    assert sorted(got, key=repr) == sorted(expected_items, key=repr)
    rej = [(r.feed_url, _norm(r.fetched_at), r.reason) for r in feeds.feed_rejects(snapshots).collect()]
    assert sorted(rej, key=repr) == sorted(expected_rejects, key=repr)


@pytest.mark.parametrize("market", ["ua", "pl"])
def test_normalised_rows_match_plain_python(spark, sf001, market):
    from motorlot.operators import normalize
    from tests.plain_feeds import normalize as plain_normalize

    items = feeds.feed_items(spark.read.parquet(os.path.join(sf001, "feed_snapshots.parquet")))
    rows = [r.asDict() for r in items.where(items.market == market).collect()]
    expected = {}
    for r in rows:
        n = plain_normalize(r, market)
        if n is not None:
            expected[(r["feed_url"], r["fetched_at"], r["item_pos"])] = n
    got = normalize.normalize_listings(items, normalize.MARKETS[market]).collect()
    assert len(got) == len(expected)
    for g in got:
        e = expected[(g.feed_url, g.fetched_at, g.item_pos)]
        assert {k: g[k] for k in e} == e


def test_link_ids_match_plain_python(spark, sf001):
    import hashlib

    items = feeds.feed_items(spark.read.parquet(os.path.join(sf001, "feed_snapshots.parquet")))
    counts: dict[str, list] = {}
    for r in items.collect():
        link = None if r.link is None else r.link.strip(" \t\n\r\x0b\x0c")
        if link:
            entry = counts.setdefault(link, [0, r.fetched_at])
            entry[0] += 1
            entry[1] = min(entry[1], r.fetched_at)
    got = {r.link: (r.listing_id, r.n_items, r.first_fetched_at) for r in feeds.feed_link_ids(items).collect()}
    assert got == {k: (hashlib.sha256(k.encode()).hexdigest(), n, t) for k, (n, t) in counts.items()}


def test_only_well_formed_feeds_count(spark):
    # Made-up feed bodies for the test.
    item = "<item><title>t</title><link>http://x/1</link><description><![CDATA[a </rss> b]]></description></item>"
    rss = f'<rss version="2.0"><channel>{item}</channel></rss>'
    atom = '<feed xmlns="http://www.w3.org/2005/Atom"><entry><title>t</title><link href="http://x/2"/></entry></feed>'
    bodies = {
        rss: None,
        rss + "\n<!-- end --> <?note x?>\n": None,
        f'<!DOCTYPE rss [<!ENTITY a "b"> <!ELEMENT c ANY>]>\n{rss}': None,
        atom: None,
        '<rss version="2.0"/>': None,
        rss + "<junk>": "malformed",
        rss + " loose text": "malformed",
        rss + rss: "malformed",
        atom + "<other/>": "malformed",
        atom.replace("http://www.w3.org/2005/Atom", "urn:other"): "not_a_feed",
        "<html><body>x</body></html>": "not_a_feed",
        rss.replace("<item>", "<item><feed>f</feed><rss>inner</rss><x a='>'/>"): None,
        atom.replace("<entry>", "<entry><x:feed xmlns:x='urn:x'/><feed/>"): None,
        atom.replace("feed", "a:feed").replace("entry", "a:entry").replace("xmlns", "xmlns:a"): None,
        "<html><body>x</body></html><junk>": "malformed",
        "<html></html><html></html>": "malformed",
        "<html/><html/>": "malformed",
        "<html></html> text": "malformed",
        "<a.b><a.b/></a.b>": "not_a_feed",
        atom.replace("http://www.w3.org/2005/Atom", "urn:other") + " text": "malformed",
        "text " + rss: "malformed",
        "no markup at all": "malformed",
    }
    rows = [(f"http://x/ua/{k}", body) for k, body in enumerate(bodies)]
    snapshots = spark.createDataFrame(rows, "feed_url string, body string").selectExpr("feed_url", "timestamp'2024-01-01' AS fetched_at", "body")
    found = {r.feed_url: r.reason for r in feeds.feed_rejects(snapshots).collect()}
    assert found == {f"http://x/ua/{k}": reason for k, reason in enumerate(bodies.values()) if reason}
    assert feeds.feed_items(snapshots).count() == 6
