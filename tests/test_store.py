"""The lasting listings store against a plain replay of its runs."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from motorlot.__main__ import main
from motorlot.operators import feeds, ingest
from motorlot.operators.listings import VERSION_COLUMNS
from motorlot.operators.store import COUNTS, ListingStore
from motorlot.plans.ingest import run_ingest_schedule

FEED = "https://feeds.example/ua/cars"


def _snapshot(day: int, *items: tuple[str, str], url: str = FEED) -> tuple:
    """A made-up RSS snapshot of the given links and titles."""
    body = "".join(f"<item><title>{title}</title><link>https://ads.example/{link}</link></item>" for link, title in items)
    return url, datetime(2024, 1, day), f"<rss><channel>{body}</channel></rss>"


def _table(spark, *rows: tuple):
    return spark.createDataFrame(rows, "feed_url string, fetched_at timestamp, body string")


def _shown(current) -> dict:
    return {r.link.rsplit("/")[-1]: (r.title, r.since, r.first) for r in current.collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_schedule_matches_a_replay(spark, folder, request):
    path = request.getfixturevalue(folder)
    snapshots = feeds.distinct_snapshots(spark.read.parquet(os.path.join(path, "feed_snapshots.parquet")))
    versions, rejects = (df.collect() for df in ingest.new_versions(snapshots))
    taken = snapshots.select("feed_url", "fetched_at").collect()
    months = [lambda t: t.month == 1, lambda t: t.month == 2, lambda t: t.month >= 3]
    want, seen, current = set(), set(), {}
    for run, held in enumerate([*months, months[2]], 1):
        before = dict(current)
        new = [r for r in versions if held(r.ingested_at) and (r.feed_url, r.ingested_at, r.item_pos) not in seen]
        for r in new:
            at = r.ingested_at, r.feed_url, r.item_pos
            seen.add((r.feed_url, r.ingested_at, r.item_pos))
            current[r.market, r.listing_id] = max(current.get((r.market, r.listing_id), at), at)
        for market in ("ua", "pl"):
            mine = {k: v for k, v in current.items() if k[0] == market}
            counts = (sum(f"/{market}/" in r.feed_url and held(r.fetched_at) for r in rows) for rows in (taken, rejects))
            added, replaced = len(mine.keys() - before), sum(k in before and before[k] != v for k, v in mine.items())
            want.add((run, market, *counts, sum(r.market == market for r in new), added, replaced, len(mine)))
    assert {tuple(r) for r in run_ingest_schedule(spark, path).collect()} == want


def test_later_runs_replace_only_older_versions(spark, scratch):
    store = ListingStore(spark, scratch)
    assert store.version() == 0 and store.current() is None and store.versions() is None and store.changes(0) is None
    store.ingest(_table(spark, _snapshot(5, ("a", "A5"), ("b", "B5")), _snapshot(5, ("a", "A5"), ("b", "B5"))))
    store.ingest(_table(spark, _snapshot(4, ("a", "A4"), ("c", "C4")), _snapshot(6, ("b", "B6")), (FEED, datetime(2024, 1, 7), "<rss>")))
    assert _shown(store.current()) == {"a": ("A5", 1, 1), "b": ("B6", 2, 1), "c": ("C4", 2, 2)}
    assert _shown(store.current(1)) == {"a": ("A5", 1, 1), "b": ("B5", 1, 1)}
    assert store.versions().count() == 5 and store.versions(1).count() == 2
    links = store.current().select("listing_id", "link")
    changes = store.changes(1).join(links, "listing_id").collect()
    assert {(r.link[-1], r.change) for r in changes} == {("b", "replaced"), ("c", "added")}
    second = store.history().where("version = 2 and market = 'ua'").select(*COUNTS).first()
    assert tuple(second) == (3, 1, 3, 1, 1, 3)
    assert set(VERSION_COLUMNS) <= set(store.current().columns)


def test_a_repeated_run_and_a_failed_one_change_nothing(spark, scratch, monkeypatch):
    store, first = ListingStore(spark, scratch), _table(spark, _snapshot(5, ("a", "A5")))
    store.ingest(first)
    with monkeypatch.context() as broken:
        broken.setattr(ListingStore, "_merged", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.ingest(_table(spark, _snapshot(6, ("a", "A6"), ("b", "B6"))))
    assert store.version() == 1 and store.versions().count() == 1
    store.ingest(first)
    store.ingest(first.limit(0))
    assert _shown(store.current()) == {"a": ("A5", 1, 1)} and store.versions().count() == 1
    assert store.ingest(_table(spark, _snapshot(6, ("a", "A6"), ("b", "B6")))) == 4
    assert _shown(store.current()) == {"a": ("A6", 4, 1), "b": ("B6", 4, 4)}


def test_ingest_and_search_from_the_command_line(spark, scratch, sf0001, capsys):
    snapshots = os.path.join(sf0001, "feed_snapshots.parquet")
    assert main(["ingest", snapshots, f"{scratch}/store"]) == 0 == main(["ingest", snapshots, f"{scratch}/store"])
    current = ListingStore(spark, f"{scratch}/store").current()
    brand = current.where("category is not null and price_usd > 0 and year > 0 and published is not null").first()
    capsys.readouterr()
    assert main(["search", f"{scratch}/store", "--brands", brand.category, "--period", "6", "--unit", "MONTHS", "--now", "2024-04-01", "--limit", "500"]) == 0
    assert brand.link in capsys.readouterr().out
    assert current.where(F.col("since") > 1).count() == 0
    with pytest.raises(SystemExit):
        main(["search", f"{scratch}/nothing"])
