"""Ingest: the merge rule against a plain-Python merge, and idempotent appends."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from motorlot.operators import ingest
from motorlot.operators.listings import VERSION_COLUMNS


def test_merge_follows_ingest_time_and_tie_rules(spark, sf001):
    snaps = spark.read.parquet(os.path.join(sf001, "feed_snapshots.parquet"))
    stored = spark.read.parquet(os.path.join(sf001, "listing_versions.parquet"))
    versions, _ = ingest.new_versions(snaps)
    got = {r.listing_id: r for r in ingest.merge_current(stored, versions).collect()}

    best = {}
    for r in stored.dropDuplicates(["seq"]).collect():
        key = (r.ingested_at, 1, r.seq, "", -1)
        if r.listing_id not in best or key > best[r.listing_id][0]:
            best[r.listing_id] = (key, r)
    for r in versions.collect():
        key = (r.ingested_at, 0, -1, r.feed_url, r.item_pos)
        if r.listing_id not in best or key > best[r.listing_id][0]:
            best[r.listing_id] = (key, r)
    assert set(got) == set(best)
    for lid, (_, r) in best.items():
        assert [got[lid][c] for c in VERSION_COLUMNS] == [r[c] for c in VERSION_COLUMNS]


def test_append_is_idempotent(spark, sf0001, tmp_path):
    snaps = spark.read.parquet(os.path.join(sf0001, "feed_snapshots.parquet"))
    stored = spark.read.parquet(os.path.join(sf0001, "listing_versions.parquet"))
    log = ingest.VersionLog(spark, stored, str(tmp_path / "log"))
    versions, _ = ingest.new_versions(snaps)
    n_new = versions.count()
    batch = ingest.content_batch_id(snaps)
    assert batch == ingest.content_batch_id(snaps.union(snaps))
    log.append(versions, batch)
    first = sorted(log.versions().drop("seq").collect(), key=repr)
    log.append(versions, batch)  # a retried batch replaces itself
    log.append(versions, "another-batch")  # the same versions under another batch add nothing
    again = sorted(log.versions().drop("seq").collect(), key=repr)
    assert len(first) == len(again) == stored.dropDuplicates(["seq"]).count() + n_new
    assert first == again
    seqs = log.appended().select("seq")
    top = stored.agg(F.max("seq")).first()[0]
    assert seqs.distinct().count() == n_new and seqs.agg(F.min("seq")).first()[0] == top + 1
