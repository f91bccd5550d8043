"""Streams: restarts, model swaps, tails, dedupe, alerts and continuous ingest."""

from __future__ import annotations

import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F
from motorlot.streams.dedupe import DedupeJob


def _land(df, folder, parts, key):
    """Write ``df`` as ``parts`` files in ``folder`` split by ranges of ``key``, in order."""
    os.makedirs(folder, exist_ok=True)
    pdf = df.toPandas().sort_values(key).reset_index(drop=True)
    chunks = [pdf.iloc[i * len(pdf) // parts:(i + 1) * len(pdf) // parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, chunk))
    return paths


def _write(spark, schema, path, chunk):
    spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(path + ".tmp")
    src = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.replace(os.path.join(path + ".tmp", src), path)


def _messages(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "listing_messages.parquet"))


def _kept(job, topic):
    return sorted((r.msg_partition, r.msg_offset) for r in job.kept(topic).collect())


def test_a_message_two_hours_late_corrects_its_listing(spark, tmp_path):
    """Made-up messages; the late one at 8:30 is kept and drops the one at 9:00, which was kept before."""
    def land(name, *times):
        value = [f'{{"link": "a", "@timestamp": "2024-01-01T{t}:00Z"}}' for t in times]
        rows = [("t", int(name), k, None, v) for k, v in enumerate(value)]
        spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, msg_time timestamp, value string").write.mode("append").parquet(src)

    src, kept = str(tmp_path / "topic"), []
    job = DedupeJob(spark, src, str(tmp_path / "job"))
    for name, times in enumerate((["09:00", "09:59", "11:00"], ["12:00"], ["13:00"], ["08:30"])):
        land(str(name), *times)
        job.run_available()
        kept.append([r.ingested_at.strftime("%H:%M") for r in job.kept(spark.read.parquet(src)).orderBy("ingested_at").collect()])
    assert kept == [["09:00", "11:00"], ["09:00", "11:00", "12:00"], ["09:00", "11:00", "12:00", "13:00"], ["08:30", "09:59", "11:00", "12:00", "13:00"]]


def test_stream_ingest_equals_batch_ingest_in_any_order(spark, sf001, tmp_path):
    from motorlot.operators import ingest
    from motorlot.streams.ingest import FeedIngestStream

    snaps = spark.read.parquet(os.path.join(sf001, "feed_snapshots.parquet"))
    stored = spark.read.parquet(os.path.join(sf001, "listing_versions.parquet"))
    src = str(tmp_path / "landed")
    landed = _land(snaps, src, 3, ["fetched_at", "feed_url"])
    for path, chunk in [landed[2], landed[0]]:  # a late batch lands first
        _write(spark, snaps.schema, path, chunk)
    job = FeedIngestStream(spark, src, stored, str(tmp_path / "store"), max_files_per_trigger=1)
    job.run_available()
    _write(spark, snaps.schema, *landed[1])
    FeedIngestStream(spark, src, stored, str(tmp_path / "store"), max_files_per_trigger=1).run_available()
    versions, _ = ingest.new_versions(snaps)
    expected = ingest.merge_current(stored, versions)
    got = job.current()
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0
    log = spark.read.parquet(str(tmp_path / "store" / "versions"))
    top = stored.agg(F.max("seq")).first()[0]
    assert log.select("seq").distinct().count() == log.count() == log.agg(F.max("seq")).first()[0] - top


def test_publishing_as_a_stream_equals_the_batch(spark, sf001, tmp_path):
    from motorlot.streams.publish import publish_batch, publish_stream

    snaps = spark.read.parquet(os.path.join(sf001, "feed_snapshots.parquet"))
    src = str(tmp_path / "landed")
    landed = _land(snaps, src, 3, ["fetched_at", "feed_url"])
    landed.append((os.path.join(src, "part-again.parquet"), landed[0][1]))  # copies that land in a later micro-batch
    for path, chunk in landed:
        _write(spark, snaps.schema, path, chunk)
    q = publish_stream(spark, src, str(tmp_path / "wire"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    q.awaitTermination()
    streamed = spark.read.text(str(tmp_path / "wire")).select("value")
    batch = publish_batch(snaps)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_dedupe_of_an_empty_topic(spark, sf001, tmp_path):
    msgs = _messages(spark, sf001)
    src = str(tmp_path / "topic")
    msgs.limit(0).write.parquet(src)
    job = DedupeJob(spark, src, str(tmp_path / "job"))
    job.run_available()
    assert job.kept(msgs.limit(0)).count() == 0
