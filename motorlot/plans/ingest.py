"""Ingest jobs: landed feed snapshots into the listings store, batch and stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.operators import feeds, ingest, messages
from motorlot.operators.listings import VERSION_COLUMNS
from motorlot.operators.store import COUNTS, ListingStore
from motorlot.plans.common import new_table_path, start, table, write_and_read, write_current
from motorlot.sources.tables import table_path
from motorlot.streams.ingest import FeedIngestStream

CURRENT_COLUMNS = ["listing_id", *VERSION_COLUMNS]


def _run_batch(spark: SparkSession, folder: str, markets: tuple[str, ...], work: str, publish: bool = False):
    """Parse, quarantine, append and merge one batch of landed snapshots."""
    snapshots = table(spark, folder, "feed_snapshots")
    stored = table(spark, folder, "listing_versions").where(F.col("market").isin(*markets))
    staged = write_and_read(ingest.parse_batch(snapshots, markets), f"{work}/staged")  # bodies parsed once
    versions = ingest.versions_of(staged, markets).persist()
    write_and_read(feeds.rejects_of(staged), f"{work}/rejects")
    log = ingest.VersionLog(spark, stored, f"{work}/versions")
    log.append(versions, ingest.content_batch_id(snapshots))
    versions.unpersist()
    if publish:
        appended = log.appended().where(F.col("market") == "ua")
        appended.select(messages.wire_json("ingested_at").alias("value")).write.mode("overwrite").text(f"{work}/wire")
    return log


def upsert_listing_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The version log after appending the feeds' versions under their batch identity."""
    start(spark)
    work = new_table_path(spark, "upsert")
    log = _run_batch(spark, folder, ("ua", "pl"), work)
    return log.versions().drop("seq")


def ingest_feed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ingest of both markets; writes the current listings as a new table."""
    start(spark)
    work = new_table_path(spark, "ingest")
    log = _run_batch(spark, folder, ("ua", "pl"), work)
    return write_current(log.current().select(*CURRENT_COLUMNS), f"{work}/current")


def ingest_ua_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Ukrainian ingest: listings merged into the Ukrainian store, adverts published to the wire."""
    start(spark)
    work = new_table_path(spark, "ingest_ua")
    log = _run_batch(spark, folder, ("ua",), work, publish=True)
    return write_and_read(log.current().select(*CURRENT_COLUMNS), f"{work}/current")


def ingest_pl_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Polish ingest: listings priced in złoty merged into the Polish store."""
    start(spark)
    work = new_table_path(spark, "ingest_pl")
    log = _run_batch(spark, folder, ("pl",), work)
    return write_and_read(log.current().select(*CURRENT_COLUMNS), f"{work}/current")


def ingest_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous ingest of landed snapshots into the store, stopped and resumed once."""
    start(spark)
    work = new_table_path(spark, "ingest_stream")
    job = FeedIngestStream(spark, table_path(folder, "feed_snapshots"), table(spark, folder, "listing_versions"), work)
    job.run_available()
    job.run_available()
    return job.current().select(*CURRENT_COLUMNS)


# The first moment of each run's snapshots; the last run takes up the one before again.
SCHEDULE = [None, "2024-02-01", "2024-03-01"]


def run_ingest_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ingest runs on one lasting store, the last of them repeated, with what each run added and replaced."""
    start(spark)
    store = ListingStore(spark, new_table_path(spark, "store"))
    snapshots = table(spark, folder, "feed_snapshots")
    months = list(zip(SCHEDULE, [*SCHEDULE[1:], None], strict=True))
    for first, end in [*months, months[-1]]:
        after = F.lit(True) if first is None else F.col("fetched_at") >= F.lit(first).cast("timestamp")
        before = F.lit(True) if end is None else F.col("fetched_at") < F.lit(end).cast("timestamp")
        store.ingest(snapshots.where(after & before))
    return store.history().select(F.col("version").cast("int").alias("run"), "market", *COUNTS)
