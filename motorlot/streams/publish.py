"""Publish normalised Ukrainian adverts to the wire as snapshots land.

Each micro-batch of landed snapshots is parsed, normalised and written as
JSON text under ``batch_id=<id>``; a retried batch overwrites its own
folder.  The keys of published snapshots are kept beside the messages, so a
copy that lands later isn't published again and the published set is the same
as the batch job's however the snapshots are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from motorlot.operators import feeds, messages, normalize
from motorlot.sources.feeds import read_feeds

SNAPSHOT_KEY = "feed_url string, fetched_at timestamp"


def publish_batch(snapshots: DataFrame) -> DataFrame:
    """Wire messages (``value``) of every normalised Ukrainian advert in ``snapshots``."""
    ua = normalize.normalize_listings(feeds.feed_items(snapshots), normalize.UA)
    return messages.wire_value(ua)


def publish_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start an ``availableNow`` stream from landed snapshots to JSON text under ``sink``."""
    if not checkpoint:
        raise ValueError("a checkpoint location is required")

    keys = f"{sink}/_published"  # readers of the sink skip names that start with an underscore

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        session.createDataFrame([], SNAPSHOT_KEY).write.mode("append").parquet(f"{keys}/batch_id=-1")
        before = session.read.schema(f"{SNAPSHOT_KEY}, batch_id long").parquet(keys).where(F.col("batch_id") != batch_id)
        new = batch.join(before.drop("batch_id"), ["feed_url", "fetched_at"], "left_anti").select(*batch.columns)
        publish_batch(new).write.mode("overwrite").text(f"{sink}/batch_id={batch_id}")
        batch.select("feed_url", "fetched_at").write.mode("overwrite").parquet(f"{keys}/batch_id={batch_id}")

    stream = read_feeds(spark, source, as_stream=True, max_files_per_trigger=max_files_per_trigger)
    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
