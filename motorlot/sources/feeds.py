"""Read landed feed snapshots, in batch or as a stream.

Snapshots are landed either as a table ``(feed_url, fetched_at, body)`` or
as raw XML files, one poll per file.  Raw files are read whole, and their
provenance comes from the file metadata: the file path stands for the
feed and its modification time for the fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot import schemas
from motorlot.sources.tables import stream_source_path


def read_feeds(spark: SparkSession, path: str, as_stream: bool = False, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Snapshots as ``feed_url, fetched_at, body``."""
    if fmt == "text":
        reader = spark.readStream if as_stream else spark.read
        reader = reader.format("text").option("wholetext", "true")
        if as_stream and max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        raw = reader.load(path)
        return raw.select(
            F.col("_metadata.file_path").alias("feed_url"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.col("value").alias("body"),
        )
    if as_stream:
        reader = spark.readStream.schema(schemas.FEED_SNAPSHOTS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.format(fmt).load(stream_source_path(path))
    return spark.read.schema(schemas.FEED_SNAPSHOTS).format(fmt).load(path)
