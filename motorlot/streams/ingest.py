"""Continuous ingest of landed feed snapshots into the listings store.

Each micro-batch is handled by ``foreachBatch`` as one idempotent unit:
its rejects and new versions are written under the batch id (a retried
batch overwrites its own folders), and the versions get arrival keys
(``seq``) after those already in the store, exactly as a batch append.  The current listings are kept like a
log-structured table: every ``compact_every`` batches a new base snapshot
``base/v=<batch id>`` is written from the previous base plus the versions
appended since; in between, readers resolve the latest base together with
the newer version folders.  A micro-batch therefore writes only its own
rows, and the full rewrite is amortised over several batches.

Current rows are chosen by a merge order that does not depend on arrival
(ingest time, then the store's tie rules), so late snapshots and any split
into micro-batches give the same current listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot import schemas
from motorlot.operators import feeds, ingest
from motorlot.operators.listings import VERSION_COLUMNS
from motorlot.sources.tables import stream_source_path

ORDERED = ["listing_id", *VERSION_COLUMNS, "_order"]


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


class FeedIngestStream:
    """Checkpointed ingest of snapshot files landing under ``source``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        stored: DataFrame,
        root: str,
        max_files_per_trigger: int | None = None,
        compact_every: int = 10,
    ) -> None:
        self.spark, self.source, self.stored, self.root = spark, source, stored, root
        self.max_files_per_trigger = max_files_per_trigger
        self.compact_every = max(1, compact_every)
        self.checkpoint = f"{root}/checkpoint"

    def _base_before(self, batch_id: int) -> tuple[DataFrame, int]:
        """The latest base snapshot older than ``batch_id`` and its id (-1: the stored log)."""
        bases = _read_or_none(self.spark, f"{self.root}/base")
        if bases is not None:
            last = bases.where(F.col("v") < batch_id).agg(F.max("v")).first()[0]
            if last is not None:
                return bases.where(F.col("v") == last).select(*ORDERED), int(last)
        stored = ingest.current_by_ingest(ingest.ordered_stored(self.stored), keep_order=True)
        return stored.select(*ORDERED), -1

    def _versions_between(self, after: int, upto: int | None) -> DataFrame | None:
        versions = _read_or_none(self.spark, f"{self.root}/versions")
        if versions is None:
            return None
        cond = F.col("batch_id") > after
        if upto is not None:
            cond = cond & (F.col("batch_id") <= upto)
        return ingest.ordered_new(versions.where(cond))

    def _resolve(self, base: DataFrame, newer: DataFrame | None) -> DataFrame:
        merged = base if newer is None else base.unionByName(newer)
        return ingest.current_by_ingest(merged, keep_order=True).select(*ORDERED)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = ingest.parse_batch(batch).persist()  # one parse for rejects and versions
        try:
            feeds.rejects_of(parsed).write.mode("overwrite").parquet(f"{self.root}/rejects/batch_id={batch_id}")
            log = ingest.VersionLog(self.spark, self.stored, f"{self.root}/versions")
            log.append(ingest.versions_of(parsed), str(batch_id))
        finally:
            parsed.unpersist()
        if batch_id % self.compact_every == 0:
            base, base_id = self._base_before(batch_id)
            current = self._resolve(base, self._versions_between(base_id, batch_id))
            current.write.mode("overwrite").parquet(f"{self.root}/base/v={batch_id}")

    def run_available(self) -> None:
        """Process every landed file not yet committed, then stop."""
        reader = self.spark.readStream.schema(schemas.FEED_SNAPSHOTS)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        stream = reader.parquet(stream_source_path(self.source))
        query = (
            stream.writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

    def current(self) -> DataFrame:
        """Current listings: the latest base plus the versions appended after it."""
        base, base_id = self._base_before(1 << 62)
        return self._resolve(base, self._versions_between(base_id, None)).drop("_order")
