"""Drop re-sent adverts from the listing stream within a horizon of ingest time.

Per listing the first message is kept; a later one is kept only when its ingest time
is at least ``horizon`` after that of the listing's last kept message.

Messages may reach the stream out of ingest-time order.  A message therefore waits
until the watermark (the latest ingest time of earlier micro-batches less
``lateness``) has passed it, and messages are decided in order of ingest time,
partition and offset.  What a micro-batch has to know of a listing is its waiting
messages and its last kept one while that is within the horizon; both are handed on
with the decisions, in the files of the batch.

A message behind the watermark comes too late for that.  It marks its listing, and
the listing's messages are decided anew from the retained topic.  So the result is
the same however the stream is split and however late messages are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.functions.text import strip_text
from motorlot.operators import messages
from motorlot.streams.scoring import read_message_stream

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEPT = ["msg_partition", "msg_offset", "listing_id", "ingested_at"]
HOUR = 3_600_000_000  # in microseconds, as all times here
NEVER, ALWAYS = -(2**62), 2**62

# What a row of a batch's files is: a decision, a message that waits, the last kept
# message of a listing from an earlier batch, or a message that came too late.
DECISIONS = "msg_partition int, msg_offset long, listing_id string, at long, role string"


def keyed_messages(stream: DataFrame) -> DataFrame:
    """Parsed messages with a usable link and ingest time, keyed by listing id."""
    parsed = messages.parse_messages(stream, keep=("msg_partition", "msg_offset"))
    link = strip_text(F.col("link"))
    usable = parsed.where(link.isNotNull() & (link != "") & F.col("ingested_at").isNotNull())
    return usable.select("msg_partition", "msg_offset", F.sha2(link, 256).alias("listing_id"), F.unix_micros("ingested_at").alias("at"))


def _decide(rows: DataFrame, watermark: int, horizon: int) -> DataFrame:
    """Decide messages up to the watermark; each listing is read in order, one row at a time."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listing = last = None
        for batch in batches:
            places, roles = [], []
            columns = (batch.column(c).to_pylist() for c in ("listing_id", "at", "role"))
            for place, (listing_id, at, role) in enumerate(zip(*columns, strict=True)):
                if listing_id != listing:
                    listing, last = listing_id, None
                if role in ("kept", "last"):
                    role, last = "last", at
                elif role != "late":
                    role = "waiting" if at > watermark else "kept" if last is None or at >= last + horizon else "dropped"
                    last = at if role == "kept" else last
                if role != "dropped":
                    places.append(place)
                    roles.append(role)
            yield batch.take(pa.array(places, pa.int64())).set_column(4, "role", pa.array(roles, pa.string()))

    in_order = rows.repartition("listing_id").sortWithinPartitions("listing_id", "at", "msg_partition", "msg_offset")
    return in_order.mapInArrow(task, DECISIONS)


class DedupeJob:
    """Deduplicates the topic at ``source``; decisions and checkpoint are kept under ``root``."""

    def __init__(
        self, spark: SparkSession, source: str, root: str, lateness: int = HOUR, horizon: int = HOUR, max_files_per_trigger: int | None = None
    ) -> None:
        self.spark, self.source, self.root = spark, source, root
        self.lateness, self.horizon, self.max_files_per_trigger = lateness, horizon, max_files_per_trigger

    def _batch(self, number: int) -> DataFrame:
        if number < 0:
            return self.spark.createDataFrame([], DECISIONS)
        return self.spark.read.schema(DECISIONS).parquet(f"{self.root}/decisions/batch={number}")

    def _watermark(self, number: int) -> int:
        """How far a batch may decide: the latest message before it always waits, so it is among those handed on."""
        latest = self._batch(number - 1).where("role = 'waiting'").agg(F.max("at")).first()[0]
        return NEVER if latest is None else latest - self.lateness

    def _open(self, number: int) -> DataFrame:
        """What a batch hands on: waiting messages, and last kept ones that may still drop others."""
        recent = F.col("role").isin("kept", "last") & (F.col("at") + self.horizon > self._watermark(number))
        return self._batch(number).where((F.col("role") == "waiting") | recent)

    def _process(self, batch: DataFrame, number: int) -> None:
        decided = self._watermark(number - 1) if number else NEVER
        role = F.when(F.col("at") <= decided, "late").otherwise("new").alias("role")
        rows = keyed_messages(batch).select("*", role).unionByName(self._open(number - 1) if number else self._batch(-1))
        _decide(rows, self._watermark(number), self.horizon).write.mode("overwrite").parquet(f"{self.root}/decisions/batch={number}")

    def run_available(self) -> None:
        """Process all messages not read yet, then stop; a restart goes on from here."""
        stream = read_message_stream(self.spark, self.source, max_files_per_trigger=self.max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(self._process).option("checkpointLocation", f"{self.root}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()

    def kept(self, topic: DataFrame) -> DataFrame:
        """All kept messages so far, as if the stream had ended: waiting ones are decided too.

        ``topic`` holds the messages read so far; only those of listings with late ones are used.
        """
        try:
            decisions = self.spark.read.schema(f"{DECISIONS}, batch int").parquet(f"{self.root}/decisions")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            decisions = self._batch(-1).withColumn("batch", F.lit(None).cast("int"))  # nothing was read yet
        last = decisions.agg(F.max("batch")).first()[0]
        ended = _decide(self._open(-1 if last is None else last), ALWAYS, self.horizon)
        found = decisions.drop("batch").unionByName(ended).where("role = 'kept'")
        late = decisions.where("role = 'late'").select("listing_id").distinct()
        if not late.isEmpty():
            again = keyed_messages(topic).join(late, "listing_id", "left_semi").withColumn("role", F.lit("new"))
            corrected = _decide(again.select(*decisions.drop("batch").columns), ALWAYS, self.horizon)
            found = found.join(late, "listing_id", "left_anti").unionByName(corrected)
        return found.withColumn("ingested_at", F.timestamp_micros("at")).select(*KEPT)
