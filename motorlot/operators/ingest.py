"""Merge normalised feed versions into the listings store.

The store is an append-only version log.  New versions are written under a
batch identity (``batch_id=<id>`` folders); writing a batch replaces that
folder only, so a retried or repeated batch replaces itself.  Versions
already appended by another batch (same feed, fetch time and item
position) are not appended again.

Current listings of a merged log are chosen by ingest time.  At the same
instant a stored version beats a new one; stored versions then prefer the
larger ``seq``, new ones the larger feed URL, then item position.  The
choice is an aggregation (``max_by``) combined map-side, so a hot advert
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motorlot.operators import feeds, normalize
from motorlot.operators.listings import VERSION_COLUMNS, latest_by, stored_versions
from motorlot.session import checkpoint_root

ITEM_KEY = ["feed_url", "fetched_at", "item_pos"]


def parse_batch(snapshots: DataFrame, markets: Sequence[str] = ("ua", "pl")) -> DataFrame:
    """Parsed rows (items and rejects) of the distinct snapshots of the given markets."""
    wanted = F.lit(False)
    for m in markets:
        wanted = wanted | (feeds.market_of(F.col("feed_url")) == m)
    return feeds.parse_snapshots(feeds.distinct_snapshots(snapshots.where(wanted)))


def versions_of(parsed: DataFrame, markets: Sequence[str] = ("ua", "pl")) -> DataFrame:
    """New listing versions of parsed rows, ``ingested_at`` = the snapshot's fetch time.

    Besides the listing columns they carry ``feed_url`` and ``item_pos`` for
    provenance and tie-breaking.
    """
    items = feeds.items_of(parsed)
    versions = None
    for m in markets:
        part = normalize.normalize_listings(items, normalize.MARKETS[m])
        versions = part if versions is None else versions.unionByName(part)
    return versions.withColumn("ingested_at", F.col("fetched_at")).select("listing_id", *VERSION_COLUMNS, "feed_url", "item_pos")


def new_versions(snapshots: DataFrame, markets: Sequence[str] = ("ua", "pl")) -> tuple[DataFrame, DataFrame]:
    """``(versions, rejects)`` of a batch of snapshots (lazy; stage ``parse_batch``
    first when both are needed, so bodies are parsed once)."""
    parsed = parse_batch(snapshots, markets)
    return versions_of(parsed, markets), feeds.rejects_of(parsed)


def _stored_order() -> Column:
    return F.struct(
        F.col("ingested_at"),
        F.lit(1).alias("stored"),
        F.col("seq").alias("seq"),
        F.lit(None).cast("string").alias("feed_url"),
        F.lit(None).cast("int").alias("item_pos"),
    )


def _new_order() -> Column:
    return F.struct(
        F.col("ingested_at"),
        F.lit(0).alias("stored"),
        F.lit(None).cast("bigint").alias("seq"),
        F.col("feed_url"),
        F.col("item_pos"),
    )


def ordered_stored(stored: DataFrame) -> DataFrame:
    """Stored versions with their merge order.

    Copies sharing a ``seq`` are identical and tie in the order, so the
    aggregation that picks current rows absorbs them without a dedupe.
    """
    return stored.select("listing_id", *VERSION_COLUMNS, _stored_order().alias("_order"))


def ordered_new(versions: DataFrame) -> DataFrame:
    return versions.select("listing_id", *VERSION_COLUMNS, _new_order().alias("_order"))


def current_by_ingest(ordered: DataFrame, keep_order: bool = False) -> DataFrame:
    """One row per listing: the version with the largest merge order."""
    cols = [*VERSION_COLUMNS, "_order"] if keep_order else VERSION_COLUMNS
    return latest_by(ordered, "listing_id", "_order", cols)


def merge_current(stored: DataFrame, versions: DataFrame, keep_order: bool = False) -> DataFrame:
    """Current listings of ``stored`` versions plus new ``versions``."""
    return current_by_ingest(ordered_stored(stored).unionByName(ordered_new(versions)), keep_order)


def content_batch_id(snapshots: DataFrame) -> str:
    """A batch identity from the snapshot keys, so the same snapshots always
    map to the same batch (one small aggregate over two columns)."""
    keys = feeds.distinct_snapshots(snapshots.select("feed_url", "fetched_at"))
    h = F.xxhash64(F.col("feed_url"), F.col("fetched_at"))
    row = keys.agg(F.count(F.lit(1)).alias("n"), F.sum(h.cast("decimal(38,0)")).alias("s")).first()
    return f"{int(row['n'])}-{abs(int(row['s'] or 0)) % (1 << 64):016x}"


def number_rows(df: DataFrame, order: Sequence[str], start: Column | int, name: str = "seq") -> DataFrame:
    """Add consecutive numbers ``start, start+1, ...`` in ``order``, without one global sort task.

    Rows are range-partitioned by the order, counted per partition (one
    small row each) and numbered locally; offsets come from the counts.
    The partitioned rows are checkpointed first so both passes see the
    same partitioning.
    """
    checkpoint_root(df.sparkSession)
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    ranged = df.repartitionByRange(parts, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    start_col = F.lit(start) if isinstance(start, int) else start
    numbered = local.join(F.broadcast(offsets), "_pid").withColumn(name, (start_col + F.col("_offset") + F.col("_local") - 1).cast("bigint"))
    return numbered.drop("_pid", "_local", "_offset")


class VersionLog:
    """The listings store: a stored version table plus appended batches.

    ``stored`` is the existing log (read-only here); appended batches live
    under ``root`` as ``batch_id=<id>`` folders with the version columns,
    ``seq`` and the feed provenance (``feed_url``, ``fetched_at``,
    ``item_pos``).
    """

    def __init__(self, spark: SparkSession, stored: DataFrame, root: str) -> None:
        self.spark, self.stored, self.root = spark, stored, root

    def appended(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.root)
        except Exception as err:  # no batch written yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def append(self, versions: DataFrame, batch_id: str) -> None:
        """Append a batch of new versions; re-appending a batch replaces it."""
        prior = self.appended()
        fresh = versions.withColumn("fetched_at", F.col("ingested_at"))
        base = self.stored.agg(F.max("seq")).first()[0] or 0
        if prior is not None:
            others = prior.where(F.col("batch_id").cast("string") != F.lit(str(batch_id)))
            base = max(base, others.agg(F.max("seq")).first()[0] or 0)
            span = fresh.agg(F.unix_micros(F.min("fetched_at")).alias("lo"), F.unix_micros(F.max("fetched_at")).alias("hi")).first()
            if span["lo"] is not None:
                # Only appended rows fetched within this batch's span can be the same items.
                lo, hi = F.timestamp_micros(F.lit(span["lo"])), F.timestamp_micros(F.lit(span["hi"]))
                seen = others.where(F.col("fetched_at").between(lo, hi)).select(*ITEM_KEY)
                fresh = fresh.join(seen, ITEM_KEY, "left_anti")
        numbered = number_rows(fresh, ["fetched_at", "feed_url", "item_pos"], int(base) + 1)
        out = numbered.select("listing_id", "seq", *VERSION_COLUMNS, *ITEM_KEY)
        out.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def versions(self) -> DataFrame:
        """Every version once: stored rows (origin 'stored') and appended ones ('feed')."""
        stored = stored_versions(self.stored).select("listing_id", "seq", *VERSION_COLUMNS, F.lit("stored").alias("origin"))
        prior = self.appended()
        if prior is None:
            return stored
        added = prior.select("listing_id", "seq", *VERSION_COLUMNS, F.lit("feed").alias("origin"))
        return stored.unionByName(added)

    def current(self) -> DataFrame:
        """Current listings by ingest time with the store's tie rules."""
        ordered = ordered_stored(self.stored)
        prior = self.appended()
        if prior is not None:
            ordered = ordered.unionByName(ordered_new(prior))
        return current_by_ingest(ordered)

