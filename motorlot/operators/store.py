"""A listings store that lasts between ingest runs.

Each run adds what is new in a batch of feed snapshots and becomes the next version
of the store.  Its files go to a folder of their own; one last row in the history
makes them part of the store.  So readers never see half a run, a run that failed
left the store as it was, and every earlier version stays readable.

One run at a time may write to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.operators import feeds, ingest
from motorlot.operators.listings import VERSION_COLUMNS
from motorlot.session import work_dir

LISTING = ["market", "listing_id"]
ORDER = ["ingested_at", "feed_url", "item_pos"]
COUNTS = ["snapshots", "rejects", "versions_added", "listings_added", "listings_replaced", "listings_total"]
HISTORY = f"version long, market string, {', '.join(f'{c} long' for c in COUNTS)}, added string, current string"


class ListingStore:
    """The store under the folder ``root``, empty at first.

    A listing belongs to one market; the same link in two markets is two listings.
    The current version of a listing is the one fetched last, then the one with the
    larger feed URL, then the one further down in its feed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def history(self) -> DataFrame:
        """One row per run and market: the counts of :meth:`ingest` and where its files are."""
        try:
            return self.spark.read.schema(HISTORY).parquet(f"{self.root}/history")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], HISTORY)

    def version(self) -> int:
        """The number of runs so far."""
        return self.history().agg(F.max("version")).first()[0] or 0

    def versions(self, version: int | None = None) -> DataFrame | None:
        """All listing versions that the store held after a run (by default the last); None if it was empty."""
        runs = self.history() if version is None else self.history().where(F.col("version") <= version)
        folders = [r.added for r in runs.where("added is not null").select("added").distinct().collect()]
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in folders]) if folders else None

    def current(self, version: int | None = None) -> DataFrame | None:
        """Current listings after a run (by default the last); None if the store was empty.

        ``since`` is the run that brought the version shown, ``first`` the one that brought the listing.
        """
        runs = self.history().where("current is not null")
        runs = runs if version is None else runs.where(F.col("version") <= version)
        last = runs.agg(F.max_by("current", "version")).first()[0]
        return self.spark.read.parquet(f"{self.root}/{last}") if last else None

    def changes(self, before: int, after: int | None = None) -> DataFrame | None:
        """Listings whose current version came between two runs: ``change`` is 'added' or 'replaced'."""
        current = self.current(after)
        change = F.when(F.col("first") > before, "added").otherwise("replaced").alias("change")
        return current.where(F.col("since") > before).select(*LISTING, change) if current else None

    def ingest(self, snapshots: DataFrame, markets: Sequence[str] = tuple(ingest.normalize.MARKETS)) -> int:
        """Add the versions that the store lacks, write the new current listings, and return the store's new version.

        Snapshots stored twice count once.  Those that are no feed are kept under
        ``rejects`` with the reason.  A run without new versions writes no listings.
        """
        version = self.version() + 1
        folder = f"runs/{version}-{uuid.uuid4().hex[:12]}"
        parsed = _written(ingest.parse_batch(snapshots, markets), work_dir(self.spark, "parsed"))
        rejects = _written(feeds.rejects_of(parsed), f"{self.root}/{folder}/rejects")
        added = _written(self._lacking(ingest.versions_of(parsed, markets)), f"{self.root}/{folder}/versions")

        market = feeds.market_of(F.col("feed_url")).alias("market")
        counts = [
            snapshots.select("feed_url", "fetched_at").distinct().groupBy(market).agg(F.count("*").alias("snapshots")),
            rejects.groupBy(market).agg(F.count("*").alias("rejects")),
            added.groupBy("market").agg(F.count("*").alias("versions_added")),
        ]
        grown = not added.isEmpty()
        current = _written(self._merged(added, version), f"{self.root}/{folder}/current") if grown else self.current()
        if current:
            is_new, is_shown = F.col("first") == version, F.col("since") == version
            totals = F.count_if(is_new), F.count_if(is_shown & ~is_new), F.count("*")
            counts.append(current.groupBy("market").agg(*[t.alias(c) for t, c in zip(totals, COUNTS[3:], strict=True)]))
        report = self.spark.createDataFrame([(m,) for m in markets], "market string")
        for count in counts:
            report = report.join(count, "market", "left")
        places = [F.lit(f"{folder}/{name}" if grown else None).cast("string").alias(column) for name, column in (("versions", "added"), ("current", "current"))]
        filled = [F.coalesce(c, F.lit(0)).alias(c) if c in report.columns else F.lit(0).cast("long").alias(c) for c in COUNTS]
        row = report.select(F.lit(version).cast("long").alias("version"), "market", *filled, *places)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/history")  # one file, so it appears whole or not at all
        return version

    def _lacking(self, versions: DataFrame) -> DataFrame:
        """The versions that no earlier run added; only those fetched in the same span are compared."""
        stored = self.versions()
        span = versions.agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last")).first()
        if stored is None or span["first"] is None:
            return versions
        same_span = stored.where(F.col("ingested_at").between(F.lit(span["first"]), F.lit(span["last"])))
        return versions.join(same_span.select(*ORDER), ORDER, "left_anti")

    def _merged(self, added: DataFrame, version: int) -> DataFrame:
        """The current listings with the added versions among them."""
        numbers = F.lit(version).alias("since"), F.lit(version).alias("first")
        candidates, before = added.select("*", *numbers), self.current()
        if before:
            candidates = candidates.unionByName(before)
        shown = [c for c in VERSION_COLUMNS if c != "market"] + [c for c in ORDER if c not in VERSION_COLUMNS] + ["since"]
        latest = F.max_by(F.struct(*shown), F.struct(*ORDER)).alias("latest")
        return candidates.groupBy(*LISTING).agg(latest, F.min("first").alias("first")).select(*LISTING, "latest.*", "first")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
