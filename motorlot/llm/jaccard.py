"""Exact Jaccard join of documents on word n-grams by vertical partitioning.

All n-grams stand in one global order, the order of their hashes, which is cut
into fragments.  Each fragment is counted by itself: once to learn which n-grams
repeat, and once to count the overlap of each candidate pair, which is then
summed over the fragments.  Two sets with a Jaccard similarity of at least t
share one of the first n - ceil(t * n) + 1 n-grams of either set in any fixed
order, so only those few are grouped.  N-grams that many documents hold come
last in that order; the order is the same for all documents, hence exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from motorlot.llm import slots
from motorlot.llm.links import linked_classes, similar_pairs
from motorlot.llm.store import discard, stored
from motorlot.llm.words import hashed_words, shingles, slices

# Text that is hashed at once; hashing takes some fifty times as much memory.
SLICE_BYTES = 1 << 18
# An n-gram in this many documents or more counts as common and comes last in the order.
COMMON = 16


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """Slices of the input with each document's set and the set's 64-bit identity."""
    for batch in slices(batches, "text", SLICE_BYTES):
        words, bounds = hashed_words(batch.column("text"))
        sets = [shingles(words[a:b], width) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        sums = [(s ^ (s >> np.uint64(29))).sum(dtype=np.uint64) ^ (s * s).sum(dtype=np.uint64) for s in sets]
        yield batch, sets, np.array(sums, np.uint64).view(np.int64)


def _lists(parts: list[np.ndarray], kind: type) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, parts)]), pa.int32()), pa.array(np.concatenate(parts).astype(kind, copy=False)))


def _scan(bits: int, width: int):
    """A row for each document's set (size and identity), and rows of packed n-grams by fragment."""
    names = ["doc_id", "n_shingles", "set_id", "fragment", "payload"]

    def packed(grams: list[np.ndarray]) -> pa.RecordBatch:
        fragment, payload = slots.pack(grams, bits)
        none = pa.nulls(len(fragment), pa.int64())
        return pa.record_batch([none, none, none, fragment, payload], names)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: list[np.ndarray] = []
        for batch, sets, ids in _sets(batches, width):
            none = pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids), *none], names)
            grams += sets
            if sum(map(len, grams)) >= slots.FLUSH:
                yield packed(grams)
                grams = []
        if grams:
            yield packed(grams)

    return task


def _prefixes(tables, percent: int, width: int):
    """The repeated n-grams that a set has to share with any similar one, with their places in its order."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, common = tables.value
        for batch, sets, ids in _sets(batches, width):
            keys, places = [], []
            for s in sets:
                late = slots.held(common, s)
                first = np.concatenate([np.flatnonzero(~late), np.flatnonzero(late)])[: len(s) - -(-percent * len(s) // 100) + 1]
                place = np.flatnonzero(slots.held(shared, s[first]))
                keys.append(s[first[place]].view(np.int64))
                places.append(place)
            n = pa.array([len(s) for s in sets], pa.int64())
            yield pa.record_batch([batch.column("doc_id"), pa.array(ids), n, _lists(keys, np.int64), _lists(places, np.int32)], ["doc_id", "member", "n", "keys", "places"])

    return task


def _fragments(wanted, count: int, width: int):
    """The wanted sets, cut at the fragment borders of the global order."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.arange(1, count, dtype=np.uint64) * np.uint64((1 << 64) // count)
        for _, sets, ids in _sets(batches, width):
            for k in np.flatnonzero(slots.held(wanted.value, ids)):
                parts = np.split(sets[k].view(np.int64), np.searchsorted(sets[k], borders))
                columns = [np.full(count, ids[k]), np.arange(count, dtype=np.int32), _lists(parts, np.int64), np.full(count, len(sets[k]))]
                yield pa.record_batch(columns, ["member", "fragment", "grams", "n"])

    return task


def similar_classes(docs: DataFrame, width: int = 5, percent: int = 80, fragments: int = 8) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` of every document.

    Two documents link when their sets of ``width``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    doc_id that links reach.  A text of fewer words counts as one n-gram.  NULL,
    empty and blank texts have none and link with nothing.  Documents with equal
    sets are one member throughout, however many there are.  A document without
    doc_id links like any other, and gets the component's smallest known one.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    bits = slots.fragment_bits(int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scan = stored(texts.mapInArrow(_scan(bits, width), f"doc_id long, n_shingles long, set_id long, {slots.PACKED}"), "shingles")
    sets = stored(scan.where("payload is null").select("doc_id", "n_shingles", "set_id"), "sets")
    tables = spark.sparkContext.broadcast(slots.tables(scan.where("payload is not null"), bits, 2, COMMON))
    discard(scan)

    first = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    prefixes = texts.mapInArrow(_prefixes(tables, percent, width), "doc_id long, member long, n long, keys array<long>, places array<int>")
    groups = (
        prefixes.where("size(keys) > 0")
        .join(first, "doc_id", "left_semi")
        .select("member", "n", F.inline(F.arrays_zip("keys", "places")))
        .withColumnsRenamed({"keys": "key", "places": "place"})
    )

    def possible(x: str, y: str) -> Column:
        """The n-grams from the shared one onwards suffice for the overlap that the sizes call for."""
        rest = F.least(*(F.col(f"{s}.n") - F.col(f"{s}.place") for s in (x, y)))
        return rest * (100 + percent) >= percent * (F.col(f"{x}.n") + F.col(f"{y}.n"))

    def linked(pairs: DataFrame) -> DataFrame:
        members = pairs.select(F.explode(F.array("a", "b")).alias("member"))
        wanted = spark.sparkContext.broadcast(slots.tables(members.mapInArrow(slots.pack_column("member", bits), slots.PACKED), bits, 1)[0])
        pieces = texts.mapInArrow(_fragments(wanted, fragments, width), "member long, fragment int, grams array<long>, n long")
        return similar_pairs(pairs, pieces.where("size(grams) > 0").dropDuplicates(["member", "fragment"]), percent)

    classes = linked_classes(groups, possible, linked)
    placed = sets.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
    placed = placed.withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    named = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(named, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
