"""Links between 64-bit fingerprints that differ in few bits, by vantage-point trees.

A node of a tree has a vantage point and a radius.  Fingerprints within the radius
go to its inner branch, all others to the outer one.  By the triangle inequality two
fingerprints at most r apart can only be parted if the outer one lies within
radius + r; such a one visits the inner branch too.  So both meet in some shard,
and each shard is searched by itself.

Fingerprints of unrelated texts all differ in about half of their bits.  Balls don't
separate such points when r is large against the spread of the distances, so each
tree measures the Hamming distance on a segment of the bits only.  Two fingerprints
that differ in few bits are closer still on at least one segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from motorlot.llm.graph import union_find
from motorlot.llm.words import mix

SEGMENTS = 3
# Fingerprints that the upper levels of the trees are fitted on: this many, or up to twice as many.
SAMPLE = 1 << 16
# A node takes its vantage point and radius from the sample if it has this many members there.
LEAST = 8
# Distances that a task holds at a time.
CELLS = 1 << 21


def segments(distance: int) -> list[tuple[np.uint64, int]]:
    """Masks of the segments, each with the distance to search there.

    The distances plus one add up to more than ``distance``, so two fingerprints
    that are further apart on every segment differ in more bits altogether.
    """
    count = min(SEGMENTS, distance + 1)
    borders = [64 * k // count for k in range(count + 1)]
    reaches = [(distance + 1 + k) // count - 1 for k in range(count)]
    return [(np.uint64((1 << b) - (1 << a)), reach) for a, b, reach in zip(borders[:-1], borders[1:], reaches, strict=True)]


def split(nodes: np.ndarray, fitted: tuple[np.ndarray, np.ndarray], mask: np.uint64, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of nodes; below the fitted levels any point serves, with about half the segment as its radius."""
    points, radii = mix(nodes.astype(np.uint64)), np.full(len(nodes), (int(mask).bit_count() - reach) // 2 - 1)
    known = np.flatnonzero(nodes < len(fitted[0]))
    known = known[fitted[1][nodes[known]] >= 0]
    points[known], radii[known] = fitted[0][nodes[known]], fitted[1][nodes[known]]
    return points, radii


def fit(sample: np.ndarray, mask: np.uint64, reach: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage points and radii of a tree's upper nodes; the node k has the branches 2k + 1 and 2k + 2.

    The vantage point is a member of the node, another one on each level.  The
    radius is such that both branches get equally many rows, visitors included.
    """
    levels = min(levels, int(log2(max(len(sample), 1))))
    points, radii = np.zeros(2**levels - 1, np.uint64), np.full(2**levels - 1, -1)
    nodes = np.zeros(len(sample), np.int64)
    for level in range(levels):
        order = np.argsort(mix(sample + np.uint64(level)))
        sample, nodes = sample[order], nodes[order]
        found, first, place, count = np.unique(nodes, return_index=True, return_inverse=True, return_counts=True)
        apart = np.bitwise_count((sample ^ sample[first][place]) & mask)
        by_distance = np.lexsort((apart, nodes))
        middle = by_distance[np.cumsum(count) - count + (count - 1) // 2]
        large = count >= LEAST
        points[found[large]], radii[found[large]] = sample[first[large]], np.maximum(apart[middle[large]].astype(int) - (reach + 1) // 2, 0)
        at, radius = split(nodes, (points, radii), mask, reach)
        nodes = 2 * nodes + 1 + (np.bitwise_count((sample ^ at) & mask) > radius)
    return points, radii


def shards(prints: np.ndarray, fitted: tuple[np.ndarray, np.ndarray], mask: np.uint64, reach: int, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each fingerprint, and one more row for each inner branch that it visits."""
    nodes = np.zeros(len(prints), np.int64)
    for _ in range(levels):
        points, radii = split(nodes, fitted, mask, reach)
        apart = np.bitwise_count((prints ^ points) & mask)
        visits = (apart > radii) & (apart <= radii + reach)
        nodes = np.concatenate([2 * nodes + 1 + (apart > radii), 2 * nodes[visits] + 1])
        prints = np.concatenate([prints, prints[visits]])
    return nodes, prints


def close(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie together all fingerprints of a shard which chains of close pairs join; fewer than its members."""
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    step = max(1, CELLS // max(len(prints), 1))
    for k in range(0, len(prints), step):
        near = np.bitwise_count(prints[k : k + step, None] ^ prints[None, k:]) <= distance
        row, column = np.nonzero(near)
        other = row != column
        if other.any():
            a, b = union_find(np.concatenate([a, row[other] + k]), np.concatenate([b, column[other] + k]))
    return prints[a].view(np.int64), prints[b].view(np.int64)


def near_links(prints: DataFrame, distance: int, shard_size: int = 1024, block: int = 1 << 14) -> DataFrame:
    """``a``, ``b``: links of distinct longs in the column ``fingerprint`` that differ in ``distance`` bits or fewer.

    Not every close pair is listed, but chains of links join exactly those that
    chains of close pairs join.  Trees are as deep as shards of about ``shard_size``
    rows need.  A shard that holds more than ``block`` all the same, since many
    fingerprints agree on a segment, is cut into blocks that meet in pairs.
    """
    spark, count = prints.sparkSession, prints.count()
    levels = ceil(1.3 * log2(max(count / shard_size, 1)))  # a visitor for every sixth row makes branches larger than half
    picked = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(max(count // SAMPLE, 1))) == 0).toPandas()["fingerprint"]
    sample = np.sort(picked.to_numpy(np.int64).view(np.uint64))
    trees = spark.sparkContext.broadcast([(fit(sample, mask, reach, levels), mask, reach, levels) for mask, reach in segments(distance)])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy().view(np.uint64)
            for k, tree in enumerate(trees.value):
                nodes, rows = shards(own, *tree)
                yield pa.record_batch([pa.array(nodes * SEGMENTS + k), pa.array(rows.view(np.int64))], ["shard", "fingerprint"])

    def search(shard: pa.Table) -> pa.Table:
        a, b = close(shard.column("fingerprint").to_numpy().view(np.uint64), distance)
        return pa.table({"a": a, "b": b})

    rows = prints.select("fingerprint").mapInArrow(dealt, "shard long, fingerprint long")
    large = rows.groupBy("shard").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    placed = rows.join(large, "shard", "left").withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)))
    keys = F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    return met.select("shard", *keys, "fingerprint").groupBy("shard", "low", "high").applyInArrow(search, "a long, b long")
