"""Connected components by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from motorlot.llm.store import stored


def union_find(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the edges a-b, and the smallest node reachable from each."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root != root[root]).any():
            root = root[root]
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
    return nodes, nodes[root]


def _task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The components of one task's edges, as edges from each node to its smallest."""
    parts = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches if b.num_rows]
    if parts:
        nodes, roots = union_find(*(np.concatenate(side) for side in zip(*parts, strict=True)))
        own = nodes != roots
        yield pa.record_batch({"a": nodes[own], "b": roots[own]})


def components(edges: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """``node``, ``component`` for every node with an edge to another one.

    ``edges`` has long columns ``a`` and ``b`` in any order, repeats and loops
    allowed; ``component`` is the smallest node that links reach.  Each task
    unites the edges it holds (at most about ``edges_per_task``).  Nodes that
    then have several roots tie those roots together, roots that are nodes
    elsewhere pass on their own root, and the next turn starts from these
    edges, until every node has one final root.
    """
    edges = stored(edges.where("a != b").select("a", "b"), "edges")
    while True:
        tasks = edges.count() // edges_per_task + 1
        roots = stored(edges.repartition(tasks, F.col("b")).mapInArrow(_task, "a long, b long"), "roots")
        if tasks > 1:
            lowest = roots.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high")).where("low is not null")
            onward = lowest.select(F.col("a").alias("b"), F.col("low").alias("next"))
            moved = (
                roots.join(lowest, "a")
                .join(onward, "b", "left")
                .select("a", "b", "low", "next", ((F.col("low") != F.col("high")) | F.col("next").isNotNull()).alias("open"))
            )
            moved = stored(moved, "moved")
            if moved.where("open").limit(1).count():
                ties = F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")), F.struct("a", F.col("next").alias("b")))
                edges = stored(moved.select(F.inline(ties)).where("a != b").distinct(), "edges")
                continue
        return roots.select(F.col("a").alias("node"), F.col("b").alias("component")).distinct()
