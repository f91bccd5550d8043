"""Exact top-k search by distributed histogram selection.

Every query is scored against every vector, one block of queries at a time.  A
query's results are the first k rows in the order (score descending, id
ascending).  The score of the k-th row is located by counting scores in a global
histogram and cutting the bin that holds it again, until the bin is one score
wide; rows that tie with it are told apart by their ids in the same way.  One last
pass then keeps exactly those rows, so no task ever holds or sorts a query's
candidates, however many of them tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from motorlot.llm.store import stored
from motorlot.session import work_dir

BINS = 256
# Queries in a block; their vectors and bounds are what each task receives.
BLOCK = 4096
# Scores a task holds at a time.
CELLS = 1 << 21
_LONG = 2**63 - 1


def quantized(ids: pa.Array, vectors: pa.Array, scale: int, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and floor(scale * component) of the usable vectors, in ``width`` columns with zeros for missing ones."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(vectors)), lengths)
    good = vectors.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False)
    good[row[~np.isfinite(values)]] = False
    width = int(lengths.max(initial=0)) if width is None else width
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(vectors), width))
    used = (column < width) & good[row]
    out[row[used], column[used]] = np.floor(scale * values[used])
    return pc.fill_null(ids, 0).to_numpy(zero_copy_only=False)[good], out[good]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of all rows; those beyond 64 bits stop at the largest or smallest long."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(a.shape[1], 1) < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = [np.array([int(x) for x in m.ravel()], object).reshape(m.shape) for m in (a, b)]
    return np.clip(whole[0] @ whole[1].T, -_LONG - 1, _LONG).astype(np.int64)


def _scored(batches: Iterator[pa.RecordBatch], queries, scale: int):
    """Blocks of scores: first query, candidate ids, scores, and which cells aren't the query itself."""
    ids, vectors = queries.value
    for batch in batches:
        found, rows = quantized(batch.column("id"), batch.column("vector"), scale, vectors.shape[1])
        step = max(1, CELLS // max(len(ids), 1))
        for k in range(0, len(found), step):
            yield found[k : k + step], inner_products(vectors, rows[k : k + step]), ids[:, None] != found[None, k : k + step]


def _histogram(queries, scale: int, low: np.ndarray, reach: int, size: int, tie: np.ndarray | None):
    """Counts per query and bin: bins of ``size`` over the ``reach`` values from ``low``, of scores or of the ids that tie at one."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(low) * BINS, np.int64)
        for ids, scores, other in _scored(batches, queries, scale):
            values = scores if tie is None else np.broadcast_to(ids, scores.shape)
            inside = other if tie is None else other & (scores == tie[:, None])
            # Differences wrap around in 64 bits, which keeps them right as unsigned numbers.
            above = values.astype(np.int64).view(np.uint64) - low[:, None]
            inside = inside & (above < np.uint64(min(reach, 2**64 - 1)))
            bins = above // np.uint64(size)
            counts += np.bincount((bins.astype(np.int64) + np.arange(len(low))[:, None] * BINS)[inside], minlength=len(counts))
        full = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(full // BINS), pa.array(full % BINS), pa.array(counts[full])], ["query", "bin", "n"])

    return task


def _locate(vectors: DataFrame, queries, scale: int, k: np.ndarray, descending: bool, low: int, high: int, tie: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """For each query the value of its k-th row in order, and how many rows it still needs at that value."""
    lows, need, reach = np.full(len(k), low, np.int64).view(np.uint64), k.copy(), high - low + 1
    while reach > 1:
        size = -(-reach // BINS)
        counted = vectors.mapInArrow(_histogram(queries, scale, lows, reach, size, tie), "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("query").orderBy(F.col("bin").desc() if descending else F.col("bin")))
        needs = vectors.sparkSession.createDataFrame(list(enumerate(need.tolist())), "query long, need long")
        total = F.sum("n").over(Window.partitionBy("query"))
        ranked = counted.withColumns({"upto": upto, "total": total}).join(F.broadcast(needs), "query")
        at = ranked.withColumn("need", F.least("need", "total")).where("upto >= need and upto - n < need")
        for query, place, left in at.select("query", "bin", F.expr("need - upto + n")).collect():  # one row for each query of the block
            lows[query] = np.uint64((int(lows[query]) + place * size) % 2**64)
            need[query] = left
        reach = size
    return lows.view(np.int64), need


def _selected(queries, scale: int, least: np.ndarray, last: np.ndarray):
    """Rows above the k-th score, and those that tie with it up to the last id."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, scores, other in _scored(batches, queries, scale):
            kept = other & ((scores > least[:, None]) | ((scores == least[:, None]) & (ids <= last[:, None])))
            query, row = np.nonzero(kept)
            yield pa.record_batch([pa.array(x) for x in (queries.value[0][query], ids[row], scores[query, row])], ["query_id", "vec_id", "score"])

    return task


def top_k(spark: SparkSession, queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` of the k best vectors of each query.

    Both tables have ``id`` and ``vector``.  Components count as floor(scale * x)
    and the score is the inner product; components that one side lacks count as 0.
    Ties go to the smaller id, a row with the query's own id is no result, and
    rows that are NULL or hold a NULL, NaN or infinite component take no part.
    Rows that repeat both id and vector count once; different vectors of one id
    are results of their own.
    Queries with fewer than k other vectors get them all.
    """
    vectors = vectors.select(F.col("id").cast("long").alias("id"), "vector").where("id is not null and vector is not null")
    vectors = stored(vectors.distinct(), "vectors")
    queries = queries.select(F.col("id").cast("long").alias("id"), "vector").where("id is not null and vector is not null").dropDuplicates(["id"])
    path, schema = work_dir(spark, "top-k"), "query_id long, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(path)
    blocks = queries.count() // BLOCK + 1
    held: list = []
    for row in queries.repartition(blocks).toLocalIterator():
        held.append(row)
        if len(held) == BLOCK:
            _block(spark, held, vectors, k, scale, path)
            held = []
    if held:
        _block(spark, held, vectors, k, scale, path)
    found = spark.read.schema(schema).parquet(path)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _block(spark: SparkSession, rows: list, vectors: DataFrame, k: int, scale: int, path: str) -> None:
    """Write the results of one block of queries."""
    ids, matrix = quantized(pa.array([r.id for r in rows]), pa.array([r.vector for r in rows], pa.list_(pa.float64())), scale)
    if not len(ids):
        return
    held = spark.sparkContext.broadcast((ids, matrix))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, scores, _ in _scored(batches, held, scale):
            if len(found):
                yield pa.record_batch([[int(x)] for x in (scores.min(), scores.max(), found.min(), found.max(), len(found))], ["low", "high", "first", "last", "n"])

    bounds = vectors.mapInArrow(ranges, "low long, high long, first long, last long, n long").agg(F.min("low"), F.max("high"), F.min("first"), F.max("last"), F.sum("n")).first()
    if bounds[4] is None:
        return
    least, need = _locate(vectors, held, scale, np.full(len(ids), k, np.int64), True, bounds[0], bounds[1], None)
    last, _ = _locate(vectors, held, scale, need, False, bounds[2], bounds[3], least)
    vectors.mapInArrow(_selected(held, scale, least, last), "query_id long, vec_id long, score long").write.mode("append").parquet(path)
