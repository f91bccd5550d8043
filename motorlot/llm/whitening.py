"""Whitening of embeddings with MLlib's distributed block matrices.

Vectors are quantised to integers first, so that their sums, and with them the
centre of the data, are exact however far from zero the entries lie.
"""

from __future__ import annotations

from itertools import product
from math import ceil

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from motorlot.llm.store import stored

ROWS, COLUMNS = 8192, 256
# Blocks of rows whose products one task adds up.
BLOCKS_PER_TASK = 4
# Variance below this share of the largest one is rounding, not a direction of the data.
FLAT = 1e-12

RESULT = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def quantized(vectors: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """``id``, ``vector`` with entries floor(scale * c) + shift.

    Vectors that are NULL or empty or hold a NULL, NaN or infinite entry are left
    out.  Entries that a vector lacks against the longest one count as 0.
    """
    entries = vectors.select("id", F.col("vector").cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    entries = entries.where((F.size("vector") > 0) & usable)
    width = entries.agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: F.coalesce(F.get("vector", k), F.lit(0.0)))
    return entries.select("id", F.transform(padded, lambda c: F.floor(scale * c) + shift).alias("vector"))


def _from_mean(n: int, sums: list[int]) -> Column:
    """The difference of each entry from the mean, times n."""
    return F.zip_with("vector", F.array(*map(F.lit, sums)), lambda x, total: n * x - total)


def _centred(rows: DataFrame, n: int, sums: list[int]) -> BlockMatrix:
    """The column ``vector`` less the mean, row by row in the order of ``place``."""
    entries = F.transform(_from_mean(n, sums), lambda d: d.cast("double") / n)
    indexed = rows.select(F.col("place").alias("index"), array_to_vector(entries).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector")).toBlockMatrix(ROWS, COLUMNS)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix itself.

    The rows are the inner dimension here.  Only the JVM's ``multiply`` takes the
    number of parts to cut it into; without them one task would get all rows.
    """
    other, parts = matrix.transpose(), ceil(matrix.numRowBlocks / BLOCKS_PER_TASK)
    scatter = other._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(scatter, COLUMNS, COLUMNS).toLocalMatrix().toArray()


def _blocks(spark: SparkSession, matrix: np.ndarray) -> BlockMatrix:
    """A local matrix in distributed blocks."""
    starts = product(*(range(0, size, COLUMNS) for size in matrix.shape))
    cut = [(i // COLUMNS, j // COLUMNS, matrix[i : i + COLUMNS, j : j + COLUMNS]) for i, j in starts]
    return BlockMatrix(spark.sparkContext.parallelize([((i, j), DenseMatrix(*b.shape, b.ravel(order="F"))) for i, j, b in cut]), COLUMNS, COLUMNS)


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """Stored rows with their ``place`` from 0."""
    rows = stored(rows, name)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, place long"
    return stored(rows.rdd.zipWithIndex().map(lambda r: (*r[0], r[1])).toDF(schema), name)


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Each row of ``id`` and ``vector`` (integers, equally many in each) on the main axes of the data, scaled to variance 1.

    Mean and covariance are those of the n distinct vectors, with divisor n.  One
    row for each input row and component, numbered from 1 by falling variance:

    * ``whitened``: the centred vector along the component over its standard deviation
    * ``explained``: the component's share of the total variance
    * ``deviation``: the squared distance from the mean times n^2, exactly
    * ``identity_error``: the largest entry of the whitened data's covariance less the identity

    Directions without variance are no components; if all vectors are equal, or
    there are none, the result is empty.  Repeated and NULL ids keep a row each.
    """
    spark = vectors.sparkSession
    rows = _numbered(vectors.select(F.col("id").cast("long").alias("id"), "vector"), "vectors")
    fitted = _numbered(rows.select("vector").distinct(), "distinct")
    n = fitted.count()
    totals = fitted.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    sums = [r.total for r in totals]
    if n < 2:
        return spark.createDataFrame([], RESULT)

    matrix = _centred(fitted, n, sums)
    covariance = _scatter(matrix) / n
    variances, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > FLAT * variances.max()]
    weights = axes[:, order] / np.sqrt(variances[order])
    by_weights = _blocks(spark, weights)
    error = float(np.abs(_scatter(matrix.multiply(by_weights)) / n - np.eye(len(order))).max())

    projected = _centred(rows, n, sums).multiply(by_weights).toIndexedRowMatrix().rows
    projected = projected.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF("place long, whitened array<double>")
    apart = F.transform(_from_mean(n, sums), lambda d: d.cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    shares = F.array(*map(F.lit, (variances[order] / np.trace(covariance)).tolist()))
    return (
        rows.select("place", "id", deviation.alias("deviation"))
        .join(projected, "place")
        .select("id", "deviation", F.posexplode("whitened").alias("axis", "whitened"))
        .select(
            "id", (F.col("axis") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
            F.get(shares, "axis").alias("explained"), F.lit(error).alias("identity_error"),
        )
    )
