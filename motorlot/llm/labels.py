"""Labelled documents that models may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, never used to fit a model."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and 0/1 ``label`` of all labelled documents that aren't held out, each once.

    Labels other than 0 and 1 are left out.
    """
    usable = labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col(label).cast("int").alias("label"))
    return usable.dropDuplicates(["doc_id"])


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to ``rows`` of the documents in :func:`training_labels`, with their ``label``.

    They come first in the order of a hash of their ids, a random sample that
    stays the same.
    """
    chosen = training_labels(labels, label).orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(rows)
    return docs.join(F.broadcast(chosen), "doc_id")
