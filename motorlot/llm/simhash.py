"""Near-duplicate documents by SimHash fingerprints and vantage-point trees."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_digest

from motorlot.llm.graph import components
from motorlot.llm.store import stored
from motorlot.llm.vantage import near_links
from motorlot.llm.words import slices

SEED = 42
# Bytes of a text that are cut into words at a time.
PIECE = 1 << 20
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _counts(words: list[bytes], width: int) -> tuple[int, np.ndarray]:
    """How many runs of ``width`` words there are, and how many of their hashes have each bit, the highest first."""
    text = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    bounds = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.frombuffer(b"".join([xxh64_digest(text[a:b], SEED) for a, b in bounds]), np.uint8)
    return len(hashes) // 8, np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes, width: int = 4) -> int:
    """The bits that more than half of the hashed word runs of a text have, as a signed number; 0 without words."""
    words: list[bytes] = []
    total, ones, start = 0, np.zeros(64, np.int64), 0
    while start < len(text):
        gap = _BLANK.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        words += text[start:end].translate(_LOWER).split()
        start = end
        if len(words) >= width:
            n, more = _counts(words, width)
            total, ones, words = total + n, ones + more, words[len(words) - width + 1 :]
    if words and not total:
        total, ones = _counts(words, len(words))
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def _fingerprints(width: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = [fingerprint(t or b"", width) for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return task


def fingerprint_classes(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` of every document.

    Two documents link when their fingerprints differ in ``distance`` bits or
    fewer; ``component_id`` is the smallest doc_id that links reach.  A text with
    fewer than ``width`` words counts as one run of words; NULL, empty and blank
    texts have fingerprint zero and link like any other.  Rows without a doc_id
    or with a repeated one keep a result each; a component in which no row has a
    doc_id has none either.  Other columns of ``docs`` are ignored; an empty
    table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = stored(texts.mapInArrow(_fingerprints(width), "doc_id long, fingerprint long"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "distinct")
    classes = components(near_links(distinct, distance))
    placed = distinct.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    placed = placed.withColumn("component", F.coalesce("component", "fingerprint"))
    named = placed.join(placed.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    named = stored(named.select("fingerprint", "component_id", "n"), "named")

    # At most a thousand fingerprints stand in more than a thousandth of all documents.
    often = F.broadcast(named.where(F.col("n") > prints.count() / 1000).drop("n"))
    common = prints.join(often, "fingerprint")
    rest = prints.join(often, "fingerprint", "left_anti").join(named.drop("n"), "fingerprint")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return common.unionByName(rest).select("doc_id", digits, "component_id")
