"""Packing of documents into training sequences of balanced attention cost.

A sequence costs a linear part for each token and a quadratic part for the
attention within each document piece.  Documents are assigned in descending
length to the sequence that costs least so far and has room left.  Sequences fill
up to the last token: what then fits nowhere whole is cut, and the few tokens
beyond the last full sequence form sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from motorlot.llm.tokens import Encoder
from motorlot.llm.words import slices

# Tokens at which attention costs a piece as much as everything else (6 * model width of 1,024).
EVEN_COST = 6 * 1024


def assign(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill sequences of ``capacity`` tokens."""
    pieces = []
    whole, rest = np.divmod(lengths, capacity)
    for doc in np.flatnonzero(whole):
        pieces += [(int(doc), k * capacity, capacity, len(pieces) + k, 0) for k in range(whole[doc])]
    full, tail = divmod(int(rest.sum()), capacity)
    rooms = np.array([capacity] * full + [1 << k for k in range(tail.bit_length())[::-1] if tail >> k & 1], np.int64)
    room, cost, base = rooms.copy(), np.zeros(len(rooms)), len(pieces)
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(whole[doc]) * capacity, int(rest[doc])
        while left:
            fits = np.flatnonzero(room >= left)
            at = int(fits[cost[fits].argmin()]) if len(fits) else int(room.argmax())
            length = min(left, int(room[at]))
            pieces.append((int(doc), start, length, base + at, int(rooms[at] - room[at])))
            room[at] -= length
            cost[at] += length + length**2 / EVEN_COST
            start, left = start + length, left - length
    return pieces


def _pack(encoder, end_id: int, capacity: int):
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            ids, bounds = encoder.value(batch.column("text"), end_id)
            doc, start, length, into, offset = np.array(assign(np.diff(bounds), capacity), np.int64).T
            raw = ids.astype("<u4").tobytes()
            tokens = [raw[a * 4 : b * 4] for a, b in zip(bounds[doc] + start, bounds[doc] + start + length, strict=True)]
            doc_ids = batch.column("doc_id").take(pa.array(doc))
            yield pa.record_batch([doc_ids, *(pa.array(x) for x in (start, length, np.diff(bounds)[doc], into + sequence, offset)), pa.array(tokens, pa.binary())], names)
            sequence += int(into.max()) + 1

    return task


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, special_as_text: bool = False) -> DataFrame:
    """One row for each piece of a document in a sequence.

    ``doc_id``, ``start`` (the document's tokens before the piece), ``length``,
    ``doc_tokens`` (all its tokens, with ``end_id``), ``sequence_id``, ``offset``
    in the sequence, and ``tokens`` (32-bit little-endian ids).  NULL and empty
    texts are the end id alone; rows that repeat are packed as often as they
    stand there; an empty table gives no rows.  Texts are packed a few megabytes
    at a time where they are read, so nothing is shuffled.
    ``special_as_text`` spells out special tokens that stand in a text.
    """
    held = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer, special_as_text))
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_pack(held, end_id, capacity), schema)
