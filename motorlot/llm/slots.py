"""Bit tables of fixed size that say which 64-bit hashes occur, or occur again, in a data set.

Tasks pack the sorted top bits of the hashes that they read into a few bytes
each, one row for each range of hashes, so that each range can be counted by
itself.  What is counted often enough marks a slot in a table of bits.  A table answers yes for every hash it
should, and sometimes for others that share a slot; users treat it as a filter
whose false answers only cost extra work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from motorlot.llm.store import shuffles_removed
from motorlot.llm.words import distinct

# 2^27 slots: each table takes 16 MB, at any size of the data.
SLOT_BITS = 27
PACKED = "fragment int, payload binary"
# Top bits of a hash by which it is counted.
KEY_BITS = 38
# Last bits of an owner's hash by which owners of one key are told apart.
OWNER_BITS = 16
# Hashes a task gathers before it hands on their packed slots.
FLUSH = 2_000_000


def fragment_bits(partitions: int) -> int:
    """Enough ranges of slots to keep this many tasks busy."""
    return min(20, max(6, (partitions * 4).bit_length()))


def pack(hashes: list[np.ndarray], bits: int, owners: list[np.ndarray] | None = None) -> tuple[pa.Array, pa.Array]:
    """Fragment numbers, and the sorted keys in each as 32-bit differences from the start of the range.

    With ``owners``, a hash for each hash, the owners' last bits follow the keys
    and each key stands there once for each owner.
    """
    keys = (np.concatenate(hashes).view(np.uint64) >> np.uint64(64 - KEY_BITS)).astype(np.int64)
    if owners is None:
        keys.sort()
        tags = np.zeros(0, "<u2")
    else:
        owned = distinct(keys << OWNER_BITS | np.concatenate(owners).view(np.int64) & ((1 << OWNER_BITS) - 1))
        keys, tags = owned >> OWNER_BITS, (owned & ((1 << OWNER_BITS) - 1)).astype("<u2")
    within = KEY_BITS - bits
    cuts = np.searchsorted(keys >> within, np.arange((1 << bits) + 1))
    full = np.flatnonzero(cuts[1:] > cuts[:-1])
    payload = [np.diff(keys[cuts[f] : cuts[f + 1]], prepend=f << within).astype("<u4").tobytes() + tags[cuts[f] : cuts[f + 1]].tobytes() for f in full]
    return pa.array(full, pa.int32()), pa.array(payload, pa.binary())


def pack_column(column: str, bits: int):
    """A ``mapInArrow`` task that packs a column of hashes held as longs."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(column).to_numpy())
            if sum(map(len, held)) >= FLUSH:
                yield pa.record_batch([*pack(held, bits)], ["fragment", "payload"])
                held = []
        if held:
            yield pa.record_batch([*pack(held, bits)], ["fragment", "payload"])

    return task


def tables(packed: DataFrame, bits: int, *least: int, owned: bool = False) -> list[np.ndarray]:
    """One table for each count in ``least``: its marked slots hold a hash that occurs so often.

    With ``owned``, hashes were packed with their owners, and those count instead:
    two owners are taken for one with a chance of one in 65,536.
    """

    def keys_in(payload: pa.Scalar) -> np.ndarray:
        data = payload.as_buffer()
        if not owned:
            return np.cumsum(np.frombuffer(data, "<u4"), dtype=np.int64)
        n = data.size // 6
        return np.cumsum(np.frombuffer(data, "<u4", n), dtype=np.int64) << OWNER_BITS | np.frombuffer(data, "<u2", n, 4 * n)

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        within = np.concatenate([keys_in(payload) for payload in table.column("payload")])
        keys, counts = np.unique(distinct(within) >> OWNER_BITS if owned else within, return_counts=True)
        marks = np.zeros((len(least), 1 << (SLOT_BITS - bits)), bool)
        for k, n in enumerate(least):
            marks[k, keys[counts >= n] >> (KEY_BITS - SLOT_BITS)] = True
        return pa.table({"fragment": pa.array([key[0].as_py()], pa.int32()), "bits": [[np.packbits(m).tobytes() for m in marks]]})

    out = [np.zeros(1 << (SLOT_BITS - 3), np.uint8) for _ in least]
    size = len(out[0]) >> bits
    with shuffles_removed(packed.sparkSession):
        rows = packed.groupBy("fragment").applyInArrow(count, "fragment int, bits array<binary>").collect()
    for row in rows:
        for table, part in zip(out, row.bits, strict=True):
            table[row.fragment * size : (row.fragment + 1) * size] = np.frombuffer(part, np.uint8)
    return out


def held(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's slot is marked in a table."""
    slots = (hashes.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return (table[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1 > 0
