"""Token files: a corpus as ids of fixed bit width, in blocks that numpy reads without a loop.

A token folder holds two Parquet tables.  ``blocks`` has one row for up to about
``BLOCK_IDS`` ids: the documents in it (``doc_ids``, and ``ends``, where each
stops), the writing task's number (``shard``), the ids of the shard before the
block (``first``) and the packed ids.  Id i of a block takes the bits from
i * width, lowest bit first, so any range can be read by itself.  ``shards``
gives the number of ids before each shard, which makes positions global.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from motorlot.llm.tokens import Encoder
from motorlot.llm.words import slices

BLOCK_IDS = 1 << 20
BLOCKS = "shard int, first long, width int, doc_ids array<long>, ends array<long>, packed binary"


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Ids as ``width`` bits each."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_ids(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids start to stop (exclusive) of a block."""
    if width in (8, 16, 32):
        return np.frombuffer(packed, f"<u{width // 8}", stop - start, start * width // 8).astype(np.uint32)
    low = start * width // 8
    part = np.frombuffer(packed, np.uint8, -(-stop * width // 8) - low, low)
    bits = np.unpackbits(part, bitorder="little")[start * width - low * 8 :][: (stop - start) * width]
    return bits.reshape(-1, width).astype(np.uint32) @ (np.uint32(1) << np.arange(width, dtype=np.uint32))


def _write(encoder, end_id: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = max(encoder.value.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        shard, first = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", 3 * BLOCK_IDS):
            ids, bounds = encoder.value(batch.column("text"), end_id)
            row = [[shard], [first], [width], [batch.column("doc_id")], [bounds[1:]], [pack_ids(ids, width)]]
            yield pa.record_batch([pa.array(v, t) for v, t in zip(row, _TYPES, strict=True)], ["shard", "first", "width", "doc_ids", "ends", "packed"])
            first += len(ids)

    return task


_TYPES = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int, special_as_text: bool = False) -> None:
    """Encode every text whole, add ``end_id``, and write the ids to ``path`` in ascending doc_id order.

    NULL and empty texts have the end id only.  Rows without doc_id come first.
    The order among rows that share a doc_id is that of their texts.
    ``special_as_text`` spells out special tokens that stand in a text.
    """
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(Encoder(tokenizer, special_as_text))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_write(held, end_id), BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    written = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    sizes = written.groupBy("shard").agg(F.sum(F.element_at("ends", -1)).alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each writing task
    sizes.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"), "n_ids").write.parquet(f"{path}/shards")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_pylist():
            ends = np.array(block["ends"])
            starts = np.concatenate([[0], ends[:-1]])
            ids = unpack_ids(block["packed"], block["width"], 0, int(ends[-1])).astype("<u4")
            tokens = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(starts, ends[-1]) * 4), pa.py_buffer(ids)])
            columns = [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["first"] + block["before"]), pa.array(ends - starts), tokens.cast(pa.binary())]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "tokens"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token folder: ``doc_id``, ``start`` in the corpus, ``n_tokens``, ``tokens`` (32-bit little-endian ids)."""
    shards = spark.read.schema("shard int, before long").parquet(f"{path}/shards")
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    return blocks.join(F.broadcast(shards), "shard").mapInArrow(_read, "doc_id long, start long, n_tokens long, tokens binary")
