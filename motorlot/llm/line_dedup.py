"""Fuzzy line dedup over a whole corpus with MinHash, exact checks and union-find.

A line's set holds its distinct runs of five characters.  Lines are grouped by
bands of a MinHash signature that two lines with a similarity of 0.8 miss with a
chance of about one in 250; pairs are then checked on the full sets, and lines
are united in classes of which only the first line in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from motorlot.llm import slots
from motorlot.llm.links import linked_classes
from motorlot.llm.store import discard, stored
from motorlot.llm.words import distinct, hash_runs, mix, powers, run_bounds, slices

BANDS, ROWS = 14, 5
# One changed letter alters as many runs; at five, lines of 49 characters or more still link.
WIDTH = 5
# Longs in the first level of a sketch.
COARSE = 1
# Text that is hashed at once; hashing takes some fifty times as much memory.
SLICE_BYTES = 1 << 18
_EMPTY = np.uint64(2**64 - 1)
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)


def _lines(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Code points of all texts, bounds of the lines that aren't blank, and each line's text and number in it."""
    texts = pc.fill_null(texts, "")
    codes = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4")
    bounds = np.cumsum([0, *pc.utf8_length(texts).to_pylist()])
    if not len(codes):
        return (codes, *(np.zeros(0, np.int64) for _ in range(4)))
    ended = codes == 10
    starts, ends = run_bounds(~ended, bounds)
    inked = np.cumsum(~((codes == 32) | ((codes >= 9) & (codes <= 13))))
    full = inked[ends - 1] > np.where(starts > 0, inked[starts - 1], 0)
    starts, ends = starts[full], ends[full]
    text = np.searchsorted(bounds, starts, "right") - 1
    breaks = np.concatenate([[0], np.cumsum(ended)])
    return codes, starts, ends, text, breaks[starts] - breaks[bounds[text]]


def _grams(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's runs of WIDTH characters (the whole line if shorter), and where each line's begin."""
    values = codes.astype(np.uint64)
    runs = np.zeros(max(len(values) - WIDTH + 1, 0), np.uint64)
    for k, factor in enumerate(powers(_STEP, WIDTH)):
        runs += values[k : k + len(runs)] * factor
    counts = np.maximum(ends - starts - WIDTH + 1, 1)
    begins = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(begins[-1]) - np.repeat(begins[:-1] - starts, counts)
    grams = mix(runs[np.minimum(at, len(runs) - 1)]) if len(runs) else np.zeros(len(at), np.uint64)
    short = np.flatnonzero(ends - starts < WIDTH)
    grams[begins[short]] = hash_runs(codes, starts[short], ends[short])
    return grams, begins


def _bands(grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The band keys of each line, from the smallest hash in each of BANDS * ROWS bins."""
    count, lines = BANDS * ROWS, len(begins) - 1
    least = np.full(lines * count, _EMPTY)
    place = np.repeat(np.arange(lines) * count, np.diff(begins)) + ((grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(least, place, grams)
    least = least.reshape(lines, count)
    filled = least != _EMPTY
    # An empty bin takes the value of the next filled one, marked with the distance.
    ahead = np.where(np.hstack([filled, filled]), np.arange(2 * count), 4 * count)
    ahead = np.minimum.accumulate(ahead[:, ::-1], 1)[:, ::-1][:, :count]
    least = np.take_along_axis(least, ahead % count, 1) + (ahead - np.arange(count)).astype(np.uint64) * _STEP
    factors = powers(_STEP, ROWS + 1)[1:]
    return mix((mix(least).reshape(lines, BANDS, ROWS) * factors).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _parsed(batches: Iterator[pa.RecordBatch]):
    """Slices of the input with their lines' texts, numbers, identities, n-grams and where these begin."""
    for batch in slices(batches, "text", SLICE_BYTES):
        codes, starts, ends, text, number = _lines(batch.column("text"))
        if len(starts):
            ids = hash_runs(codes, starts, ends).view(np.int64)
            yield batch, text, number, ids, *_grams(codes, starts, ends)


def _scan(bits: int):
    """A row for each line, and packed band keys by fragment."""
    names = ["doc_id", "number", "line_id", "fragment", "payload"]

    def packed(keys: list[np.ndarray], owners: list[np.ndarray]) -> pa.RecordBatch:
        fragment, payload = slots.pack(keys, bits, owners)
        none = [pa.nulls(len(fragment), kind) for kind in (pa.int64(), pa.int32(), pa.int64())]
        return pa.record_batch([*none, fragment, payload], names)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners = [], []
        for batch, text, number, ids, grams, begins in _parsed(batches):
            none = pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())
            yield pa.record_batch([batch.column("doc_id").take(pa.array(text)), pa.array(number, pa.int32()), pa.array(ids), *none], names)
            own, first = np.unique(ids, return_index=True)
            keys.append(_bands(grams, begins)[first].ravel())
            owners.append(np.repeat(own, BANDS))
            if sum(map(len, keys)) >= slots.FLUSH:
                yield packed(keys, owners)
                keys, owners = [], []
        if keys:
            yield packed(keys, owners)

    return task


def _parity(gram_set: np.ndarray, endings: int = 256) -> np.ndarray:
    """A bit for each of the hashes' possible endings: whether an odd number of them end so."""
    odd = np.bincount((gram_set & np.uint64(endings - 1)).astype(np.int64), minlength=endings) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketch(gram_set: np.ndarray) -> np.ndarray:
    """Parities for 2^6 different endings, then 2^7, ... up to twice the set's size or more."""
    levels = [_parity(gram_set, max(64 * COARSE, 2 << (len(gram_set) - 1).bit_length()))]
    while (half := len(levels[0]) // 2) >= COARSE:
        levels.insert(0, levels[0][:half] ^ levels[0][half:])
    return np.concatenate(levels)


def _outline(gram_set: np.ndarray) -> np.ndarray:
    """The coarsest level of the sketch that has four bits or more for three hashes."""
    longs = 1 << (len(gram_set) // 48).bit_length()
    return _sketch(gram_set)[longs - COARSE :][:longs]


def _banded(table):
    """Distinct lines of a slice, once for each of their band keys that other lines have too."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, _, _, ids, grams, begins in _parsed(batches):
            first = np.unique(ids, return_index=True)[1]
            first = first[[k not in seen for k in ids[first].tolist()]]
            keys = _bands(grams, begins)[first]
            again = slots.held(table.value, keys.ravel()).reshape(keys.shape)
            some = np.flatnonzero(again.any(1))
            if not len(some):
                continue
            seen.update(ids[first[some]].tolist())
            sets = [distinct(grams[begins[k] : begins[k + 1]]) for k in first[some]]
            outlines = [_outline(s) for s in sets]
            bounds = pa.array(np.cumsum([0, *map(len, outlines)]), pa.int32())
            line, band = np.nonzero(again[some])
            columns = [keys[some][line, band].view(np.int64), ids[first[some]][line], np.array([len(s) for s in sets], np.int32)[line]]
            outline = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(outlines))).take(pa.array(line))
            yield pa.record_batch([*(pa.array(x) for x in columns), outline], ["key", "member", "n", "outline"])

    return task


def _wanted(table):
    """The texts of the wanted lines."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            codes, starts, ends, _, _ = _lines(batch.column("text"))
            ids, first = np.unique(hash_runs(codes, starts, ends).view(np.int64), return_index=True)
            some = slots.held(table.value, ids)
            lines = [codes[starts[k] : ends[k]].tobytes().decode("utf-32-le", "surrogatepass") for k in first[some]]
            yield pa.record_batch([pa.array(ids[some]), pa.array(lines, pa.string())], ["member", "line"])

    return task


def _similar(percent: int):
    """The pairs of lines whose full sets are similar."""

    def sets(lines: pa.Array, side: int) -> np.ndarray:
        """The sets of all lines end to end: a line's row in the first 19 bits, 44 bits of a run's hash, the side in the last."""
        codes, starts, ends, row, _ = _lines(lines)
        grams, begins = _grams(codes, starts, ends)
        rows = np.repeat(row.astype(np.uint64) << np.uint64(45), np.diff(begins))
        return rows | grams >> np.uint64(20) << np.uint64(1) | np.uint64(side)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "line_a", SLICE_BYTES):
            runs = distinct(np.concatenate([sets(batch.column("line_a"), 0), sets(batch.column("line_b"), 1)]))
            both = runs[1:][runs[1:] >> np.uint64(1) == runs[:-1] >> np.uint64(1)]
            total, overlap = (np.bincount((s >> np.uint64(45)).astype(np.int64), minlength=batch.num_rows) for s in (runs, both))
            yield batch.select(["a", "b"]).filter(pa.array(100 * overlap >= percent * (total - overlap)))

    return task


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``repeated``, the numbers (from 0) of the lines that an earlier line stands for.

    Lines are equal or similar (``percent`` / 100 or more of their character
    runs) to an earlier one, directly or through other lines; "earlier" means a
    smaller doc_id, then a smaller line number.  Blank lines count as different.
    """
    spark = docs.sparkSession
    bits = slots.fragment_bits(int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scan = stored(texts.mapInArrow(_scan(bits), f"doc_id long, number int, line_id long, {slots.PACKED}"), "lines")
    table = spark.sparkContext.broadcast(slots.tables(scan.where("payload is not null"), bits, 2, owned=True)[0])
    numbers = stored(scan.where("payload is null and doc_id is not null").select("doc_id", "number", "line_id"), "numbers")
    discard(scan)
    groups = texts.mapInArrow(_banded(table), "key long, member long, n int, outline array<long>").withColumn("place", F.lit(0))

    def possible(x: str, y: str) -> Column:
        """Sizes, and each bit that differs, stand for runs of characters that only one of the lines has."""
        one, other = f"{x}.outline", f"{y}.outline"
        few, many = f"least(size({one}), size({other}))", f"greatest(size({one}), size({other}))"
        # The longer outline is folded to the length of the shorter one.
        folded = " ^ ".join(f"{o}[k] ^ if(size({o}) > {few}, {o}[k + {few}], 0L)" for o in (one, other))
        apart = f"if({many} > 2 * {few}, 0, aggregate(sequence(0, {few} - 1), 0, (total, k) -> total + bit_count({folded})))"
        return near(F.abs(F.col(f"{x}.n") - F.col(f"{y}.n")), x, y) & near(F.expr(apart), x, y)

    def near(apart: Column, x: str, y: str) -> Column:
        return apart * (100 + percent) <= (100 - percent) * (F.col(f"{x}.n") + F.col(f"{y}.n"))

    def linked(pairs: DataFrame) -> DataFrame:
        members = pairs.select(F.explode(F.array("a", "b")).alias("member"))
        wanted = spark.sparkContext.broadcast(slots.tables(members.mapInArrow(slots.pack_column("member", bits), slots.PACKED), bits, 1)[0])
        lines = texts.mapInArrow(_wanted(wanted), "member long, line string").dropDuplicates(["member"])
        for end in ("a", "b"):
            pairs = pairs.join(lines.select(F.col("member").alias(end), F.col("line").alias(f"line_{end}")), end)
        return pairs.select("a", "b", "line_a", "line_b").mapInArrow(_similar(percent), "a long, b long")

    classes = linked_classes(groups, possible, linked).select(F.col("node").alias("line_id"), "component")
    placed = numbers.join(classes, "line_id", "left").select("doc_id", "number", F.coalesce("component", "line_id").alias("class"))
    first = placed.groupBy("class").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = placed.join(first, "class").where("struct(doc_id, number) != first")
    repeated = stored(later.groupBy("doc_id").agg(F.collect_set("number").alias("repeated")), "repeated")
    discard(numbers)
    return repeated


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the lines that :func:`repeated_lines` finds; texts with no line left are dropped.

    Columns, and rows without repeated lines, stay as they are: NULL, empty and
    blank texts too.  Rows that share a doc_id count as one document and lose the
    same lines.  Rows without a doc_id keep all theirs.
    """
    found = repeated_lines(docs, percent).select(F.col("doc_id").alias("_doc"), F.col("repeated").alias("_repeated"))
    joined = docs.join(found, F.col("doc_id") == F.col("_doc"), "left")
    stays = F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("_repeated", k))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))
    kept = joined.withColumn("text", text).where(r"_repeated is null or text rlike '[^\\x20\\x09-\\x0D]'")
    return kept.select(*docs.columns)
