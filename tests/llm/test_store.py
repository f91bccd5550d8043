"""Intermediate tables and the tables of repeated hashes."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from motorlot.llm import slots
from motorlot.llm.store import discard, stored


def test_discard_deletes_one_table_only(spark):
    kept, gone = (stored(spark.range(5).repartition(2), "numbers") for _ in range(2))
    folder = os.path.dirname(gone.inputFiles()[0].removeprefix("file://"))
    assert os.path.isdir(folder)
    discard(gone)
    assert not os.path.exists(folder)
    assert sorted(r.id for r in kept.collect()) == list(range(5))


def test_storing_leaves_the_session_as_it_was(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    stored(spark.range(3), "numbers")
    assert spark.conf.get(name, None) == before


def test_hashes_repeat_only_with_another_owner(spark):
    hashes = np.random.default_rng(5).integers(0, 2**64, 300, np.uint64)
    bits = slots.fragment_bits(4)
    # The first hundred come from two owners, the second hundred twice from one, the last hundred once.
    parts = [(hashes, np.full(300, 1)), (hashes[:200], np.repeat([2, 1], 100))]
    packed = [pa.record_batch([*slots.pack([h], bits, [owner.astype(np.int64)])], ["fragment", "payload"]) for h, owner in parts]
    rows = [(r["fragment"], r["payload"]) for batch in packed for r in batch.to_pylist()]
    table = slots.tables(spark.createDataFrame(rows, slots.PACKED), bits, 2, owned=True)[0]
    assert slots.held(table, hashes[:100]).all()
    assert not slots.held(table, hashes[100:]).any()
