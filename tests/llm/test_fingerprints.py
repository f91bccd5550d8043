"""SimHash classes and vantage-point trees against plain comparisons of all pairs."""

from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from motorlot.llm import simhash
from motorlot.llm.graph import components, union_find
from motorlot.llm.simhash import fingerprint_classes
from motorlot.llm.vantage import near_links, segments
from tests.llm.rows import documents, odd_texts


def _plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _plain_classes(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the position of the first one that close pairs reach."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
    return union_find(*np.nonzero(near))[1]


def test_documents_match_all_pairs(spark):
    docs = documents(spark, odd_texts())
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    prints = np.array([_plain_print(t) for t in texts], np.uint64)
    want = [(k, f"{p:016x}", int(c)) for k, (p, c) in enumerate(zip(prints, _plain_classes(prints, 4), strict=True))]
    assert [tuple(r) for r in fingerprint_classes(docs).orderBy("doc_id").collect()] == want


@pytest.mark.parametrize("piece", [1, 7, 100])
def test_texts_cut_into_pieces_keep_their_fingerprint(monkeypatch, piece):
    monkeypatch.setattr(simhash, "PIECE", piece)
    for text in odd_texts():
        if len(text or "") < 5000:
            assert simhash.fingerprint((text or "").encode()) % 2**64 == _plain_print(text)


def test_rows_without_id_repeated_rows_and_an_empty_table(spark):
    schema = "doc_id long, text string, fingerprint string, component_id long"
    rows = [(5, "a b c d e", "x", 1), (5, "a b c d e", "x", 1), (None, "a b c d e", None, None), (None, "some other words here", None, None)]
    found = sorted(fingerprint_classes(spark.createDataFrame(rows, schema)).collect(), key=str)
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]
    assert fingerprint_classes(spark.createDataFrame([], schema)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_trees_lose_no_link(spark, distance):
    """Random fingerprints, each with a copy up to ten bits away, and one dense ball; shards and blocks are small."""
    rng = np.random.default_rng(distance)
    base = rng.integers(0, 2**64, 1500, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (10, 1500)).astype(np.uint64) * (rng.random((10, 1500)) < 0.5), axis=0)
    ball = base[0] ^ (np.uint64(1) << rng.integers(0, 64, (2, 600)).astype(np.uint64)).sum(axis=0, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, base ^ flips, ball]).view(np.int64))
    table = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    found = {r.node: r.component for r in components(near_links(table, distance, shard_size=50, block=40)).collect()}
    roots = _plain_classes(prints.view(np.uint64), distance)
    assert [found.get(int(p), int(p)) for p in prints] == prints[roots].tolist()


@pytest.mark.parametrize("distance", range(12))
def test_segments_cover_all_bits_and_any_close_pair(distance):
    parts = segments(distance)
    assert sum(int(mask) for mask, _ in parts) == 2**64 - 1
    assert sum(reach + 1 for _, reach in parts) == distance + 1
