"""Whitening against numpy on the same vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from motorlot.llm import whitening
from motorlot.llm.whitening import quantized, whiten

SCHEMA = "id long, vector array<float>, place long, whitened double"


def _check(found: list, vectors: dict[int, list[int]], components: int) -> None:
    """``found`` equals what numpy makes of the vectors, up to the sign of each component."""
    distinct = np.array(sorted(set(map(tuple, vectors.values()))), np.int64)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums) / n
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    got = {(r.id, r.component): r for r in found}
    assert len(got) == len(found) == len(vectors) * components
    for c in range(components):
        want = {k: (n * np.array(v) - sums) / n @ axes[:, c] / math.sqrt(variances[c]) for k, v in vectors.items()}
        k = max(want, key=lambda k: abs(want[k]))
        sign = math.copysign(1, want[k] * got[k, c + 1].whitened)
        assert all(got[k, c + 1].whitened == pytest.approx(sign * w, abs=1e-8) for k, w in want.items())
        assert got[k, c + 1].explained == pytest.approx(variances[c] / variances.sum())
    assert all(int(r.deviation) == sum((n * x - int(s)) ** 2 for x, s in zip(vectors[r.id], sums, strict=True)) and r.n == n for r in found)
    assert max(r.identity_error for r in found) < 1e-8


def test_matches_numpy_with_odd_rows(spark):
    """Copies count once in the fit; unusable vectors have no result; entries lie far from zero."""
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) * [1, 1, 5, 0.5, 2]
    rows = [(k, v.tolist(), 1, None) for k, v in enumerate(mixed)] + [(300 + k, mixed[0].tolist(), 1, None) for k in range(200)]
    odd = [(600, None, 1, None), (601, [1.0, None, 1.0, 1.0, 1.0], 1, None), (602, [math.nan] * 5, 1, None), (603, [math.inf] * 5, 1, None), (604, [], 1, None)]
    short = [(700, [1.0, 2.0], 1, None)]
    integers = quantized(spark.createDataFrame(rows + odd + short, SCHEMA), 64, 1_000_000)
    vectors = {k: [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for k, v, _, _ in rows} | {700: [1_000_064, 1_000_128] + [1_000_000] * 3}
    assert {r.id: r.vector for r in integers.collect()} == vectors
    _check(whiten(integers, 3).collect(), vectors, 3)


def test_several_blocks_in_both_directions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS", 16)
    monkeypatch.setattr(whitening, "COLUMNS", 4)
    vectors = {k: v for k, v in enumerate(np.random.default_rng(2).integers(-50, 50, (100, 10)).tolist())}
    _check(whiten(spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")).collect(), vectors, 10)


def test_flat_directions_equal_vectors_and_empty_tables(spark):
    flat = spark.createDataFrame([(k, [k, 2 * k, 7]) for k in range(20)], "id long, vector array<long>")
    assert {r.component for r in whiten(flat).collect()} == {1}
    assert whiten(flat.where("id = 3")).count() == whiten(flat.limit(0)).count() == 0
    assert quantized(flat.limit(0), 64).count() == 0


def test_repeated_and_missing_ids(spark):
    rows = [(1, [0, 1]), (1, [0, 1]), (None, [1, 0]), (2, [5, 5]), (2, [3, 1])]
    found = whiten(spark.createDataFrame(rows, "id long, vector array<long>"), 1).collect()
    assert sorted(str(r.id) for r in found) == ["1", "1", "2", "2", "None"]
